"""Forecast, drivers, calibration and projection of the live season, on invented rows."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from leaguelens.models import forest
from leaguelens.operators.calibration import calibrate
from leaguelens.operators.drivers import forecast_drivers
from leaguelens.operators.prep import exact_medians
from leaguelens.operators.projection import project_season
from leaguelens.operators.ranking import with_prefix_max
from leaguelens.operators.team_features import TEAM_FEATURES
from leaguelens.plans import live_season
from tests.test_model_checks import SMALL, team_table


def test_greatest_earlier_value_in_a_busy_group(spark):
    draw = random.Random(4)
    rows = [("busy" if i % 9 else draw.choice("ab"), i, draw.choice([None, draw.randrange(10**6)])) for i in range(3000)]
    found = {r.at: r.best for r in with_prefix_max(spark.createDataFrame(rows, "team string, at long, value long"), ["team"], ["at"], "value", "best").collect()}
    best: dict[str, int] = {}
    for team, at, value in rows:
        assert found[at] == best.get(team)
        if value is not None:
            best[team] = max(value, best.get(team, value))


def test_no_earlier_forecasts_no_correction(spark):
    rows = spark.createDataFrame([(1, 0.3)], "forecast_id long, probability double")
    past = spark.createDataFrame([], "probability double, outcome int")
    assert [tuple(r) for r in calibrate(rows, past).collect()] == [(1, 0.3, None, 0)]


def test_contributions_equal_the_mean_over_all_orders(spark):
    features = TEAM_FEATURES[:3]
    table = team_table(spark).select("team_name", "season", *features, "label")
    model = forest.team_pipeline(features, SMALL).fit(table)
    typical = exact_medians(table, features)
    middle = {r.feature: r["median"] for r in typical.collect()}
    rows = table.where("season = '2017/2018'").withColumn(features[1], F.lit(middle[features[1]]))
    found = forecast_drivers(model, rows, typical, ["team_name"]).collect()
    own = {r.team_name: r for r in rows.collect()}
    mixed = [(t, mask, *(own[t][c] if c in mask else middle[c] for c in features)) for t in own for n in range(4) for mask in map(list, itertools.combinations(features, n))]
    scored = forest.score(model, spark.createDataFrame(mixed, "team string, mask array<string>, " + ", ".join(f"{c} double" for c in features)), ["team", "mask"])
    chance = {(r.team, frozenset(r["mask"])): r.probability for r in scored.collect()}
    assert len(found) == 3 * len(own)
    for r in found:
        turns = [frozenset(order[: order.index(r.feature)]) for order in itertools.permutations(features)]
        mean = sum(chance[r.team_name, s | {r.feature}] - chance[r.team_name, s] for s in turns) / len(turns)
        assert abs(r.contribution - mean) < 1e-12
        assert (r.probability, r.base_probability) == (chance[r.team_name, frozenset(features)], chance[r.team_name, frozenset()])
        assert r.feature != features[1] or r.contribution == 0


def test_projection_of_two_last_matches(spark):
    # A and B have met once, so they meet once more; C has no goals on record and has met both twice
    teams = spark.createDataFrame(
        [("L", "1", "A", 10, 4, 6.0, 4.0), ("L", "2", "B", 11, 4, 4.0, 8.0), ("L", "3", "C", 30, 4, None, None), ("M", "9", "D", 5, 0, 0.0, 0.0)],
        "league string, team_id string, team_name string, points long, games_played long, xg double, xga double")
    met = [("m1", "a", "B"), ("m2", "A", "C"), ("m3", "C", "A"), ("m4", "B", "C"), ("m5", "C", "b")]
    results = spark.createDataFrame([r for m, a, b in met for r in ((m, a, b), (m, b, a))], "match_id string, team_name string, opponent string")
    found = {r.team_id: r for r in project_season(teams, results, top=2).collect()}
    means = (6 / 4 + 8 / 4) / 2, (4 / 4 + 4 / 4) / 2
    chance = [[math.exp(-m) * m**k / math.factorial(k) for k in range(40)] for m in means]
    win = sum(a * b for i, a in enumerate(chance[0]) for j, b in enumerate(chance[1]) if i > j)
    draw = sum(a * b for a, b in zip(*chance, strict=True))
    assert {t: r.games_left for t, r in found.items()} == {"1": 1, "2": 1, "3": 0, "9": 0}
    assert abs(found["1"].expected_points - (10 + 3 * win + draw)) < 0.05
    assert abs(found["1"].top6_probability - win) < 0.02
    assert abs(found["2"].top6_probability - (1 - win)) < 0.02
    assert (found["3"].top6_probability, found["3"].expected_points, found["9"].top6_probability) == (1.0, 30.0, 1.0)


def test_live_forecast_uses_no_later_outcome(spark):
    table = team_table(spark)  # 2015/2016 to 2019/2020
    teams = spark.createDataFrame([("L", "1", "t1"), ("L", "2", "t2"), ("L", "3", "new")], "league string, team_id string, team_name string")

    def scores(rows) -> dict:
        return {r.team_name: (r.scored, r.probability, r.prediction) for r in live_season.live_forecast(teams, rows, "2019/2020", SMALL)[0].collect()}

    found = scores(table)
    assert found == scores(table.withColumn("label", F.when(F.col("season") == "2019/2020", 1 - F.col("label")).otherwise(F.col("label"))))
    assert found["new"] == (False, 0.0, 0) and found["t1"][0] and found["t1"][1] != found["t2"][1]
    one_sided = live_season.live_forecast(teams, table.withColumn("label", F.lit(1)), "2019/2020", SMALL)
    assert one_sided[1] is None and {tuple(r)[4:] for r in one_sided[0].collect()} == {(False, 0.0, 0)}
