"""Backtests, model comparison and drift on invented rows."""

from __future__ import annotations

import random
import threading

from pyspark.sql import functions as F

from leaguelens.models import forest
from leaguelens.models.evaluation import auc_by_group
from leaguelens.models.forest import ForestSettings
from leaguelens.operators.drift import distribution_distance
from leaguelens.operators.team_features import TEAM_FEATURES
from leaguelens.plans.model_checks import backtest, model_comparison, season_examples

SMALL = ForestSettings(num_trees=5, max_depth=3)


def team_table(spark, seasons: int = 5, teams: int = 12):
    """Made-up team seasons whose first feature tells the outcome of the season after."""
    draw, rows = random.Random(8), []
    for team in range(teams):
        for year in range(2015, 2015 + seasons):
            strong = float((team + year) % 2)
            label = int((team + year - 1) % 2)
            rows.append(("L", f"{year}/{year + 1}", f"t{team}", strong, *(draw.random() for _ in TEAM_FEATURES[1:]), label))
    columns = ", ".join(f"{c} double" for c in TEAM_FEATURES)
    return spark.createDataFrame(rows, f"league string, season string, team_name string, {columns}, label int")


def test_later_outcomes_change_no_earlier_forecast(spark):
    table = team_table(spark)
    changed = table.withColumn("label", F.when(F.col("season") >= "2018/2019", 1 - F.col("label")).otherwise(F.col("label")))

    def scores(rows) -> dict:
        return {(r.season, r.team_name): (r.train_rows, r.probability) for r in backtest(season_examples(rows), SMALL).collect()}

    before, after = scores(table), scores(changed)
    assert {s for s, _ in before} == {"2017/2018", "2018/2019", "2019/2020"}  # nothing is known before the first
    assert {k: v for k, v in before.items() if k[0] <= "2018/2019"} == {k: v for k, v in after.items() if k[0] <= "2018/2019"}
    assert before != after
    assert {n for (s, _), (n, _) in before.items() if s == "2018/2019"} == {24}


def test_models_of_several_seasons_are_fitted_at_a_time(spark, monkeypatch):
    together, pipeline = threading.Barrier(3, timeout=60), forest.team_pipeline

    def waiting(*args):
        together.wait()
        return pipeline(*args)

    monkeypatch.setattr(forest, "team_pipeline", waiting)
    forecasts = backtest(season_examples(team_table(spark)), SMALL)
    assert [r.season for r in forecasts.select("season").distinct().orderBy("season").collect()] == ["2017/2018", "2018/2019", "2019/2020"]


def test_examples_need_the_very_next_season_and_all_features(spark):
    table = team_table(spark, seasons=3, teams=2)
    gap = table.where("not (team_name = 't0' and season = '2016/2017')")
    holes = gap.withColumn(TEAM_FEATURES[3], F.when(F.col("season") == "2015/2016", float("nan")).otherwise(F.col(TEAM_FEATURES[3])))
    assert [(r.season, r.team_name) for r in season_examples(gap).orderBy("season").collect()] == [("2016/2017", "t1"), ("2017/2018", "t1")]
    assert [r.season for r in season_examples(holes).collect()] == ["2017/2018"]


def test_comparison_has_one_chosen_model_on_the_same_rows(spark, sf_dir):
    rows = model_comparison(spark, sf_dir, SMALL).collect()
    assert {r.model for r in rows} == {"Random Forest", "Boosted Trees", "Neural Network"}
    assert len({(r.train_rows, r.test_rows) for r in rows}) == 1
    (chosen,) = [r for r in rows if r.chosen]
    assert all((chosen.auc, chosen.accuracy) >= (r.auc, r.accuracy) for r in rows)


def test_distance_equals_brute_force(spark):
    draw = random.Random(3)
    rows = [(g, draw.random() < 0.4, draw.choice([0.0, 1.0, round(draw.gauss(0, 1), 1)])) for g in ("a", "b") for _ in range(400)]
    rows += [("odd", True, None), ("odd", True, float("nan")), ("odd", False, 2.0), ("apart", True, 1.0), ("apart", False, 2.0), ("same", True, 1.0), ("same", False, 1.0)]
    found = {r.g: r for r in distribution_distance(spark.createDataFrame(rows, "g string, reference boolean, value double").repartition(5), ["g"]).collect()}
    for group in ("a", "b"):
        sides = [[v for g, side, v in rows if g == group and side is wanted] for wanted in (True, False)]
        widest = max(abs(sum(v <= x for v in sides[0]) / len(sides[0]) - sum(v <= x for v in sides[1]) / len(sides[1])) for x in sides[0] + sides[1])
        assert abs(found[group].distance - widest) < 1e-12
        assert (found[group].reference_count, found[group].other_count) == tuple(map(len, sides))
    assert (found["apart"].distance, found["same"].distance, found["odd"].distance) == (1.0, 0.0, None)


def test_values_to_compare_are_worked_out_once(spark):
    rows = spark.createDataFrame([("a", True, "1"), ("a", False, "2"), ("a", False, None), (None, True, "1")], "g string, reference boolean, body string")
    found = distribution_distance(rows.select("g", "reference", F.col("body").cast("double").alias("value")), ["g"])
    assert "body" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert list(map(tuple, found.collect())) == [("a", 1, 1, 1.0, 2.0, 1.0)]


def test_nothing_to_evaluate_still_gives_one_row(spark):
    scored = spark.createDataFrame([], "probability double, label int")
    assert [tuple(r) for r in auc_by_group(scored, []).collect()] == [(None, 0, 0)]
