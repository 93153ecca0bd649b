"""Model jobs: row accounting, metric bounds, reload equality, majority-class baseline, stable scoring."""

from __future__ import annotations

import datetime
import json
import math

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from leaguelens.models import forest, registry
from leaguelens.operators.team_features import SERVING_FEATURES
from leaguelens.plans import league_tables, players, serving, training
from leaguelens.session import Workspace, checkpoint_root
from leaguelens.sources.tables import read_table, tables_state


def test_team_forest_accounts_for_every_labelled_row(spark, sf_dir):
    run = training.team_forest_training(spark, sf_dir).first()
    labelled = league_tables.team_training_table(spark, sf_dir).where(F.col("label").isNotNull()).count()
    assert run.train_rows + run.test_rows + run.skipped_rows == labelled
    assert (run.num_trees, run.max_depth, run.min_instances_per_node) == (200, 12, 5)
    for metric in (run.auc, run.accuracy, run.weighted_precision, run.weighted_recall):
        assert metric is None or 0.0 <= metric <= 1.0


def test_serving_forest_and_reload(spark, sf_dir):
    run = training.serving_forest_training(spark, sf_dir).first()
    assert run.num_features == 7 and 0.0 <= run.accuracy <= 1.0
    reload = training.model_reload_scoring(spark, sf_dir)
    assert reload.count() > 0 and reload.where(~F.col("same")).count() == 0


def test_player_forest_keeps_places_of_rows_and_grows_the_same_trees(spark):
    checkpoint_root(spark)
    rows = [(float(i % 7), float(i * i % 11), i * i % 3 % 2, 1.0 + i % 2) for i in range(200)]
    df = spark.createDataFrame(rows, "a double, b double, label int, weight double").coalesce(1)
    pipeline = forest.player_pipeline(["a", "b"], forest.ForestSettings(num_trees=5, max_depth=6, min_instances_per_node=2))
    assert pipeline.getStages()[-1].getCacheNodeIds()
    kept = forest.forest_of(pipeline.fit(df)).toDebugString
    pipeline.getStages()[-1].setCacheNodeIds(False)
    walked = forest.forest_of(pipeline.fit(df)).toDebugString
    assert kept.splitlines()[1:] == walked.splitlines()[1:] and "If" in kept


def test_saved_models_belong_to_the_tables_they_were_fitted_on(spark, tmp_path):
    ws = Workspace.for_session(spark, str(tmp_path))
    states = []
    for _ in range(2):
        spark.createDataFrame([("m",)], "match_id string").write.mode("append").parquet(f"{tmp_path}/team_matches.parquet")
        states.append(tables_state(spark, str(tmp_path), ["team_matches"]))
        assert registry.saved_model_path(spark, ws, "forest", states[-1]) is None
        path = registry.save_model(spark, ws, "forest", states[-1], PipelineModel([]))
        assert registry.saved_model_path(spark, ws, "forest", states[-1]) == path
    assert states[0] != states[1]


def test_training_split_is_stable_and_near_80_20(spark, sf_dir):
    first = {(r.league, r.season, r.team_name): r.split for r in training.training_split(spark, sf_dir).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = {(r.league, r.season, r.team_name): r.split for r in training.training_split(spark, sf_dir).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second
    n = len(first)
    share = sum(1 for v in first.values() if v == "test") / n
    assert abs(share - 0.2) <= 3 * math.sqrt(0.16 / n) + 1 / n


def test_approx_medians_within_rank_error(spark, sf_dir):
    table = league_tables.team_training_table(spark, sf_dir)
    for r in training.approx_feature_medians(spark, sf_dir).collect():
        values = [row[0] for row in table.select(r.feature).collect() if row[0] is not None]
        assert r.non_null == len(values)
        below = sum(1 for v in values if v < r.approx_median)
        above = sum(1 for v in values if v > r.approx_median)
        assert below <= len(values) / 2 + 0.01 * len(values) and above <= len(values) / 2 + 0.01 * len(values)


def test_latency_p95_approx_rank(spark, sf_dir):
    from leaguelens.plans import reports
    log = read_table(spark, sf_dir, "request_log").where(F.col("latency_seconds").isNotNull())
    by_endpoint = {}
    for row in log.select(F.coalesce("endpoint", F.lit("unknown")).alias("e"), "latency_seconds").collect():
        by_endpoint.setdefault(row.e, []).append(row.latency_seconds)
    for r in reports.latency_p95_approx(spark, sf_dir).collect():
        values = sorted(by_endpoint[r.endpoint])
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.p95]
        assert r.requests == n and ranks
        assert min(abs(k - 0.95 * n) for k in ranks) <= 0.01 * n + 1


def test_player_forest_beats_majority_class(spark, sf_dir):
    run = players.player_forest_training(spark, sf_dir).first()
    majority = max(run.positives, run.train_rows - run.positives) / run.train_rows
    assert run.train_accuracy >= majority
    top = players.forest_feature_importance(spark, sf_dir).orderBy("importance_rank").collect()
    assert [r.importance_rank for r in top] == list(range(1, 16))
    weights = [r.importance for r in top]
    assert all(a >= b for a, b in zip(weights, weights[1:])) and all(w >= 0 for w in weights) and sum(weights) <= 1 + 1e-9
    assert {r.feature for r in top} <= set(players.PLAYER_FEATURES)


def test_live_scores_do_not_depend_on_partitioning(spark, sf_dir):
    first = {(r.league, r.season, r.list_pos): (r.prediction, r.probability)
             for r in players.live_player_scores(spark, sf_dir).collect()}
    assert first and all(0.0 <= p <= 1.0 and c in (0, 1) for c, p in first.values())
    second = {(r.league, r.season, r.list_pos): (r.prediction, r.probability)
              for r in players.live_player_scores(spark, sf_dir).repartition(5).collect()}
    assert first == second


def test_request_scoring_keeps_every_request(spark, sf_dir):
    scored = serving.request_batch_scoring(spark, sf_dir)
    total = read_table(spark, sf_dir, "prediction_requests").count()
    assert scored.count() == total and scored.select("request_id").distinct().count() == total
    assert scored.where(~F.col("valid") & F.col("prediction").isNotNull()).count() == 0
    valid = scored.where("valid")
    assert valid.where((F.col("probability") < 0) | (F.col("probability") > 1) | F.col("label").isNull()).count() == 0


def test_request_bodies_are_parsed_once(spark, tmp_path, monkeypatch):
    columns = ", ".join(f"{c} double" for c in SERVING_FEATURES)
    learned = spark.createDataFrame([(*(float(i + k) for k in range(7)), i % 2) for i in range(20)], f"{columns}, label int")
    model = forest.team_pipeline(SERVING_FEATURES, forest.ForestSettings(num_trees=2, max_depth=2)).fit(learned)
    monkeypatch.setattr(serving, "serving_model", lambda *_: model)
    whole = json.dumps({"team_name": "A"} | dict.fromkeys(SERVING_FEATURES, 1))  # made up for this test
    requests = [(name, datetime.datetime(2025, 9, 1), body) for name, body in (("whole", whole), ("broken", "{"))]
    spark.createDataFrame(requests, "request_id string, received_at timestamp, body string").write.parquet(f"{tmp_path}/prediction_requests.parquet")
    scored = serving.request_batch_scoring(spark, str(tmp_path))
    assert "body" not in scored._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.request_id, r.error, r.team_name) for r in scored.collect()} == {("whole", None, "A"), ("broken", "malformed", None)}


def test_scoring_names_missing_features(spark, sf_dir):
    import pytest

    from leaguelens.models import forest
    model = training.serving_model(spark, sf_dir)
    rows = spark.createDataFrame([("A", 1.0)], "team_name string, avg_xg double")
    with pytest.raises(ValueError, match="avg_goals"):
        forest.score(model, rows, ["team_name"])
