"""Jobs that judge the team models: on later seasons, against other kinds of model, and on what is served."""

from __future__ import annotations

import datetime
import json
import uuid
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.classification import GBTClassifier, MultilayerPerceptronClassifier
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguelens.functions.columns import season_label, season_start_year
from leaguelens.models import forest, registry
from leaguelens.models.evaluation import auc_by_group
from leaguelens.operators import prep
from leaguelens.operators.drift import distribution_distance
from leaguelens.operators.team_features import SERVING_FEATURES, TEAM_FEATURES
from leaguelens.plans.training import INPUTS, SPLIT_SEED, TEAM_KEY, TEST_FRACTION, stored_training_table
from leaguelens.session import Workspace, prepare
from leaguelens.sources import messages
from leaguelens.sources.storage import write_table
from leaguelens.sources.tables import Tables, tables_state

HIDDEN_UNITS = 12
MODELS_AT_A_TIME = 4


def season_examples(table: DataFrame) -> DataFrame:
    """Each team's features beside its label one season later: league, season (the later one),
    team_name, the 15 features and actual_label. Rows that lack a feature or a later season are left out."""
    later = table.select("league", "season", "team_name", F.col("label").alias("actual_label"))
    features = prep.complete_rows(table, TEAM_FEATURES, label=None).select(*TEAM_KEY, *TEAM_FEATURES)
    following = season_label(season_start_year("season").try_cast("int"), 1)
    return features.withColumn("season", following).join(later, TEAM_KEY)


def backtest(examples: DataFrame, settings: forest.ForestSettings = forest.TEAM_FOREST) -> DataFrame | None:
    """Forecast every season with a model of its own, fitted on the labelled examples of earlier seasons.

    Seasons before which not both outcomes have been seen get no forecast. None if that is all of them.
    The models do not depend on each other, so several are fitted at a time: one alone leaves most cores idle.
    """
    known = examples.where(F.col("actual_label").isNotNull()).withColumnRenamed("actual_label", "label")
    counts = {r.season: r for r in known.groupBy("season").agg(F.count("*").alias("n"), F.sum("label").alias("top")).collect()}
    train_rows = {}
    for season in sorted(r.season for r in examples.select("season").distinct().collect()):
        earlier = [r for s, r in counts.items() if s < season]
        rows, top = sum(r.n for r in earlier), sum(r.top for r in earlier)
        if 0 < top < rows:
            train_rows[season] = rows

    def forecast(season: str) -> DataFrame:
        model = forest.team_pipeline(TEAM_FEATURES, settings).fit(known.where(F.col("season") < season))
        scored = forest.score(model, examples.where(F.col("season") == season), [*TEAM_KEY, "actual_label"])
        return scored.withColumn("train_rows", F.lit(train_rows[season]).cast("long"))

    with ThreadPool(MODELS_AT_A_TIME) as pool:
        forecasts = pool.map(inheritable_thread_target(examples.sparkSession)(forecast), train_rows)
    return reduce(DataFrame.union, forecasts) if forecasts else None


def season_ahead_backtest(spark: SparkSession, data_dir: str, settings: forest.ForestSettings = forest.TEAM_FOREST) -> DataFrame:
    """Forecasts of each season learned from earlier seasons only, with the real outcome beside them."""
    forecasts = backtest(season_examples(stored_training_table(spark, data_dir)), settings)
    if forecasts is None:
        forecasts = spark.createDataFrame([], "league string, season string, team_name string, actual_label int, prediction int, probability double, train_rows long")
    order = Window.partitionBy("league", "season").orderBy(F.desc("probability"), "team_name")
    return forecasts.select(
        *TEAM_KEY, "train_rows", "probability", (F.col("probability") > 0.5).cast("int").alias("prediction"),
        F.row_number().over(order).alias("predicted_rank"), "actual_label")


def model_comparison(spark: SparkSession, data_dir: str, settings: forest.ForestSettings = forest.TEAM_FOREST) -> DataFrame:
    """Three kinds of top-six model fitted on the same rows and judged on the same others.

    The best, by area under the curve, then accuracy, then name, is saved as ``best_team_model``. All
    three are added to the table ``model_comparisons`` with their settings and figures.
    """
    ws, inputs = Workspace.for_session(spark, data_dir), tables_state(spark, data_dir, INPUTS)
    complete = prep.complete_rows(stored_training_table(spark, data_dir), TEAM_FEATURES)
    split = prep.with_split(complete, TEAM_KEY, TEST_FRACTION, SPLIT_SEED)
    train, test = (split.where(F.col("split") == part) for part in ("train", "test"))
    layers = [len(TEAM_FEATURES), HIDDEN_UNITS, 2]
    kinds = {
        "Random Forest": forest.team_pipeline(TEAM_FEATURES, settings),
        "Boosted Trees": forest.scaled_pipeline(TEAM_FEATURES, GBTClassifier(maxIter=40, maxDepth=3, stepSize=0.1, seed=SPLIT_SEED)),
        "Neural Network": forest.scaled_pipeline(TEAM_FEATURES, MultilayerPerceptronClassifier(layers=layers, maxIter=200, seed=SPLIT_SEED)),
    }
    models = {name: pipeline.fit(train) for name, pipeline in kinds.items()}
    rows = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    figures = []
    for name, model in models.items():
        scored = forest.score(model, test, ["label"])
        accuracy = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
        figures.append((name, rows.get("train", 0), rows.get("test", 0), accuracy, auc_by_group(scored, []).first().auc))
    best = min(figures, key=lambda f: (*(float("inf") if x is None else -x for x in (f[4], f[3])), f[0]))[0]
    registry.save_model(spark, ws, "best_team_model", inputs, models[best])
    report = spark.createDataFrame(
        [(*f, f[0] == best) for f in figures], "model string, train_rows long, test_rows long, accuracy double, auc double, chosen boolean")
    chosen_settings = {name: json.dumps({p.name: str(v) for p, v in model.stages[-1].extractParamMap().items()}) for name, model in models.items()}
    run = spark.createDataFrame([(name, text) for name, text in chosen_settings.items()], "model string, settings string")
    now = F.lit(datetime.datetime.now(datetime.timezone.utc))
    write_table(report.join(run, "model").select(F.lit(str(uuid.uuid4())).alias("run_id"), now.alias("compared_at"), "*"), ws.table("model_comparisons"), mode="append")
    return report


def serving_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the feature values sent for scoring lie from those that the serving model learned from."""
    table = stored_training_table(spark, data_dir)
    prepare(spark)
    landed = Tables(spark, data_dir)
    served = {
        "requests": messages.validate_requests(landed.prediction_requests),  # only valid ones have values
        "updates": messages.decode_stat_updates(landed.stat_updates),
    }

    def values(rows: DataFrame, source: str, reference: bool) -> DataFrame:
        features = rows.select(*(F.col(c).cast("double").alias(c) for c in SERVING_FEATURES)).unpivot([], SERVING_FEATURES, "feature", "value")
        return features.select(F.lit(source).alias("source"), "feature", "value", F.lit(reference).alias("reference"))

    learned = table.where(F.col("label").isNotNull())
    sides = [values(rows, source, False).union(values(learned, source, True)) for source, rows in served.items()]
    found = distribution_distance(sides[0].union(sides[1]), ["source", "feature"])
    every = spark.createDataFrame([(s, f) for s in served for f in SERVING_FEATURES], "source string, feature string")
    return every.join(found, ["source", "feature"], "left").select(
        "source", "feature", *(F.coalesce(c, F.lit(0)).cast("long").alias(n) for c, n in (("reference_count", "training_count"), ("other_count", "served_count"))),
        F.col("reference_mean").alias("training_mean"), F.col("other_mean").alias("served_mean"), F.col("distance").alias("drift"))
