"""Jobs over the team training table: summaries, model inputs, team forests and their runs."""

from __future__ import annotations

import datetime
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.models import forest, registry
from leaguelens.models.evaluation import auc_by_group, class_metrics
from leaguelens.operators import prep
from leaguelens.operators.joins import with_single_row
from leaguelens.operators.team_features import SERVING_FEATURES, TEAM_FEATURES
from leaguelens.plans.league_tables import team_training_table_frame
from leaguelens.session import Workspace, prepare
from leaguelens.sources.storage import read_stored, write_and_reload, write_table
from leaguelens.sources.tables import tables_state

TEAM_KEY = ["league", "season", "team_name"]
INPUTS = ["player_seasons", "team_matches", "standings_rows"]
SPLIT_SEED = 42
TEST_FRACTION = 0.2


def stored_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table, materialized once into the workspace so fits and metrics reuse it."""
    prepare(spark)
    ws = Workspace.for_session(spark, data_dir)
    return write_and_reload(team_training_table_frame(spark, data_dir), ws.table("team_training"))


def training_set_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of rows, labels, unlabelled and incomplete rows, and league-seasons."""
    prepare(spark)
    return prep.training_summary(team_training_table_frame(spark, data_dir), TEAM_FEATURES)


def feature_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every missing training feature replaced by its exact median over the whole table."""
    table = stored_training_table(spark, data_dir)
    filled = prep.fill_with_medians(table, TEAM_FEATURES, prep.exact_medians(table, TEAM_FEATURES))
    return filled.select(*TEAM_KEY, *TEAM_FEATURES, "label")


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and non-NULL count of each training feature."""
    prepare(spark)
    return prep.approx_medians(team_training_table_frame(spark, data_dir), TEAM_FEATURES)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 features standardized over complete labelled rows."""
    table = stored_training_table(spark, data_dir)
    kept = prep.complete_rows(table, TEAM_FEATURES)
    return prep.standardize(kept, TEAM_FEATURES).select(*TEAM_KEY, *TEAM_FEATURES, "label")


def training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible ~80/20 train/test assignment of the labelled team-seasons."""
    prepare(spark)
    labelled = team_training_table_frame(spark, data_dir).where(F.col("label").isNotNull())
    return prep.with_split(labelled, TEAM_KEY, TEST_FRACTION, SPLIT_SEED).select(*TEAM_KEY, "split")


def class_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse class-frequency weights for the labelled rows."""
    prepare(spark)
    labelled = team_training_table_frame(spark, data_dir).where(F.col("label").isNotNull())
    return prep.with_balanced_weights(labelled).select(*TEAM_KEY, "label", "weight")


def team_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team, its latest season's rounded averages and squad depth."""
    prepare(spark)
    table = team_training_table_frame(spark, data_dir)
    latest = table.groupBy("league", "team_name").agg(
        F.max_by(F.struct("season", "avg_xg", "avg_goals", "win_ratio", "squad_depth"), "season").alias("r"))
    return latest.select(
        "league", "team_name", F.col("r.season").alias("season"),
        F.bround("r.avg_xg", 2).alias("avg_xg"), F.bround("r.avg_goals", 2).alias("avg_goals"),
        F.bround("r.win_ratio", 2).alias("win_ratio"), F.col("r.squad_depth").alias("squad_depth"))


def _fit_and_report(spark: SparkSession, data_dir: str, features: list[str], model_name: str,
                    settings: forest.ForestSettings) -> tuple[str, DataFrame]:
    """Fit a team pipeline on the hash split, save it with its scores of all complete rows, and append
    its metrics to the runs table. Returns the folder of the model and the row of the run."""
    ws = Workspace.for_session(spark, data_dir)
    inputs = tables_state(spark, data_dir, INPUTS)
    table = stored_training_table(spark, data_dir)
    labelled = table.where(F.col("label").isNotNull())
    complete = prep.complete_rows(labelled, features)
    split = prep.with_split(complete, TEAM_KEY, TEST_FRACTION, SPLIT_SEED)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    model = forest.team_pipeline(features, settings).fit(train)
    scores = forest.score(model, prep.complete_rows(table, features, label=None), [*TEAM_KEY, *features])
    path = registry.save_model(spark, ws, model_name, inputs, model, scores)

    scored = forest.score(model, test, ["label"])
    counts = with_single_row(
        labelled.agg(F.count(F.lit(1)).alias("_labelled")),
        split.agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                  F.count_if(F.col("split") == "test").alias("test_rows")))
    counts = counts.withColumn("skipped_rows", F.col("_labelled") - F.col("train_rows") - F.col("test_rows"))
    auc = auc_by_group(scored, []).select("auc")
    metrics = class_metrics(scored).drop("evaluated")
    run_id = str(uuid.uuid4())
    report = with_single_row(with_single_row(counts.drop("_labelled"), auc), metrics).select(
        F.lit(run_id).alias("run_id"), F.lit(model_name).alias("model"),
        F.lit(datetime.datetime.now(datetime.timezone.utc)).alias("trained_at"),
        F.lit(len(features)).cast("int").alias("num_features"),
        F.lit(settings.num_trees).cast("int").alias("num_trees"),
        F.lit(settings.max_depth).cast("int").alias("max_depth"),
        F.lit(settings.min_instances_per_node).cast("int").alias("min_instances_per_node"),
        "train_rows", "test_rows", "skipped_rows",
        "auc", "accuracy", "weighted_precision", "weighted_recall",
    )
    runs_path = ws.table("model_runs")
    write_table(report, runs_path, mode="append")
    return path, read_stored(spark, runs_path).where(F.col("run_id") == run_id)


def team_forest_training(spark: SparkSession, data_dir: str,
                         settings: forest.ForestSettings = forest.TEAM_FOREST) -> DataFrame:
    """Fit the 15-feature team forest on an 80/20 split, save it, and report hold-out metrics."""
    _, run = _fit_and_report(spark, data_dir, TEAM_FEATURES, "team_forest", settings)
    return run.select("num_trees", "max_depth", "min_instances_per_node", "train_rows", "test_rows",
                      "skipped_rows", "auc", "accuracy", "weighted_precision", "weighted_recall")


def serving_forest_training(spark: SparkSession, data_dir: str,
                            settings: forest.ForestSettings = forest.TEAM_FOREST) -> DataFrame:
    """Fit the seven-feature serving forest used by request and stream scoring, and report it."""
    _, run = _fit_and_report(spark, data_dir, SERVING_FEATURES, "serving_forest", settings)
    return run.select("num_features", "num_trees", "train_rows", "test_rows", "skipped_rows", "auc",
                      "accuracy", "weighted_precision", "weighted_recall")


def _saved(spark: SparkSession, data_dir: str, features: list[str], model_name: str) -> str:
    """The folder of the model saved for the tables as they are now, fitted first if there is none."""
    prepare(spark)
    ws = Workspace.for_session(spark, data_dir)
    path = registry.saved_model_path(spark, ws, model_name, tables_state(spark, data_dir, INPUTS))
    return path or _fit_and_report(spark, data_dir, features, model_name, forest.TEAM_FOREST)[0]


def serving_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The serving model of this dataset."""
    return forest.load_model(_saved(spark, data_dir, SERVING_FEATURES, "serving_forest"))


def model_reload_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved team model and compare its scores with those it gave when it was fitted."""
    path = _saved(spark, data_dir, TEAM_FEATURES, "team_forest")
    before = read_stored(spark, registry.scores_path(path)).withColumnsRenamed(
        {"probability": "probability_before", "prediction": "prediction_before"})
    both = forest.score(forest.load_model(path), before, [*TEAM_KEY, "probability_before", "prediction_before"]).withColumnsRenamed(
        {"probability": "probability_after", "prediction": "prediction_after"})
    same = ((F.col("probability_before") == F.col("probability_after"))
            & (F.col("prediction_before") == F.col("prediction_after")))
    return both.select(*TEAM_KEY, "probability_before", "probability_after", "prediction_before",
                       "prediction_after", same.alias("same"))


# The same results stated in DuckDB SQL, over the landed tables registered as views under
# their names; the tests compare each job with its statement.
def _training_sql() -> str:
    from leaguelens.plans.league_tables import TEAM_TRAINING_TABLE_SQL
    return TEAM_TRAINING_TABLE_SQL


_FEATURES_SQL = ", ".join(TEAM_FEATURES)

TRAINING_SET_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE label = 1)::BIGINT AS positives,
       count(*) FILTER (WHERE label = 0)::BIGINT AS negatives,
       count(*) FILTER (WHERE label IS NULL)::BIGINT AS unlabelled,
       count(*) FILTER (WHERE {" OR ".join(f"{c} IS NULL" for c in TEAM_FEATURES)})::BIGINT AS incomplete_rows,
       count(DISTINCT (league, season))::BIGINT AS seasons
FROM ({_training_sql()})
"""

FEATURE_MEDIAN_FILL_SQL = f"""
WITH t AS ({_training_sql()}),
m AS (SELECT {", ".join(f"median({c}::DOUBLE) AS m_{c}" for c in TEAM_FEATURES)} FROM t)
SELECT league, season, team_name, {", ".join(f"coalesce({c}::DOUBLE, m_{c}) AS {c}" for c in TEAM_FEATURES)}, label
FROM t, m
"""

STANDARDIZED_FEATURES_SQL = f"""
WITH k AS (SELECT * FROM ({_training_sql()}) WHERE label IS NOT NULL
           AND {" AND ".join(f"{c} IS NOT NULL AND NOT isnan({c}::DOUBLE)" for c in TEAM_FEATURES)}),
s AS (SELECT {", ".join(f"avg({c}::DOUBLE) AS a_{c}, stddev_samp({c}::DOUBLE) AS s_{c}" for c in TEAM_FEATURES)}
      FROM k)
SELECT league, season, team_name,
       {", ".join(f"CASE WHEN s_{c} IS NULL OR s_{c} = 0 THEN 0.0 ELSE ({c} - a_{c}) / s_{c} END AS {c}"
                  for c in TEAM_FEATURES)}, label
FROM k, s
"""

CLASS_BALANCE_WEIGHTS_SQL = f"""
WITH t AS (SELECT league, season, team_name, label FROM ({_training_sql()}) WHERE label IS NOT NULL),
c AS (SELECT label, count(*) AS n_c FROM t GROUP BY label),
n AS (SELECT sum(n_c) AS n, count(*) AS k FROM c)
SELECT league, season, team_name, label, n / (k * n_c) AS weight FROM t JOIN c USING (label), n
"""

TEAM_PROFILE_SQL = f"""
SELECT league, team_name, arg_max(season, season) AS season,
       round_even(arg_max(avg_xg, season), 2) AS avg_xg, round_even(arg_max(avg_goals, season), 2) AS avg_goals,
       round_even(arg_max(win_ratio, season), 2) AS win_ratio, arg_max(squad_depth, season) AS squad_depth
FROM ({_training_sql()}) GROUP BY league, team_name
"""
