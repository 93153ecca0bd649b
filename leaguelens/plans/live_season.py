"""Jobs about the season that is being played: its forecast, what drives it, and how it may end."""

from __future__ import annotations

import datetime
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.functions.columns import season_label, season_start_year
from leaguelens.models import forest, registry
from leaguelens.operators import prep
from leaguelens.operators.calibration import calibrate
from leaguelens.operators.drivers import forecast_drivers
from leaguelens.operators.forecasts import latest_run_rows
from leaguelens.operators.match_results import match_results
from leaguelens.operators.projection import project_season
from leaguelens.operators.standings import season_table
from leaguelens.operators.team_features import SERVING_FEATURES, TEAM_FEATURES
from leaguelens.plans.league_tables import SEASON_TABLE_SQL
from leaguelens.plans.model_checks import season_examples
from leaguelens.plans.players import LIVE_SEASON, PageData
from leaguelens.plans.reports import LATEST_RUN_ROWS_SQL
from leaguelens.plans.training import INPUTS, serving_model, stored_training_table
from leaguelens.session import Workspace, prepare
from leaguelens.sources.storage import read_stored, write_and_reload, write_table
from leaguelens.sources.tables import Tables, tables_state


def live_forecast(teams: DataFrame, table: DataFrame, season: str, settings: forest.ForestSettings) -> tuple[DataFrame, PipelineModel | None]:
    """The top-six forecast of ``season`` for its ``teams`` (league, team_id, team_name), and the fitted model.

    Features come from each team's row of the season before in the training ``table``; the model learns how
    such features went with the next season's outcome, from earlier seasons only. Teams without a whole row
    are not ``scored`` and get probability 0. So do all, with None as the model, if only one outcome is known.
    """
    before = season_label(season_start_year(F.lit(season)), -1)
    known = season_examples(table).where(F.col("actual_label").isNotNull() & (F.col("season") <= before)).withColumnRenamed("actual_label", "label")
    model = None
    if known.select("label").distinct().count() == 2:
        model = forest.team_pipeline(TEAM_FEATURES, settings).fit(known)
        last = prep.complete_rows(table.where(F.col("season") == before), TEAM_FEATURES, label=None)
        teams = teams.join(forest.score(model, last, ["league", "team_name"]).drop("prediction"), ["league", "team_name"], "left")
    else:
        teams = teams.withColumn("probability", F.lit(None).cast("double"))
    found = F.coalesce("probability", F.lit(0.0))
    return teams.select(
        "league", F.lit(season).alias("season"), "team_id", "team_name", F.col("probability").isNotNull().alias("scored"),
        found.alias("probability"), (found > 0.5).cast("int").alias("prediction")), model


def live_forecast_run(spark: SparkSession, data_dir: str, settings: forest.ForestSettings = forest.TEAM_FOREST) -> DataFrame:
    """Forecast the live season's top six and add the run to the table ``forecast_runs``.

    Earlier runs stay as they are. A run names the folder of its model as the version.
    """
    prepare(spark)
    ws, inputs = Workspace.for_session(spark, data_dir), tables_state(spark, data_dir, INPUTS)
    teams = PageData(spark, data_dir).season_tables.where(F.col("season") == LIVE_SEASON).select("league", "team_id", "team_name")
    rows, model = live_forecast(teams, stored_training_table(spark, data_dir), LIVE_SEASON, settings)
    version = registry.save_model(spark, ws, "live_forecast", inputs, model) if model else None
    run = str(uuid.uuid4())
    write_table(rows.select(
        F.xxhash64(F.lit(run), "league", "team_id").alias("forecast_id"), F.lit(run).alias("run_id"),
        F.lit(version).cast("string").alias("model_version"),
        F.lit(datetime.datetime.now(datetime.timezone.utc)).alias("scored_at"), "*"), ws.table("forecast_runs"), mode="append")
    return read_stored(spark, ws.table("forecast_runs")).where(F.col("run_id") == run).select(rows.columns)


def team_forecast_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each team's latest season, how far every feature moves its forecast away from a typical team's."""
    table = stored_training_table(spark, data_dir)
    numbers = table.select(*(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in SERVING_FEATURES))
    latest = table.groupBy("league", "team_name").agg(F.max_by(F.struct("season", *SERVING_FEATURES), "season").alias("row"))
    rows = prep.complete_rows(latest.select("league", "team_name", "row.*"), SERVING_FEATURES, label=None)
    found = forecast_drivers(serving_model(spark, data_dir), rows, prep.exact_medians(numbers, SERVING_FEATURES), ["league", "team_name", "season"])
    return write_and_reload(found, Workspace.for_session(spark, data_dir).table("team_forecast_drivers"))


def season_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected final points and the chance of a top-six place for each team of the live season."""
    live = PageData(spark, data_dir, materialize=True).season_tables.where(F.col("season") == LIVE_SEASON)
    ws = Workspace.for_session(spark, data_dir)
    teams = write_and_reload(live, ws.table("live_table"))
    return project_season(teams, match_results(Tables(spark, data_dir).match_events))


def calibrated_live_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live season's forecasts with probabilities corrected by the outcomes of earlier forecasts."""
    prepare(spark)
    landed = Tables(spark, data_dir)
    rows = latest_run_rows(landed.team_forecasts).where(F.col("probability").between(0, 1))
    outcomes = season_table(landed.team_matches).select("league", "season", "team_name", F.col("top_6_label").alias("outcome"))
    past = rows.where(F.col("season") < LIVE_SEASON).join(outcomes, ["league", "season", "team_name"])
    live = rows.where(F.col("season") == LIVE_SEASON).select("forecast_id", "league", "team_name", "probability")
    return calibrate(live, past)


# The same result stated in DuckDB SQL: at each probability, the greatest over all earlier starts of the
# least mean outcome up to any later end.
CALIBRATED_LIVE_FORECAST_SQL = f"""
WITH f AS (SELECT * FROM {LATEST_RUN_ROWS_SQL} WHERE probability BETWEEN 0 AND 1),
p AS (SELECT probability AS x, sum(top_6_label)::DOUBLE AS hits, count(*)::DOUBLE AS n
      FROM f JOIN ({SEASON_TABLE_SQL}) t USING (league, season, team_name) WHERE season < '{LIVE_SEASON}' GROUP BY ALL),
c AS (SELECT x, sum(hits) OVER o AS hits_to, sum(n) OVER o AS n_to, hits, n FROM p WINDOW o AS (ORDER BY x)),
means AS (SELECT a.x AS low, b.x AS x, (b.hits_to - a.hits_to + a.hits) / (b.n_to - a.n_to + a.n) AS mean FROM c a JOIN c b ON a.x <= b.x),
least AS (SELECT low, x, min(mean) OVER (PARTITION BY low ORDER BY x DESC) AS mean FROM means),
curve AS (SELECT x, max(mean) AS y FROM least GROUP BY x),
live AS (SELECT forecast_id, league, team_name, probability FROM f WHERE season = '{LIVE_SEASON}'),
ends AS (SELECT l.forecast_id, max(x) FILTER (WHERE x <= probability) AS x0, max(y) FILTER (WHERE x <= probability) AS y0,
                min(x) FILTER (WHERE x >= probability) AS x1, min(y) FILTER (WHERE x >= probability) AS y1
         FROM live l LEFT JOIN curve ON true GROUP BY l.forecast_id)
SELECT live.*, CASE WHEN x0 IS NULL THEN y1 WHEN x1 IS NULL OR x1 = x0 THEN y0 ELSE y0 + (y1 - y0) * (probability - x0) / (x1 - x0) END
         AS calibrated_probability, (SELECT coalesce(sum(n), 0) FROM p)::BIGINT AS past_forecasts
FROM live JOIN ends USING (forecast_id)
"""
