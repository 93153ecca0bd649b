"""Stored forecasts: latest runs, rankings, display text and accuracy against final tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.functions.columns import confidence_text, percent_whole, top_label_text
from leaguelens.models.evaluation import auc_by_group, class_metrics
from leaguelens.operators.joins import with_single_row

LEAGUE_SEASON = ["league", "season"]


def latest_runs(forecasts: DataFrame) -> DataFrame:
    """Per (league, season): the run whose greatest scored_at is latest, greater run_id on ties.

    Pre-aggregated to one row per run before choosing, so the result has one
    row per league-season.
    """
    runs = forecasts.groupBy(*LEAGUE_SEASON, "run_id").agg(F.max("scored_at").alias("_last"))
    return runs.groupBy(*LEAGUE_SEASON).agg(
        F.max_by("run_id", F.struct("_last", "run_id")).alias("run_id"))


def latest_run_rows(forecasts: DataFrame) -> DataFrame:
    """Only the rows of each league-season's latest run."""
    return forecasts.join(latest_runs(forecasts), [*LEAGUE_SEASON, "run_id"], "left_semi")


def display(forecasts: DataFrame) -> DataFrame:
    """Label text, confidence string and whole-number percent for every forecast row."""
    return forecasts.select(
        "forecast_id",
        top_label_text(F.col("prediction")).alias("label"),
        confidence_text(F.col("probability")).alias("confidence"),
        percent_whole(F.col("probability")).alias("percent"),
    )


def current_top_n(forecasts: DataFrame, season: str, n: int = 6) -> DataFrame:
    """Per league, the season's top n teams of the latest run by probability."""
    if not 1 <= n <= 20:
        raise ValueError("n must be between 1 and 20")
    rows = latest_run_rows(forecasts.where(F.col("season") == season)).where(F.col("probability").isNotNull())
    w = Window.partitionBy("league").orderBy(F.col("probability").desc(), F.col("team_name"))
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("league", "rank", "team_name", "probability",
                         confidence_text(F.col("probability")).alias("confidence"))


def team_latest(forecasts: DataFrame) -> DataFrame:
    """Per (league, team_name): the latest-run forecast of its most recent forecast season."""
    rows = latest_run_rows(forecasts)
    return rows.groupBy("league", "team_name").agg(
        F.max_by(F.struct("season", "prediction", "probability"), "season").alias("_r")
    ).select("league", "team_name", "_r.season", "_r.prediction", "_r.probability")


def season_rows(forecasts: DataFrame, season: str) -> DataFrame:
    """All latest-run forecasts of one season."""
    rows = latest_run_rows(forecasts.where(F.col("season") == season))
    return rows.select("league", "team_name", "prediction", "probability", "run_id", "scored_at")


def predicted_top_n(forecasts: DataFrame, n: int = 6) -> DataFrame:
    """Per league-season, the latest run's positive teams ranked by probability, at most n."""
    rows = latest_run_rows(forecasts).where((F.col("prediction") == 1) & F.col("probability").isNotNull())
    w = Window.partitionBy(*LEAGUE_SEASON).orderBy(F.col("probability").desc(), F.col("team_name"))
    ranked = rows.withColumn("predicted_rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("predicted_rank") <= n).select(
        "league", "season", "predicted_rank", "team_name", "probability")


def with_outcomes(forecasts: DataFrame, tables: DataFrame) -> DataFrame:
    """Latest-run forecasts that have a final-table row, with its top_6_label as ``outcome``."""
    outcome = tables.select("league", "season", "team_name", F.col("top_6_label").alias("outcome"))
    return latest_run_rows(forecasts).join(outcome, ["league", "season", "team_name"], "inner")


def summary(forecasts: DataFrame, tables: DataFrame, live_season: str) -> DataFrame:
    """Totals, active teams, last update, probability range and accuracy against final tables."""
    totals = forecasts.agg(
        F.count(F.lit(1)).alias("total_predictions"),
        F.count_distinct(F.when(F.col("season") == live_season, F.struct("league", "team_name")))
        .alias("active_teams"),
        F.max("scored_at").alias("last_update"),
        F.min("probability").alias("min_probability"),
        F.max("probability").alias("max_probability"),
    )
    scored = with_outcomes(forecasts, tables).agg(
        F.avg((F.col("prediction") == F.col("outcome")).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("evaluated"),
    )
    return with_single_row(totals, scored)


def auc_report(forecasts: DataFrame, tables: DataFrame) -> DataFrame:
    """AUC of probabilities against outcomes per league and overall (league NULL)."""
    rows = with_outcomes(forecasts, tables).where(F.col("probability").isNotNull())
    per_league = auc_by_group(rows, ["league"], "probability", "outcome")
    overall = auc_by_group(rows, [], "probability", "outcome").withColumn("league", F.lit(None).cast("string"))
    return per_league.unionByName(overall)


def class_report(forecasts: DataFrame, tables: DataFrame) -> DataFrame:
    """Accuracy, weighted precision and weighted recall of forecast classes against outcomes."""
    return class_metrics(with_outcomes(forecasts, tables), "prediction", "outcome")


def rollup_to_teams(player_scores: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Per team: the greatest predicted class and the greatest probability, each taken on its own."""
    key = key or ["league", "team_name"]
    return player_scores.groupBy(*key).agg(F.max("prediction").alias("prediction"),
                                           F.max("probability").alias("probability"))


def rank_positive_teams(teams: DataFrame, n: int = 6, group: list[str] | None = None) -> DataFrame:
    """Teams predicted positive, numbered 1.. by probability (team name breaks ties), at most n per group."""
    group = group or ["league"]
    w = Window.partitionBy(*group).orderBy(F.col("probability").desc(), F.col("team_name"))
    ranked = teams.where(F.col("prediction") == 1).withColumn("predicted_rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("predicted_rank") <= n)


def season_history(forecasts: DataFrame, tables: DataFrame) -> DataFrame:
    """Each team's seasons with final position, change since its previous season and latest forecast.

    Seasons with only a table or only a forecast stay, with NULL for the other side.
    """
    key = [*LEAGUE_SEASON, "team_name"]
    forecast = latest_run_rows(forecasts).groupBy(*key).agg(F.max_by(F.struct("prediction", "probability"), "forecast_id").alias("forecast"))
    rows = tables.select(*key, "points", "ranking", "top_6_label").join(forecast, key, "full")
    played = F.when(F.col("ranking").isNotNull(), F.struct("season", "points", "ranking"))
    earlier = Window.partitionBy("league", "team_name").orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("played", played).withColumn("before", F.last("played", ignorenulls=True).over(earlier))
    return rows.select(
        *key, "points", "ranking", "top_6_label", F.col("before.season").alias("previous_season"),
        (F.col("points") - F.col("before.points")).alias("points_change"),
        (F.col("ranking") - F.col("before.ranking")).cast("long").alias("ranking_change"),
        "forecast.prediction", "forecast.probability", (F.col("forecast.prediction") == F.col("top_6_label")).alias("correct"))
