"""League tables: season totals, ranks, top-six labels and previous-season ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.operators.sequences import with_previous_value

TEAM_SEASON = ["league", "season", "team_name"]


def season_standings(matches: DataFrame) -> DataFrame:
    """One league-table row per (league, season, team_name) from team-match rows.

    Identical repeated rows count once. Results are compared ignoring case; a
    NULL result counts as neither a win, draw nor loss. Expected-goal sums are
    rounded half-even to one decimal.
    """
    result = F.upper("result")
    return (
        matches.dropDuplicates()
        .groupBy(*TEAM_SEASON)
        .agg(
            F.count(F.lit(1)).alias("games_played"),
            F.count_if(result == "W").alias("wins"),
            F.count_if(result == "D").alias("draws"),
            F.count_if(result == "L").alias("losses"),
            F.sum("goals").alias("goals_for"),
            F.sum("goals_against").alias("goals_against"),
            F.sum("pts").cast("bigint").alias("points"),
            F.bround(F.sum("xg"), 1).alias("xg"),
            F.bround(F.sum("xga"), 1).alias("xga"),
        )
    )


def with_points_rank(standings: DataFrame, group: list[str] | None = None,
                     points: str = "points") -> DataFrame:
    """ranking = 1 + the number of teams of the same season with more points.

    Ties share the lowest rank and leave gaps; goal difference does not break ties.
    """
    group = group or ["league", "season"]
    return standings.withColumn("_points", F.col(points)).transform(
        lambda df: with_rank_by_value(df, group, "_points", "ranking")).drop("_points")


def with_rank_by_value(df: DataFrame, group: list[str], value: str, out: str) -> DataFrame:
    """``out`` = 1 + the number of rows of the group with a greater ``value`` (NULLs rank last).
    """
    order = F.col(value).desc_nulls_last()
    return df.withColumn(out, F.rank().over(Window.partitionBy(*group).orderBy(order)).cast("int"))


def with_top_n_label(df: DataFrame, n: int = 6, rank_col: str = "ranking",
                     label_col: str = "top_6_label") -> DataFrame:
    """1 when the rank is at most ``n``, else 0 (a NULL rank gives 0); ties can give more than n."""
    return df.withColumn(label_col, F.when(F.col(rank_col) <= n, 1).otherwise(0).cast("int"))


def season_table(matches: DataFrame, n: int = 6) -> DataFrame:
    """Ranked, labelled league tables sorted as printed: season, points descending, name."""
    table = with_top_n_label(with_points_rank(season_standings(matches)), n)
    return table.orderBy("league", "season", F.col("points").desc(), "team_name")


def with_previous_rank(table: DataFrame, key: list[str] | None = None,
                       order: str = "season", rank_col: str = "ranking",
                       out: str = "previous_season_rank") -> DataFrame:
    """The rank of the team's previous row present (even across missed seasons); 0 for the first."""
    key = key or ["league", "team_name"]
    prev = with_previous_value(table, key, [order], rank_col, "_prev_rank")
    return prev.withColumn(out, F.coalesce(F.col("_prev_rank"), F.lit(0)).cast("int")).drop("_prev_rank", "_has_previous")


def top_n_history(matches: DataFrame, n: int = 6) -> DataFrame:
    """Teams that finished in each season's top n, with their previous season's rank."""
    table = with_top_n_label(with_points_rank(season_standings(matches)), n)
    return (
        with_previous_rank(table)
        .where(F.col("top_6_label") == 1)
        .select("league", "season", "team_name", "points", "ranking", "previous_season_rank")
    )
