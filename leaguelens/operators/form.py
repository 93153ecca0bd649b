"""Recent form: a summary of each team's previous matches within the season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.operators.sequences import with_previous_rows


def last_n_form(matches: DataFrame, n: int = 5) -> DataFrame:
    """For every team-match: games, points, goals and results of the previous ``n`` matches.

    Identical repeated rows count once. Matches are ordered by kickoff, then
    match_id, within (league, season, team_name); results are upper-cased,
    most recent first, with '?' for a missing result.
    """
    rows = matches.dropDuplicates()
    previous = with_previous_rows(rows, ["league", "season", "team_name"], ["kickoff", "match_id"],
                                  ["pts", "goals", "goals_against", "result"], n, "_form")
    form = F.col("_form")

    def total(field: str, zero):
        return F.aggregate(form, zero, lambda acc, x: acc + F.coalesce(x[field], zero))

    return previous.select(
        "league", "season", "team_name", "match_id", "kickoff",
        F.size(form).cast("int").alias("form_games"),
        total("pts", F.lit(0).cast("bigint")).alias("form_points"),
        total("goals", F.lit(0.0)).alias("form_goals_for"),
        total("goals_against", F.lit(0.0)).alias("form_goals_against"),
        F.array_join(F.transform(form, lambda x: F.coalesce(F.upper(x["result"]), F.lit("?"))), "").alias("form_text"),
    )
