"""Results of live matches from their event messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.operators.events import CONTENT

#: Tasks that look for repeated messages. Each holds its share of the distinct ones, whatever the size of the files.
DEDUP_TASKS = 200


def _teams(events: DataFrame) -> DataFrame:
    """Per match its number of ``teams`` and, of two, both: key (the name in lower case) and usual spelling."""
    name = F.explode(F.array("team_name", "opponent")).alias("name")
    pairings = events.select("match_id", "team_name", "opponent").distinct()
    named = pairings.select("match_id", name).where(F.col("name").isNotNull())
    teams = named.groupBy("match_id", F.lower("name").alias("key")).agg(F.min("name").alias("name"))
    team = F.struct("key", "name")
    return teams.groupBy("match_id").agg(F.count("*").alias("teams"), F.min(team).alias("first"), F.max(team).alias("second"))


def _distinct_messages(events: DataFrame) -> DataFrame:
    """The content of each message once. Messages are dealt out before they are compared: nearly all are
    distinct, so that comparing them where they are read would hold a whole file's messages in memory."""
    return events.select(*CONTENT).repartition(DEDUP_TASKS, *CONTENT).distinct()


def unclear_matches(events: DataFrame) -> DataFrame:
    """Matches whose messages do not name exactly two teams: match_id and the number of teams."""
    known = events.where(F.col("match_id").isNotNull())
    teams = known.select("match_id").distinct().join(_teams(known), "match_id", "left")
    return teams.select("match_id", F.coalesce("teams", F.lit(0)).alias("teams")).where("teams != 2")


def match_results(events: DataFrame) -> DataFrame:
    """One row per team and match with exactly two teams: result, goals, expected goals and possession.

    Repeated messages count once. Names are compared in lower case, and each team goes by the spelling
    of the match that sorts first. A team's figures come from its own events; its opponent's give
    goals_against and xga.
    """
    known = events.where(F.col("match_id").isNotNull())
    figures = _distinct_messages(known.where(F.col("team_name").isNotNull())).groupBy("match_id", F.lower("team_name").alias("key")).agg(
        F.sum("goals").alias("goals"), F.sum("xg").alias("xg"), F.avg("possession").alias("possession"))
    sides = F.explode(F.array(F.struct(F.col("first").alias("own"), F.col("second").alias("other")),
                              F.struct(F.col("second").alias("own"), F.col("first").alias("other")))).alias("side")
    both = _teams(known).where("teams = 2").select("match_id", sides).select(
        "match_id", F.col("side.own.name").alias("team_name"), F.col("side.other.name").alias("opponent"),
        F.col("side.own.key").alias("key"), F.col("side.other.key").alias("other_key"))
    against = figures.select("match_id", F.col("key").alias("other_key"), F.col("goals").alias("goals_against"), F.col("xg").alias("xga"))
    rows = both.join(figures, ["match_id", "key"], "left").join(against, ["match_id", "other_key"], "left")
    rows = rows.withColumns({c: F.coalesce(c, F.lit(0.0)) for c in ("goals", "goals_against", "xg", "xga")})
    ahead = F.signum(F.col("goals") - F.col("goals_against"))
    return rows.select(
        "match_id", "team_name", "opponent", F.when(ahead > 0, "W").when(ahead < 0, "L").otherwise("D").alias("result"),
        "goals", "goals_against", "xg", "xga", "possession", F.when(ahead > 0, 3).when(ahead < 0, 0).otherwise(1).alias("pts"))
