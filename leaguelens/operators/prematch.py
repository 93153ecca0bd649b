"""What was known of each team when a match began, beside the match's result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.operators.events import with_event_time
from leaguelens.operators.match_results import match_results
from leaguelens.operators.ranking import with_prefix_max
from leaguelens.sources.messages import STAT_FEATURES


def prematch_features(events: DataFrame, updates: DataFrame) -> DataFrame:
    """Each team's latest decoded stat update that had happened and arrived when the match began.

    An update counts from the moment by which it has both happened and arrived. So one pass over a
    team's updates and matches in the order of time finds, for each match, the latest of those before it,
    however many a busy team has. Matches without a start time or an earlier update keep their row.
    """
    started = with_event_time(events).groupBy("match_id").agg(F.min("event_time").alias("started_at"))
    matches = match_results(events).join(started, "match_id", "left").select(
        F.lower("team_name").alias("team"), F.col("started_at").alias("at"), F.lit(1).alias("kind"),
        F.struct("match_id", "team_name", "opponent", "result").alias("match"))
    usable = updates.where(~F.col("malformed") & F.col("team_name").isNotNull() & F.col("event_time").isNotNull())
    known = usable.where(F.col("arrival_ts").isNotNull()).select(
        F.lower("team_name").alias("team"), F.greatest("event_time", "arrival_ts").alias("at"), F.lit(0).alias("kind"),
        F.struct("event_time", "msg_offset", *STAT_FEATURES).alias("update"))
    both = known.unionByName(matches, allowMissingColumns=True)
    latest = with_prefix_max(both, ["team"], ["at", "kind"], "update", "last").where("kind = 1")
    return latest.select(
        "match.match_id", "match.team_name", "match.opponent", F.col("at").alias("started_at"),
        F.col("last.msg_offset").alias("update_offset"), F.col("last.event_time").alias("update_time"),
        *(F.col(f"last.{c}").alias(c) for c in STAT_FEATURES), "match.result")
