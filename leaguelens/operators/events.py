"""Landed match events: validation, de-duplication, sliding-window statistics and lateness.

The same window aggregate serves batch and stream. Lateness is judged against
a running event-time watermark in arrival order, computed as a distributed
prefix maximum rather than a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.functions.columns import parse_utc_timestamp
from leaguelens.session import checkpoint_root

CONTENT = ["match_id", "team_name", "opponent", "xg", "goals", "possession", "shots", "shots_on_target",
           "timestamp"]
WINDOW_LENGTH = "5 minutes"
WINDOW_SLIDE = "1 minute"
WATERMARK_DELAY_SECONDS = 600
WINDOW_STATS_COLUMNS = ["window_start", "window_end", "team_name", "avg_xg", "total_goals", "avg_possession",
                        "total_shots", "shots_on_target", "events_count"]
_NO_TIME = -(1 << 63)


def with_event_time(events: DataFrame, source: str = "timestamp", out: str = "event_time") -> DataFrame:
    return events.withColumn(out, parse_utc_timestamp(F.col(source)))


def distinct_landings(events: DataFrame) -> DataFrame:
    """Rows sharing a msg_offset are one landing counted once (they are identical)."""
    return events.dropDuplicates(["msg_offset"])


def validate(events: DataFrame) -> DataFrame:
    """Per msg_offset: copies landed, parsed event time and the first problem (NULL when valid)."""
    per_offset = events.groupBy("msg_offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.any_value("timestamp", ignoreNulls=True).alias("timestamp"),
        F.any_value("team_name", ignoreNulls=True).alias("team_name"),
        F.any_value("match_id", ignoreNulls=True).alias("match_id"),
    )
    timed = with_event_time(per_offset)
    problem = (F.when(F.col("event_time").isNull(), F.lit("bad_time"))
               .when(F.col("team_name").isNull(), F.lit("no_team"))
               .when(F.col("match_id").isNull(), F.lit("no_match")))
    return timed.select("msg_offset", "copies", "event_time", problem.alias("problem"))


def dedup_messages(events: DataFrame) -> DataFrame:
    """One row per distinct message content: its lowest-offset landing and the number of copies.

    NULLs compare equal. Copies are combined map-side before the shuffle, so a
    message landed many times costs one row per task.
    """
    first = F.min_by(F.struct("msg_offset", "topic_partition", "arrival_ts"), "msg_offset")
    agg = events.groupBy(*CONTENT).agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
    return agg.select("_first.msg_offset", "_first.topic_partition", "_first.arrival_ts", *CONTENT, "copies")


def window_stats(timed: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Per five-minute window (sliding by one minute) and team: means, sums and event count."""
    win = F.window(time_col, WINDOW_LENGTH, WINDOW_SLIDE)
    agg = timed.groupBy(win.alias("window"), F.col("team_name")).agg(
        F.avg("xg").alias("avg_xg"),
        F.sum("goals").alias("total_goals"),
        F.avg("possession").alias("avg_possession"),
        F.sum("shots").cast("bigint").alias("total_shots"),
        F.sum("shots_on_target").cast("bigint").alias("shots_on_target"),
        F.count("match_id").alias("events_count"),
    )
    return agg.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      *WINDOW_STATS_COLUMNS[2:])


def match_window_stats(events: DataFrame) -> DataFrame:
    """Window statistics over the whole event table: one count per landing, parsed times only.

    Events are summed up per team and minute first; only those sums are
    copied into the five windows that hold the minute.
    """
    timed = with_event_time(distinct_landings(events)).where(F.col("event_time").isNotNull())
    sums = [F.sum(c).alias(c) for c in ("xg", "goals", "possession", "shots", "shots_on_target")]
    counts = [F.count(c).alias(f"n_{c}") for c in ("xg", "possession", "match_id")]
    minutes = timed.groupBy(F.date_trunc("minute", "event_time").alias("minute"), "team_name").agg(*sums, *counts)
    window = F.window("minute", WINDOW_LENGTH, WINDOW_SLIDE).alias("window")
    return minutes.groupBy(window, "team_name").agg(
        F.try_divide(F.sum("xg"), F.sum("n_xg")).alias("avg_xg"),
        F.sum("goals").alias("total_goals"),
        F.try_divide(F.sum("possession"), F.sum("n_possession")).alias("avg_possession"),
        F.sum("shots").cast("bigint").alias("total_shots"),
        F.sum("shots_on_target").cast("bigint").alias("shots_on_target"),
        F.sum("n_match_id").alias("events_count"),
    ).select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *WINDOW_STATS_COLUMNS[2:])


def late_events(events: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Landings whose event time is behind the watermark when they arrive.

    The watermark before a row is the greatest event time of all rows that
    arrived before it (by arrival_ts, then msg_offset), less the delay. Rows
    are range-partitioned in arrival order and checkpointed. A window per
    partition gives the running maximum inside it; the maxima of earlier
    partitions (one row per partition) are joined.
    """
    checkpoint_root(events.sparkSession)
    rows = with_event_time(distinct_landings(events)).select(
        "msg_offset", "team_name", "match_id", "event_time", "arrival_ts",
        F.coalesce(F.unix_micros("event_time"), F.lit(_NO_TIME)).alias("_t"))
    order = ["arrival_ts", "msg_offset"]
    ordered = rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    part_max = ordered.groupBy("_part").agg(F.max("_t").alias("_pmax"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    before = part_max.select("_part", F.coalesce(F.max("_pmax").over(earlier), F.lit(_NO_TIME)).alias("_before"))
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = ordered.withColumn("_prior", F.max("_t").over(inside))
    return _flag_late(within.join(before, "_part").withColumn("_seen", F.greatest("_prior", "_before")), delay_seconds)


def _flag_late(rows: DataFrame, delay_seconds: int) -> DataFrame:
    seen = F.col("_seen")
    watermark = F.when(seen != _NO_TIME, F.timestamp_micros(seen - delay_seconds * 1_000_000))
    flagged = rows.withColumn("watermark", watermark).where(F.col("event_time") < F.col("watermark"))
    return flagged.select(
        "msg_offset", "team_name", "match_id", "event_time", "arrival_ts", "watermark",
        ((F.unix_micros("watermark") - F.unix_micros("event_time")) / 1e6).alias("lateness_seconds"),
    )


def encode_messages(stats: DataFrame, key: str = "team_name", keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows as (key, value) messages: UTF-8 JSON with every field, NULLs written as null.
    The columns of ``keep`` stand before them."""
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return stats.select(*keep, F.col(key).cast("string").alias("key"),
                        F.to_json(F.struct(*[F.col(c) for c in stats.columns]), options).alias("value"))
