"""Stream jobs over landed topic tables, each run until it has taken in all that has landed.

A job keeps its table and its checkpoint in the workspace of the dataset. A further call, also after
a failure, goes on from the checkpoint and reads only files that have landed since. If a file that it
has read was replaced or removed, the job starts anew. The number of state partitions is fixed by the
first call.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.operators.events import with_event_time
from leaguelens.plans.training import serving_model
from leaguelens.session import Workspace, prepare
from leaguelens.sources.storage import is_stored, read_stored, write_table
from leaguelens.sources.tables import schema_of, table_files, table_path
from leaguelens.streaming import archive, dedup, latency, match_stats, stat_updates
from leaguelens.streaming.sources import landed_stream

FILES_PER_BATCH = 1000
STATE_PARTITIONS = 32
PERIODS = [5, 60, 1440]
#: Message fields that older producers do not send.
LATER_FIELDS = ("shots", "shots_on_target")


def _job_folder(spark: SparkSession, data_dir: str, table: str, job: str) -> str:
    """Where the job keeps its results: the last folder, as long as all files seen there are unchanged."""
    ws, files = Workspace.for_session(spark, data_dir), table_files(spark, data_dir, table)
    seen_files = f"{ws.stream(job)}/inputs"
    folder = None
    if is_stored(spark, seen_files):
        seen = read_stored(spark, seen_files)
        folder = seen.agg(F.max_by("folder", "seen_at")).first()[0]
        if not seen.where(F.col("folder") == folder).join(files, files.columns, "left_anti").isEmpty():
            folder = None
    folder = folder or f"{ws.stream(job)}/{uuid.uuid4().hex}"
    write_table(files.select(F.lit(folder).alias("folder"), F.current_timestamp().alias("seen_at"), "*"), seen_files, mode="append")
    return folder


def _topic(spark: SparkSession, data_dir: str, table: str, job: str) -> tuple[DataFrame, str]:
    prepare(spark)
    folder = _job_folder(spark, data_dir, table, job)
    # Braces make the path a pattern: Spark streams a table that is a single file only through one.
    landed = table_path(data_dir, f"{{{table}}}")
    return landed_stream(spark, landed, table, FILES_PER_BATCH), folder


def _final_windows(spark: SparkSession, data_dir: str, state_partitions: int) -> str:
    events, folder = _topic(spark, data_dir, "match_events", "match_stats")
    match_stats.start_append(events, f"{folder}/window_stats", f"{folder}/messages", f"{folder}/checkpoint",
                             state_partitions=state_partitions).awaitTermination()
    return folder


def match_stats_stream(spark: SparkSession, data_dir: str, state_partitions: int = STATE_PARTITIONS) -> DataFrame:
    """Final sliding-window statistics per team, appended once the watermark has passed a window."""
    folder = _final_windows(spark, data_dir, state_partitions)
    return match_stats.read_appended(spark, f"{folder}/window_stats")


def window_stats_publish_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same final rows as JSON messages keyed by team, each published once."""
    folder = _final_windows(spark, data_dir, STATE_PARTITIONS)
    return spark.read.parquet(f"{folder}/messages").select("window_start", "key", "value")


def window_stats_upsert_stream(spark: SparkSession, data_dir: str,
                               state_partitions: int = STATE_PARTITIONS) -> DataFrame:
    """Sliding-window statistics per team, kept current while a window still changes."""
    events, folder = _topic(spark, data_dir, "match_events", "window_upsert")
    match_stats.start_upsert(events, f"{folder}/window_stats", f"{folder}/checkpoint",
                             state_partitions=state_partitions).awaitTermination()
    return match_stats.read_upserted(spark, f"{folder}/window_stats")


def stat_update_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """One prediction for every team-stat update."""
    updates, folder = _topic(spark, data_dir, "stat_updates", "stat_scoring")
    model = serving_model(spark, data_dir)
    stat_updates.start_scoring(updates, model, f"{folder}/scores", f"{folder}/checkpoint").awaitTermination()
    scores = spark.read.parquet(f"{folder}/scores")
    return scores.select([F.col(c) for c in stat_updates.SCORED_COLUMNS if c != "processed_at"])


def team_stat_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's latest valid stat update."""
    updates, folder = _topic(spark, data_dir, "stat_updates", "stat_latest")
    stat_updates.start_latest(updates, f"{folder}/latest", f"{folder}/checkpoint").awaitTermination()
    return stat_updates.read_latest(spark, f"{folder}/latest")


def match_event_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct event messages with their first landing and the number of copies."""
    events, folder = _topic(spark, data_dir, "match_events", "event_dedup")
    dedup.start_dedup(events, f"{folder}/partials", f"{folder}/checkpoint").awaitTermination()
    return dedup.read_dedup(spark, f"{folder}/partials")


def latency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency percentiles per endpoint for periods of five minutes, an hour and a day."""
    requests, folder = _topic(spark, data_dir, "request_log", "latency_rollup")
    latency.start_rollup(requests, f"{folder}/summaries", f"{folder}/checkpoint").awaitTermination()
    return latency.percentiles(latency.read_summaries(spark, f"{folder}/summaries"), PERIODS)


def match_event_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archive of match events holds for each day of play; events without a time have none."""
    events, folder = _topic(spark, data_dir, "match_events", "event_archive")
    dated = with_event_time(events).withColumn(archive.DAY, F.to_date("event_time"))
    table = archive.Archive(spark, f"{folder}/archive", schema_of("match_events"), "msg_offset")
    archive.start_archive(dated, table, f"{folder}/checkpoint", LATER_FIELDS).awaitTermination()
    rows = table.read()
    shots = F.count("shots") if "shots" in rows.columns else F.lit(0).cast("long")
    return rows.groupBy(archive.DAY).agg(
        F.count("*").alias("events"), F.count_distinct("match_id").alias("matches"), shots.alias("with_shots"),
        F.min("arrival_ts").alias("first_arrival"), F.max("arrival_ts").alias("last_arrival"))
