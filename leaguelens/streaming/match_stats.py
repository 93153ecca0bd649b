"""Sliding-window match statistics as a stream.

Events get a parsed event time and a 10-minute watermark; repeated landings
of one offset are dropped within the watermark; the window aggregate is the
batch one. In append mode each window-team row is emitted once, when the
watermark passes its end; in update mode changed rows are merged into a
table. One ``foreachBatch`` computes each micro-batch once and writes all
sinks, each keyed by batch id so a re-run batch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leaguelens.operators import events
from leaguelens.streaming import upsert

WATERMARK = "10 minutes"


def windowed(stream: DataFrame) -> DataFrame:
    """The window aggregate over a stream of landed events, with the watermark applied."""
    timed = events.with_event_time(stream).where(F.col("event_time").isNotNull())
    timed = timed.withWatermark("event_time", WATERMARK).dropDuplicates(["msg_offset", "event_time"])
    return events.window_stats(timed)


def _fanout(table_path: str, messages_path: str | None, preview: bool):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*events.WINDOW_STATS_COLUMNS).persist()
        try:
            upsert.write_batch(batch, table_path, batch_id)
            if messages_path:
                upsert.write_batch(events.encode_messages(batch, keep=("window_start",)), messages_path, batch_id)
            if preview:
                batch.show(20, truncate=False)
        finally:
            batch.unpersist()

    return write


def _start(writer, available_now: bool, state_partitions: int | None, spark) -> StreamingQuery:
    """Start ``writer``; ``state_partitions`` sizes the state store on the first start only.

    The number of state partitions is fixed by the first start and kept in the
    checkpoint; later restarts reuse it whatever the session setting.
    """
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def start_append(stream: DataFrame, table_path: str, messages_path: str | None, checkpoint: str,
                 available_now: bool = True, preview: bool = False,
                 state_partitions: int | None = None) -> StreamingQuery:
    """Append final window rows to a table and publish them as JSON messages (one pass per batch)."""
    writer = (windowed(stream).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_fanout(table_path, messages_path, preview)))
    return _start(writer, available_now, state_partitions, stream.sparkSession)


def start_upsert(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
                 state_partitions: int | None = None) -> StreamingQuery:
    """Merge every changed window-team row into a table keyed by (window_start, team_name)."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert.write_batch(batch.select(*events.WINDOW_STATS_COLUMNS), table_path, batch_id, _current)

    writer = (windowed(stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(merge))
    return _start(writer, available_now, state_partitions, stream.sparkSession)


def _current(rows: DataFrame) -> DataFrame:
    return upsert.current_rows(rows, ["window_start", "team_name"])


def read_appended(spark, table_path: str) -> DataFrame:
    """All window rows appended so far."""
    return spark.read.parquet(table_path).select(*events.WINDOW_STATS_COLUMNS)


def read_upserted(spark, table_path: str) -> DataFrame:
    """The current value of every window-team row."""
    return _current(upsert.read_batches(spark, table_path)).select(*events.WINDOW_STATS_COLUMNS)


def start_preview(stream: DataFrame, sink: str = "console", name: str = "window_stats_preview",
                  available_now: bool = True) -> StreamingQuery:
    """Show the final window rows untruncated on the console, or keep them in an in-memory table.

    ``sink="memory"`` registers the rows under ``name`` for inspection with SQL.
    """
    writer = windowed(stream).writeStream.outputMode("append").format(sink)
    writer = writer.option("truncate", "false") if sink == "console" else writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
