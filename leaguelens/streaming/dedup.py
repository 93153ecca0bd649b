"""Message de-duplication as a stream, with no per-message state kept by the stream.

Each micro-batch is reduced to one partial row per distinct message content
(its lowest-offset landing and a copy count) and stored under its batch id.
Readers fold the partials: the lowest offset over all batches and the sum of
the counts. Copies that arrive days apart still count together, restarts
re-write only their own batch, and the stream's state does not grow with the
number of distinct messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leaguelens.operators.events import CONTENT, dedup_messages
from leaguelens.streaming import upsert

FIRST_LANDING = ["msg_offset", "topic_partition", "arrival_ts"]


def start_dedup(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    def store_partials(batch: DataFrame, batch_id: int) -> None:
        upsert.write_batch(dedup_messages(batch), table_path, batch_id, _fold)

    writer = (stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(store_partials))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_dedup(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per distinct content, folded from the stored partials."""
    return _fold(upsert.read_batches(spark, table_path))


def _fold(partials: DataFrame) -> DataFrame:
    folded = partials.groupBy(*CONTENT).agg(
        F.min_by(F.struct(*FIRST_LANDING), "msg_offset").alias("_first"),
        F.sum("copies").alias("copies"))
    return folded.select(*[F.col(f"_first.{c}").alias(c) for c in FIRST_LANDING], *CONTENT,
                         F.col("copies").cast("bigint"))
