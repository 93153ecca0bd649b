"""Team-stat update streams: scoring every update, and keeping each team's latest update."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leaguelens.functions.columns import confidence_text
from leaguelens.models import forest
from leaguelens.sources import messages
from leaguelens.streaming import upsert

SCORED_COLUMNS = ["msg_offset", "team_name", "event_time", "scorable", "prediction", "probability", "confidence",
                  "processed_at"]
LATEST_FIELDS = ["event_time", "msg_offset", *messages.STAT_FEATURES]


def score_updates(decoded: DataFrame, model: PipelineModel) -> DataFrame:
    """Score every decoded update; unscorable ones keep prediction 0, probability 0.0, '0%'.

    Rows missing a feature are given placeholder values so the model keeps
    them, and their results are then overridden, so no row is dropped. The
    same function scores batch and stream.
    """
    if "complete" in decoded.columns:
        scorable = F.col("complete")
    else:
        scorable = F.col("team_name").isNotNull()
        for c in messages.STAT_FEATURES:
            scorable = scorable & F.col(c).isNotNull() & ~F.isnan(c)
    flagged = decoded.withColumn("scorable", scorable)
    filled = flagged.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in messages.STAT_FEATURES})
    scored = forest.score(model, filled, ["msg_offset", "team_name", "event_time", "scorable"])
    ok = F.col("scorable")
    return scored.select(
        "msg_offset", "team_name", "event_time", "scorable",
        F.when(ok, F.col("prediction")).otherwise(F.lit(0)).cast("int").alias("prediction"),
        F.when(ok, F.col("probability")).otherwise(F.lit(0.0)).alias("probability"),
        F.when(ok, confidence_text(F.col("probability"))).otherwise(F.lit("0%")).alias("confidence"),
        F.current_timestamp().alias("processed_at"),
    )


def start_scoring(stream: DataFrame, model: PipelineModel, table_path: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Append one prediction per update to a table through the exactly-once file sink."""
    scored = score_updates(messages.decode_stat_updates(stream, with_complete=True), model)
    writer = (scored.writeStream.outputMode("append").format("parquet")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def valid_updates(decoded: DataFrame) -> DataFrame:
    return decoded.where(~F.col("malformed") & F.col("team_name").isNotNull() & F.col("event_time").isNotNull())


def latest_per_team(decoded: DataFrame) -> DataFrame:
    """Per team_name, the valid update with the greatest (event_time, msg_offset)."""
    latest = valid_updates(decoded).groupBy("team_name").agg(
        F.max_by(F.struct(*LATEST_FIELDS), F.struct("event_time", "msg_offset")).alias("r"))
    return latest.select("team_name", *[F.col(f"r.{c}").alias(c) for c in LATEST_FIELDS])


def start_latest(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge each batch's newest update per team into a table keyed by team.

    Each batch is reduced to one row per team before it is stored; readers
    keep the greatest (event_time, msg_offset), so a late, older update never
    replaces a newer one whatever the arrival order.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert.write_batch(latest_per_team(batch), table_path, batch_id, _current)

    writer = (messages.decode_stat_updates(stream).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(merge))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _current(rows: DataFrame) -> DataFrame:
    return upsert.current_rows(rows, ["team_name"], order=["event_time", "msg_offset"])


def read_latest(spark, table_path: str) -> DataFrame:
    return _current(upsert.read_batches(spark, table_path)).select("team_name", *LATEST_FIELDS)
