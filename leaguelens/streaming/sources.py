"""Stream sources over landed topic folders, read against the declared message schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.sources.tables import schema_of


def landed_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the parquet files landed in ``folder`` with the declared schema of ``table``.

    Files are taken oldest first; ``files_per_batch`` caps each micro-batch.
    """
    reader = spark.readStream.schema(schema_of(table)).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder)


# Message fields carried in each topic's value; the landing columns come from the topic itself.
_MESSAGE_FIELDS = {
    "match_events": ["match_id", "team_name", "opponent", "xg", "goals", "possession", "shots", "shots_on_target",
                     "timestamp"],
}


def topic_stream(spark: SparkSession, servers: str, topic: str, table: str,
                 starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a message topic and shape it like the landed table ``table``.

    Needs Spark's Kafka connector on the classpath. The topic offset,
    partition and broker time become msg_offset, topic_partition and
    arrival_ts; the value is decoded with the declared message schema (a
    malformed message gives NULL fields), or kept as text for tables that
    store the raw value. Data loss on the broker does not stop the stream.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "false"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    raw = reader.load()
    landing = [F.col("offset").alias("msg_offset"), F.col("partition").alias("topic_partition"),
               F.col("timestamp").alias("arrival_ts")]
    schema = schema_of(table)
    if table in _MESSAGE_FIELDS:
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields
                           if f.name in _MESSAGE_FIELDS[table])
        decoded = F.from_json(F.col("value").cast("string"), fields)
        return raw.select(*landing, decoded.alias("m")).select(*[c for c in schema.fieldNames()
                                                                  if c not in _MESSAGE_FIELDS[table]],
                                                                "m.*")
    shaped = raw.select(*landing, F.col("value").cast("string").alias("value"))
    return shaped.select(*schema.fieldNames())


def publish_to_topic(messages: DataFrame, servers: str, topic: str, checkpoint: str):
    """Stream (key, value) messages to a topic through a checkpointed Kafka sink."""
    return (messages.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
            .writeStream.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())
