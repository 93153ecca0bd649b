"""Latency percentiles for any period from small summaries per minute and endpoint.

Each summary is a mergeable sketch of bounded size with the exact number of requests. A stream adds the
summaries of new requests; periods are answered from the summaries alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leaguelens.streaming import upsert

#: Size of a sketch: the rank of an answer is off by less than 0.5 % of the requests, also after merges.
SKETCH_SIZE = 1600
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def summarize(requests: DataFrame) -> DataFrame:
    """One summary per minute and endpoint: minute, endpoint, requests and latencies (a sketch)."""
    latency = F.col("latency_seconds")
    rows = requests.where(latency.isNotNull() & ~F.isnan(latency))
    return rows.groupBy(F.date_trunc("minute", "ts").alias("minute"), F.coalesce("endpoint", F.lit("unknown")).alias("endpoint")).agg(
        F.count("*").alias("requests"), F.kll_sketch_agg_double("latency_seconds", SKETCH_SIZE).alias("latencies"))


def merged(summaries: DataFrame) -> DataFrame:
    """Summaries of the same minute and endpoint as one."""
    return summaries.groupBy("minute", "endpoint").agg(
        F.sum("requests").alias("requests"), F.kll_merge_agg_double("latencies", SKETCH_SIZE).alias("latencies"))


def start_rollup(stream: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Add the summaries of all requests that have landed and not been summarized yet."""
    def store(batch: DataFrame, batch_id: int) -> None:
        upsert.write_batch(summarize(batch), table_path, batch_id, merged)

    writer = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(store)
    return writer.trigger(availableNow=True).start()


def read_summaries(spark: SparkSession, table_path: str) -> DataFrame:
    return upsert.read_batches(spark, table_path)


def percentiles(summaries: DataFrame, minutes: list[int]) -> DataFrame:
    """Requests and latency percentiles per endpoint for periods of each length in ``minutes``, which start
    at whole multiples of it since 1970."""
    period = F.explode(F.array(*map(F.lit, minutes))).alias("period_minutes")
    rows = summaries.select("*", period)
    seconds = F.col("period_minutes") * 60
    start = F.timestamp_seconds(F.floor(F.unix_seconds("minute") / seconds) * seconds)
    found = rows.groupBy("period_minutes", start.alias("period_start"), "endpoint").agg(
        F.sum("requests").alias("requests"), F.kll_merge_agg_double("latencies", SKETCH_SIZE).alias("latencies"))
    values = (F.kll_sketch_get_quantile_double("latencies", F.lit(q)).alias(name) for name, q in QUANTILES.items())
    return found.select("period_minutes", "period_start", "endpoint", "requests", *values)
