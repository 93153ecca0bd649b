"""Request telemetry over a request-log table: counts, latency histograms, quantiles and rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.operators.joins import with_single_row

# Latency bucket bounds in seconds, as the histogram labels them.
LATENCY_BOUNDS = [("0.01", 0.01), ("0.05", 0.05), ("0.1", 0.1), ("0.5", 0.5), ("1.0", 1.0), ("2.0", 2.0),
                  ("5.0", 5.0)]
UNKNOWN_ENDPOINT = "unknown"


def _endpoint():
    return F.coalesce(F.col("endpoint"), F.lit(UNKNOWN_ENDPOINT)).alias("endpoint")


def request_counts(log: DataFrame) -> DataFrame:
    """Requests per (endpoint, status); a missing endpoint is 'unknown'."""
    return log.groupBy(_endpoint(), "status").agg(F.count(F.lit(1)).alias("requests"))


def latency_histogram(log: DataFrame, bounds=None, value: str = "latency_seconds") -> DataFrame:
    """Cumulative counts at each bound and +Inf, with the total count and sum.

    One pass: a single aggregate with one conditional count per bound, then
    unpivoted to one row per bound. ``value`` names the duration column, so
    job run times can be bucketed the same way as request latencies.
    """
    bounds = bounds or LATENCY_BOUNDS
    lat = F.col(value)
    rows = log.where(lat.isNotNull())
    aggs = [F.count_if(lat <= b).alias(f"b{i}") for i, (_, b) in enumerate(bounds)]
    one = rows.agg(*aggs, F.count(F.lit(1)).alias("latency_count"),
                   F.coalesce(F.sum(lat), F.lit(0.0)).alias("latency_sum"))
    entries = [F.struct(F.lit(label).alias("le"), F.lit(b).cast("double").alias("upper"),
                        F.col(f"b{i}").alias("cumulative_count")) for i, (label, b) in enumerate(bounds)]
    entries.append(F.struct(F.lit("+Inf").alias("le"), F.lit(float("inf")).alias("upper"),
                            F.col("latency_count").alias("cumulative_count")))
    return one.select(F.inline(F.array(*entries)), "latency_count", "latency_sum")


def histogram_quantile(histogram: DataFrame, q: float = 0.95) -> DataFrame:
    """The q-quantile by linear interpolation within the first bucket reaching q * n.

    In the +Inf bucket the value is the last finite bound. NULL when n is 0.
    """
    w = Window.orderBy("upper")  # over the fixed handful of bucket rows
    last_finite = histogram.agg(F.max(F.when(F.col("upper") != float("inf"), F.col("upper"))).alias("_last_finite"))
    h = with_single_row(histogram, last_finite).withColumns({
        "_lower": F.coalesce(F.lag("upper").over(w), F.lit(0.0)),
        "_prev": F.coalesce(F.lag("cumulative_count").over(w), F.lit(0)),
        "_r": F.col("latency_count") * q,
    })
    target = h.where(F.col("cumulative_count") >= F.col("_r")).agg(
        F.min_by(F.struct("upper", "_lower", "_prev", "cumulative_count", "_r", "_last_finite", "latency_count"),
                 "upper").alias("t"))
    t = F.col("t")
    value = (F.when(F.coalesce(t["latency_count"], F.lit(0)) == 0, F.lit(None).cast("double"))
             .when(t["upper"] == float("inf"), t["_last_finite"])
             .otherwise(t["_lower"] + (t["upper"] - t["_lower"]) * (t["_r"] - t["_prev"])
                        / (t["cumulative_count"] - t["_prev"])))
    return target.select(F.lit(q).alias("quantile"), value.alias("value"))


def approx_quantile_by_endpoint(log: DataFrame, q: float = 0.95, accuracy: int = 10_000) -> DataFrame:
    """Per endpoint: request count and an approximate q-quantile of latency (rank error ~1/accuracy)."""
    rows = log.where(F.col("latency_seconds").isNotNull())
    return rows.groupBy(_endpoint()).agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("latency_seconds", q, accuracy).alias("p95"),
    )


def request_rate(log: DataFrame, window_minutes: tuple[int, ...] = (1, 5)) -> DataFrame:
    """Requests and requests per second per aligned window, endpoint and status.

    Every request is expanded to one row per window length (its aligned window
    start in each) and all lengths are counted in a single aggregation.
    """
    micros = F.unix_micros("ts")
    starts = F.array(*[
        F.struct(F.lit(m).cast("int").alias("window_minutes"),
                 F.timestamp_micros(F.floor(micros / (60_000_000 * m)) * (60_000_000 * m)).alias("window_start"))
        for m in window_minutes
    ])
    expanded = log.select(F.inline(starts), _endpoint(), "status")
    counted = expanded.groupBy("window_minutes", "window_start", "endpoint", "status").agg(
        F.count(F.lit(1)).alias("requests"))
    return counted.select(
        "window_minutes", "window_start",
        (F.col("window_start") + F.make_dt_interval(mins=F.col("window_minutes"))).alias("window_end"),
        "endpoint", "status", "requests",
        (F.col("requests") / (F.col("window_minutes") * 60.0)).alias("rate"),
    )
