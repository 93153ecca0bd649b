"""Distributed row numbering over a global order.

A window without a partition runs in one task. Instead, rows are
range-partitioned and sorted, checkpointed so the partition contents stay
fixed, counted per partition (one small row each), and numbered by the
partition's offset plus the row's position inside it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.session import checkpoint_root


def with_global_row_number(df: DataFrame, order: list[Column | str], out: str = "row_number",
                           num_partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in ``order`` (which should be a total order)."""
    checkpoint_root(df.sparkSession)
    ordered = (df.repartitionByRange(num_partitions, *order) if num_partitions
               else df.repartitionByRange(*order)).sortWithinPartitions(*order)
    ordered = ordered.withColumns({
        "_part": F.spark_partition_id(),
        "_mono": F.monotonically_increasing_id(),
    }).checkpoint()
    per_part = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = ordered.join(offsets.select("_part", "_offset", "_first"), "_part")
    return numbered.withColumn(out, F.col("_offset") + (F.col("_mono") - F.col("_first")) + 1) \
        .drop("_part", "_mono", "_offset", "_first")


def _with_earlier(df: DataFrame, group: list[str], order: list[str], value: str, out: str,
                  aggregate: Callable[[Column | str], Column], combine: Callable[[Column, Column], Column]) -> DataFrame:
    """``out`` = ``aggregate`` of ``value`` over the rows of the same group that come before this row in ``order``.

    Rows are range-partitioned by (group, order) and checkpointed. Totals per
    (partition, group) — at most one row per partition and group — give each
    chunk the aggregate of the earlier partitions; inside a chunk a window over
    (partition, group) adds the rows before. A hot group is spread over many
    range partitions instead of landing in one task.
    """
    checkpoint_root(df.sparkSession)
    keys = [*group, *order]
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered = ordered.withColumn("_part", F.spark_partition_id()).checkpoint()
    totals = ordered.groupBy("_part", *group).agg(aggregate(value).alias("_total"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *group, aggregate("_total").over(earlier).alias("_offset"))
    inside = Window.partitionBy("_part", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    with_inside = ordered.withColumn("_inside", aggregate(value).over(inside))
    offsets = offsets.withColumnsRenamed({c: f"_of_{c}" for c in ["_part", *group]})
    same = [with_inside[c].eqNullSafe(offsets[f"_of_{c}"]) for c in ["_part", *group]]
    joined = with_inside.join(offsets, same, "left").drop(*[f"_of_{c}" for c in ["_part", *group]])
    return joined.withColumn(out, combine(F.col("_offset"), F.col("_inside"))).drop("_part", "_offset", "_inside")


def with_prefix_sum(df: DataFrame, group: list[str], order: list[str], value: str, out: str) -> DataFrame:
    """``out`` = sum of ``value`` over the earlier rows of the group, 0 for the first."""
    return _with_earlier(df, group, order, value, out, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def with_prefix_max(df: DataFrame, group: list[str], order: list[str], value: str, out: str) -> DataFrame:
    """``out`` = greatest ``value`` of the earlier rows of the group, NULL if they have none."""
    return _with_earlier(df, group, order, value, out, F.max, F.greatest)
