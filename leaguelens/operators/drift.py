"""How far two sets of values lie apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.operators.ranking import with_prefix_sum

EXACT = "decimal(38,0)"


def distribution_distance(values: DataFrame, group: list[str]) -> DataFrame:
    """Compare the reference values of each group with the others (``value``, boolean ``reference``).

    Returns the group, reference_count, other_count, reference_mean, other_mean and ``distance``: the
    greatest difference, over all numbers x, between the shares of both sides that are x or less. It is
    NULL if a side has no values; NULL and NaN are none. Values are counted first, so that frequent ones
    cost a row each, and then summed up in order in whole numbers.
    """
    sides = {"reference": F.col("reference"), "other": ~F.col("reference")}
    counted = values.where(F.col("value").isNotNull() & ~F.isnan("value")).groupBy(*group, "value").agg(
        *(F.count_if(side).alias(f"{name}_n") for name, side in sides.items()))
    totals = counted.groupBy(*group).agg(*(F.sum(f"{name}_n").alias(f"{name}_count") for name in sides))
    a, b, all_a, all_b = (F.col(c).cast("decimal(19,0)") for c in ("reference_n", "other_n", "reference_count", "other_count"))
    ahead = counted.join(totals, group).select(*counted.columns, (a * all_b - b * all_a).cast(EXACT).alias("ahead"))
    # These rows are stored on the way, so what follows does not work out the values again.
    summed = with_prefix_sum(ahead, group, ["value"], "ahead", "before")
    found = summed.groupBy(*group).agg(
        *(F.sum(f"{name}_n").alias(f"{name}_count") for name in sides),
        *(F.try_divide(F.sum(F.col("value") * F.col(f"{name}_n")), F.sum(f"{name}_n")).alias(f"{name}_mean") for name in sides),
        F.max(F.abs(F.col("before") + F.col("ahead"))).alias("widest"))
    distance = F.try_divide(F.col("widest").cast("double"), F.col("reference_count").cast("double") * F.col("other_count"))
    return found.withColumn("distance", distance).drop("widest")
