"""Connected components of a graph that is stored as pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the smallest node that ``links`` (a, b) lead to.

    Every round first points each node to the smallest component among its neighbours and then to
    the component of that one, so long chains shorten by half. Rounds are stored, and the last one
    changes nothing. Nodes without links are not in the result.
    """
    ways = F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    both = stored(links.where("a is not null and b is not null").select(ways).distinct(), "links")
    found = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("component"))
    found = stored(found, "components")
    while True:
        of_neighbour = found.select(F.col("node").alias("b"), "component")
        near = both.join(of_neighbour, "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        nearer = found.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        above = found.select(F.col("node").alias("via"), F.col("component").alias("above"))
        moved = nearer.join(above, "via", "left").select("node", F.coalesce("above", "via").alias("component"), "old")
        moved = stored(moved, "components")
        found = moved.select("node", "component")
        if moved.where("component != old").isEmpty():
            return found
