"""Fantasy roster documents: the latest snapshot per league, flattened to named entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.functions.columns import name_key

DEFAULT_POSITION = "Midfielder"


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Per league, the snapshot with the latest fetched_at (highest snapshot_id on ties)."""
    latest = snapshots.groupBy("league").agg(
        F.max_by("snapshot_id", F.struct("fetched_at", "snapshot_id")).alias("snapshot_id"))
    return snapshots.join(latest.select("snapshot_id"), "snapshot_id", "left_semi")


def roster_positions(snapshots: DataFrame) -> DataFrame:
    """One row per roster entry: ordinal, names, name key, type, position name and penalty order.

    The position is the singular name of the element type with the entry's id,
    or 'Midfielder' when the document lists no such type.
    """
    latest = latest_snapshots(snapshots)
    entries = latest.select("league", "element_types", F.posexplode("elements").alias("pos", "e"))
    type_name = F.get(F.filter("element_types", lambda t: t["id"] == F.col("e.element_type")), 0)["singular_name"]
    return entries.select(
        "league",
        (F.col("pos") + 1).cast("int").alias("ordinal"),
        F.col("e.first_name").alias("first_name"),
        F.col("e.second_name").alias("second_name"),
        name_key(F.col("e.first_name"), F.col("e.second_name")).alias("name_key"),
        F.col("e.element_type").alias("element_type"),
        F.coalesce(type_name, F.lit(DEFAULT_POSITION)).alias("position"),
        F.col("e.penalties_order").alias("penalties_order"),
    )
