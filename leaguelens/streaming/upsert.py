"""Merge-on-read tables: each micro-batch adds its changed rows as one folder named by batch id,
and readers fold them into the current rows.

Writing a batch folder replaces any earlier attempt of the same batch, so a batch that runs again
after a failure or restart leaves no duplicates. Every ``SNAPSHOT_EVERY`` batches a folder holds the
whole folded table instead; readers start from the last of these, so reads do not grow with history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "_batch"
WHOLE_COLUMN = "_whole"
SNAPSHOT_EVERY = 50


def write_batch(df: DataFrame, path: str, batch_id: int, fold: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Store one micro-batch's rows. ``fold`` turns the rows of several batches into current rows;
    without it the table is only appended to."""
    whole = fold is not None and batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1
    if whole:
        earlier = read_batches(df.sparkSession, path, before=batch_id)
        df = fold(earlier.unionByName(df.withColumn(BATCH_COLUMN, F.lit(batch_id))))
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}/{WHOLE_COLUMN}={int(whole)}")


def read_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The last whole table and the rows of all batches after it, with their batch id."""
    rows = spark.read.parquet(path)
    if before is not None:
        rows = rows.where(F.col(BATCH_COLUMN) < before)
    last = rows.where(F.col(WHOLE_COLUMN) == 1).agg(F.max(BATCH_COLUMN)).first()[0]
    return rows.where(F.col(BATCH_COLUMN) >= (last or 0)).drop(WHOLE_COLUMN)


def current_rows(rows: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """One row per key: the greatest ``order`` (default: the latest batch) wins."""
    values = [c for c in rows.columns if c != BATCH_COLUMN and c not in keys]
    by = F.struct(*(order or []), F.col(BATCH_COLUMN))
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), by).alias("_r")).select(*keys, "_r.*")
