"""Stored tables: write with an explicit mode and format, read back by path.

The format is a parameter (parquet by default); a lakehouse format with its
connector on the classpath can be named instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Save ``df`` as a table; overwrite replaces any earlier copy."""
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_stored(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether anything stands at ``path``, in whatever file system it names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def write_and_reload(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Materialize ``df`` once in a new folder below ``path`` and return the stored copy.

    Cuts the lineage so that later actions read the stored rows instead of
    recomputing the plan, and survives the loss of executors. Every run has
    its own folder, so results read later are not replaced by another run.
    """
    folder = f"{path}/run-{uuid.uuid4().hex}"
    write_table(df, folder, "errorifexists", fmt)
    return read_stored(df.sparkSession, folder, fmt)
