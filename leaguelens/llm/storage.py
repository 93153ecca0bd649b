"""Intermediate tables of one run in the shared folder that the session names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from leaguelens.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that no other run uses, below ``spark.checkpoint.dir``."""
    return f"{checkpoint_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def stored(rows: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``rows`` once and read them from there: later steps neither repeat the work nor depend
    on executors that are gone. Large tables are worth ``zstd``, which takes more native memory."""
    path = new_folder(rows.sparkSession, name)
    rows.write.option("compression", compression).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
