"""Stored tables that are replaced as a whole.

Every version has a folder of its own, and a list names them. A version is listed once it is complete,
so readers see the earlier table or the new one, never a part, also while a job fails.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.session import Workspace
from leaguelens.sources.storage import is_stored, read_stored, write_table

VERSIONS = "name string, path string, published_at timestamp"


def publish(df: DataFrame, ws: Workspace, name: str) -> DataFrame:
    """Store ``df`` as the current version of the table ``name`` and return the stored rows."""
    spark, path = df.sparkSession, ws.table(f"{name}/{uuid.uuid4().hex}")
    write_table(df, path, "errorifexists")
    entry = (name, path, datetime.datetime.now(datetime.timezone.utc))
    write_table(spark.createDataFrame([entry], VERSIONS), ws.table("versions"), mode="append")
    return read_stored(spark, path)


def published(spark: SparkSession, ws: Workspace, name: str) -> DataFrame | None:
    """The current version of a published table, if there is one."""
    if not is_stored(spark, ws.table("versions")):
        return None
    versions = spark.read.schema(VERSIONS).parquet(ws.table("versions")).where(F.col("name") == name)
    path = versions.agg(F.max_by("path", "published_at")).first()[0]
    return path and read_stored(spark, path)
