"""Loading files that come without declared types."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.session import Workspace, prepare
from leaguelens.sources import csv_files
from leaguelens.sources.published import publish

log = logging.getLogger(__name__)


def ingest_csv(spark: SparkSession, files: dict[str, str], ws: Workspace) -> DataFrame:
    """Store each CSV file or folder of ``files`` (table name to path) as a typed table, replacing its
    earlier version.

    Returns one row for each column of each file: source, position (from 1), column_name,
    column_type, and of the stored table row_count and missing, the NULLs in that column.
    """
    prepare(spark)
    reports = []
    for source, path in files.items():
        texts = csv_files.read_csv_text(spark, path)
        types = csv_files.column_types(texts)
        stored = publish(csv_files.with_types(texts, types), ws, f"ingested_{source}")
        present = [F.count(F.col(c)).alias(f"_{i}") for i, c in enumerate(stored.columns)]
        counts = stored.agg(F.count("*").alias("row_count"), *present)
        rows = counts.first().row_count
        log.info("%s: %d rows stored", source, rows)
        columns = [(source, i, name, types[name]) for i, name in enumerate(stored.columns, 1)]
        named = spark.createDataFrame(columns, "source string, position int, column_name string, column_type string")
        missing = counts.select("row_count", F.posexplode(F.array(*(F.col("row_count") - F.col(f"_{i}") for i in range(len(columns))))).alias("at", "missing"))
        reports.append(named.join(missing, F.col("position") == F.col("at") + 1).select(*named.columns, "row_count", "missing"))
    return reduce(DataFrame.union, reports)
