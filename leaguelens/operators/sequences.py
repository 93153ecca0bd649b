"""Values from a row's predecessors within its group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous_rows(df: DataFrame, group: list[str], order: list[str], cols: list[str], n: int,
                       out: str = "previous") -> DataFrame:
    """Add ``out``: an array of structs of ``cols`` from up to ``n`` previous rows, most recent first.

    ``order`` must order the rows of a group totally.
    """
    before = Window.partitionBy(*group).orderBy(*order).rowsBetween(-n, -1)
    return df.withColumn(out, F.reverse(F.collect_list(F.struct(*cols)).over(before)))


def with_previous_value(df: DataFrame, group: list[str], order: list[str], col: str, out: str) -> DataFrame:
    """``out`` = ``col`` of the previous row of the group (NULL for the first); ``_has_previous`` flags it."""
    rows = Window.partitionBy(*group).orderBy(*order)
    return df.withColumns({out: F.lag(col).over(rows), "_has_previous": F.row_number().over(rows) > 1})
