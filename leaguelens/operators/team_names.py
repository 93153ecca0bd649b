"""Spellings of team names over all sources, and the team that each of them means."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from leaguelens.session import checkpoint_root


@F.pandas_udf(StringType())
def _team_key(names: pd.Series) -> pd.Series:
    """Names composed (NFC), without blanks at both ends, in lower case."""
    return names.map(lambda name: unicodedata.normalize("NFC", name).strip(" ").lower())


def team_spellings(sources: dict[str, DataFrame]) -> DataFrame:
    """One row for each source and spelling in its ``team_name``.

    Returns source, team_name, uses (rows of the source), usual_name (the spelling of this team with most
    uses over all sources, first in code point order if several have), is_usual and team_sources, the
    number of sources that name the team. Rows are counted per spelling before anything else, so names
    are composed once each. The counts are kept, so that each source is read and decoded once. NULL and
    blank names are left out of the counts: as a filter on the sources, that would decode every row again.
    """
    checkpoint_root(next(iter(sources.values())).sparkSession)
    counted = [rows.groupBy("team_name").agg(F.count("*").alias("uses")).select(F.lit(source).alias("source"), "team_name", "uses")
               for source, rows in sources.items()]
    spellings = reduce(DataFrame.union, counted).checkpoint().where(F.trim("team_name") != "").withColumn("key", _team_key("team_name"))
    names = spellings.groupBy("key", "team_name").agg(F.sum("uses").alias("all_uses"))
    usual = names.groupBy("key").agg(F.min_by("team_name", F.struct(-F.col("all_uses"), "team_name")).alias("usual_name"))
    seen = spellings.groupBy("key").agg(F.count_distinct("source").cast("int").alias("team_sources"))
    return spellings.join(usual, "key").join(seen, "key").select(
        "source", "team_name", "uses", "usual_name", (F.col("team_name") == F.col("usual_name")).alias("is_usual"), "team_sources")
