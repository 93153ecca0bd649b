"""A training corpus from raw documents: five stages, each over everything the one before it kept."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.llm.decontamination import find_leaks
from leaguelens.llm.language import UNKNOWN, identify_languages
from leaguelens.llm.near_duplicates import near_duplicates
from leaguelens.llm.packing import packing_layout
from leaguelens.llm.personal_data import mask_personal_data
from leaguelens.llm.storage import stored
from leaguelens.sources.tables import table_path


def _row_key() -> Column:
    """A key of id and text, so that each row stands or falls by its own text."""
    return F.unhex(F.md5(F.concat_ws(" ", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), "text")))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", _row_key())


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any language, null texts and texts without a letter, and name the
    language of documents that come without one. If no document names a language, it stays null."""
    rows = docs.select("text", F.struct("*").alias("row"))
    found = identify_languages(rows, docs, keep=["row"]).where(~F.col("lang_pred").eqNullSafe(UNKNOWN))
    return found.select(F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred")).alias("row")).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of rows that are equal in id and text."""
    dropped = near_duplicates(_keyed(docs)).where(~F.col("kept")).select("doc_id")
    once = docs.groupBy(_row_key().alias("doc_id")).agg(F.first(F.struct(*docs.columns)).alias("row"))
    return once.join(dropped, "doc_id", "left_anti").select("row.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    leaks = find_leaks(_keyed(docs), spark.read.parquet(table_path(sf_dir, "benchmark")))
    rows = docs.select(_row_key().alias("doc_id"), F.struct(*docs.columns).alias("row"))
    return rows.join(leaks, "doc_id", "left_anti").select("row.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of personal data in its place."""
    return mask_personal_data(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing_layout(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", language),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; each result is stored and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
