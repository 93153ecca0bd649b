"""Jobs over the stored corpus tables: each reads whole tables below ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leaguelens.llm.decontamination import find_leaks
from leaguelens.llm.language import identify_with_held_out
from leaguelens.llm.licence_scan import licence_report
from leaguelens.llm.near_duplicates import near_duplicates
from leaguelens.llm.packing import packing_layout
from leaguelens.llm.personal_data import personal_data_report
from leaguelens.llm.quality_model import score_quality
from leaguelens.llm.quality_rules import apply_quality_rules
from leaguelens.llm.shingle_join import joined_documents
from leaguelens.llm.training_order import training_shards
from leaguelens.sources.tables import table_path


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens, as pieces with checksums."""
    return packing_layout(_read(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return score_quality(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data stands in every document."""
    return personal_data_report(_read(spark, data_dir, "documents"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition and length counts of every document and whether it is kept for training."""
    return apply_quality_rules(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return licence_report(_read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, with a held-out fold to measure accuracy on."""
    return identify_with_held_out(_read(spark, data_dir, "documents"))


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token shards in training order; the place of every sequence."""
    return training_shards(_read(spark, data_dir, "documents"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of three words."""
    return near_duplicates(_read(spark, data_dir, "documents"), size=3, similarity=0.85)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return find_leaks(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def overlapping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their runs of three words."""
    return joined_documents(_read(spark, data_dir, "documents"), size=3, share=90)
