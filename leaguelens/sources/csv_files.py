"""Comma-separated files: written so that every text comes back as it was, and read with types found
from the values.

Texts are quoted and their quotes doubled, so commas, quotes and line breaks survive. A quoted line
break can only be told from the end of a row by reading a file from its start: one file is one task,
and large exports should keep many files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Stands for NULL in written files, so that it differs from empty text.
NULL_TEXT = "\\N"
FORMAT = {
    "header": True, "sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8", "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "emptyValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}

#: Types in the order in which they are tried, with the texts that they take.
NUMBER = r"([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
PATTERNS = {
    "bigint": r"^[+-]?[0-9]+\z",
    "double": rf"^([+-]?({NUMBER}|Inf|Infinity)|NaN)\z",
    "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z",
}


def write_csv(df: DataFrame, path: str, null_text: str = NULL_TEXT) -> None:
    """Overwrite the folder ``path`` with comma-separated files, each with a header row."""
    df.write.mode("overwrite").options(**FORMAT, quoteAll=True, nullValue=null_text).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str, null_text: str = NULL_TEXT) -> DataFrame:
    """Read files with a header row against a declared schema."""
    return spark.read.schema(schema).options(**FORMAT, multiLine=True, nullValue=null_text).csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """All columns as text, named by the header of the files."""
    return spark.read.options(**FORMAT, multiLine=True, inferSchema=False).csv(path)


def _typed(name: str, kind: str) -> Column:
    """The value as ``kind``, NULL where it is missing or does not fit."""
    text = F.col(_quoted(name))
    if kind == "string":
        return F.when(text != "", text)
    return F.when(text.rlike(PATTERNS[kind]), text.try_cast(kind))


def _quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def column_types(texts: DataFrame) -> dict[str, str]:
    """For each text column the first type that fits all its values, in one pass over the rows.

    NULL and empty text are missing and fit any type. A column without values is a string. Whether a
    type fits is a logical sum over rows: parts of a file can be judged apart and in any order.
    """
    def fits(name: str, kind: str) -> Column:
        misfit = (F.col(_quoted(name)) != "") & _typed(name, kind).isNull()
        return F.coalesce(~F.bool_or(misfit), F.lit(True))

    def first_fit(name: str) -> Column:
        found = F.when(F.count(_typed(name, "string")) == 0, "string")
        for kind in PATTERNS:
            found = found.when(fits(name, kind), kind)
        return found.otherwise("string")

    found = texts.agg(*(first_fit(name).alias(str(i)) for i, name in enumerate(texts.columns))).first()
    return dict(zip(texts.columns, found, strict=True))


def with_types(texts: DataFrame, types: dict[str, str]) -> DataFrame:
    """The text columns cast to ``types``; missing values are NULL."""
    return texts.select(*(_typed(name, kind).alias(name) for name, kind in types.items()))
