"""CSV files of invented rows: every text comes back, and types follow from the values alone."""

from __future__ import annotations

import datetime
import random

import pytest

from leaguelens.plans.ingest import ingest_csv
from leaguelens.session import Workspace
from leaguelens.sources import csv_files
from leaguelens.sources.published import published

ODD_TEXTS = ['say "hi"', "a,b", "two\nlines", "dos\r\nlines", " padded ", "\\", '\\"', '"', "", None, "é ß", "'", "\ttab", "NULL", ",\n\"\","]


def test_every_text_survives_a_round_trip(spark, tmp_path):
    rows = [(i, text, None if i % 3 else i / 7) for i, text in enumerate(ODD_TEXTS)]
    table = spark.createDataFrame(rows, "id long, text string, x double").repartition(3)
    csv_files.write_csv(table, str(tmp_path / "out"))
    assert sorted(map(tuple, csv_files.read_csv(spark, str(tmp_path / "out"), table.schema).collect())) == rows


@pytest.mark.parametrize("values,kind", [
    (["1", "-2", "+3", "0004", None, ""], "bigint"),
    (["9223372036854775807"], "bigint"),
    (["9223372036854775808", "1"], "double"),
    (["1", "2.5", "1e9", ".5", "NaN", "-Infinity"], "double"),
    (["2024-08-15T18:30:00Z", "2024-08-15T18:30:00.25Z"], "timestamp"),
    (["2024-08-15T18:30:00Z", "2024-13-15T18:30:00Z"], "string"),
    (["2024-08-15 18:30:00"], "string"),
    (["1", "1 "], "string"),
    (["1", "2024-08-15T18:30:00Z"], "string"),
    (["1", "2\n"], "string"),
    (["5d"], "string"),
    ([None, ""], "string"),
    ([], "string"),
])
def test_the_first_type_that_fits_all_values(spark, values, kind):
    random.Random(2).shuffle(values)
    table = spark.createDataFrame([(v,) for v in values], "`a.b``c` string")
    assert csv_files.column_types(table) == {"a.b`c": kind}


def test_ingest_stores_typed_tables_and_replaces_them(spark, tmp_path):
    # a made-up file with a missing value in each column and a line break in a name
    (tmp_path / "teams.csv").write_text('name,played,at\n"Up\nDown, FC",3,2024-01-02T03:04:05Z\n,,\n Ajax ,4,\n', encoding="utf-8")
    ws = Workspace.for_session(spark, str(tmp_path))
    report = ingest_csv(spark, {"teams": str(tmp_path / "teams.csv")}, ws)
    assert sorted(map(tuple, report.collect())) == [
        ("teams", 1, "name", "string", 3, 1), ("teams", 2, "played", "bigint", 3, 1), ("teams", 3, "at", "timestamp", 3, 2)]
    at = datetime.datetime(2024, 1, 2, 3, 4, 5)
    assert set(map(tuple, published(spark, ws, "ingested_teams").collect())) == {("Up\nDown, FC", 3, at), (None, None, None), (" Ajax ", 4, None)}
    (tmp_path / "teams.csv").write_text("name,played,at\nLast,x,y\n", encoding="utf-8")
    ingest_csv(spark, {"teams": str(tmp_path / "teams.csv")}, ws)
    assert list(map(tuple, published(spark, ws, "ingested_teams").collect())) == [("Last", "x", "y")]
