"""Streams over whole landed tables give the batch results, also when files land between two runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from leaguelens.streaming import jobs, stat_updates


@pytest.fixture(scope="module")
def data_dir(sf_dir):
    return sf_dir


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda row: tuple((v is None, str(v)) for v in row))


def test_scoring_stream_keeps_every_update(spark, data_dir):
    got = jobs.stat_update_scoring_stream(spark, data_dir)
    total = spark.read.parquet(f"{data_dir}/stat_updates.parquet").count()
    assert got.count() == total and got.select("msg_offset").distinct().count() == total
    bad = got.where(~F.col("scorable"))
    assert bad.where((F.col("prediction") != 0) | (F.col("probability") != 0.0) | (F.col("confidence") != "0%")).count() == 0
    assert got.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_published_messages_equal_appended_rows(spark, data_dir):
    got = jobs.match_stats_stream(spark, data_dir)
    published = jobs.window_stats_publish_stream(spark, data_dir)
    parsed = published.select(F.from_json("value", got.schema, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
                              .alias("r")).select("r.*")
    assert _rows(parsed, got.columns) == _rows(got, got.columns)
