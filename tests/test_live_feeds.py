"""Match results, team names and latency summaries on invented rows."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from leaguelens.operators.match_results import match_results, unclear_matches
from leaguelens.operators.team_names import team_spellings
from leaguelens.sources.tables import schema_of
from leaguelens.streaming import latency
from leaguelens.streaming.sources import landed_stream


def event(offset, match, team, opponent, xg=0.0, goals=0.0, possession=50.0):
    return (offset, 0, datetime.datetime(2025, 9, 1), match, team, opponent, xg, goals, possession, 1, 0, f"2025-09-01 12:00:{offset:02}")


def test_match_results(spark):
    rows = [
        event(1, "m", "Ajax", "PSV", 0.5, 1.0, 60.0), event(2, "m", "ajax", "PSV", None, None, None), event(3, "m", None, "Ajax", 9.0, 1.0),
        event(4, "one", "Ajax", None), event(5, "three", "A", "B"), event(6, "three", "C", "B"), event(7, None, "A", "B"), event(8, "none", None, None),
    ]
    rows += [(99, *rows[0][1:])]  # sent again
    events = spark.createDataFrame(rows, schema_of("match_events"))
    assert sorted(map(tuple, match_results(events).collect())) == [
        ("m", "Ajax", "PSV", "W", 1.0, 0.0, 0.5, 0.0, 60.0, 3), ("m", "PSV", "Ajax", "L", 0.0, 1.0, 0.0, 0.5, None, 0)]
    plan = match_results(events)._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [match_id" in plan  # messages are dealt out before they are compared
    assert sorted(map(tuple, unclear_matches(events).collect())) == [("none", 0), ("one", 1), ("three", 3)]


def test_composed_and_decomposed_names_are_one_team(spark):
    composed, decomposed = "Br\u00f8ndby \u00c9", "Br\u00f8ndby E\u0301"
    first = spark.createDataFrame([(composed,), (decomposed,), (decomposed,), (None,), ("  ",)], "team_name string")
    second = spark.createDataFrame([(" " + composed.upper(),), (composed,), ("Other",)], "team_name string")
    found = {(r.source, r.team_name): (r.uses, r.usual_name, r.is_usual, r.team_sources) for r in team_spellings({"a": first, "b": second}).collect()}
    usual = min(composed, decomposed)  # both are used twice
    assert found == {
        ("a", composed): (1, usual, composed == usual, 2), ("a", decomposed): (2, usual, decomposed == usual, 2),
        ("b", composed): (1, usual, composed == usual, 2), ("b", " " + composed.upper()): (1, usual, False, 2), ("b", "Other"): (1, "Other", True, 1),
    }


def test_each_source_of_names_is_decoded_once(spark):
    decoded = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def decode(message):
        decoded.add(1)
        return message or None

    rows = spark.createDataFrame([("Ajax",), ("ajax",), ("",)], "message string")
    found = team_spellings({"a": rows.select(decode("message").alias("team_name")), "b": spark.createDataFrame([("Ajax",)], "team_name string")})
    assert {(r.source, r.team_name, r.uses, r.usual_name) for r in found.collect()} == {("a", "Ajax", 1, "Ajax"), ("a", "ajax", 1, "Ajax"), ("b", "Ajax", 1, "Ajax")}
    assert decoded.value == 3


def test_percentiles_of_any_period_from_summaries_of_several_landings(spark, tmp_path):
    draw, start = random.Random(6), datetime.datetime(2025, 9, 1, 23, 0)
    rows = [(start + datetime.timedelta(seconds=draw.randrange(7200)), draw.choice(["/a", "/a", None]), draw.choice([0.1, draw.expovariate(2), draw.random()])) for _ in range(6000)]
    rows += [(start, "/a", None), (start, "/a", float("nan"))]
    for part in range(3):
        landed = spark.createDataFrame(rows[part::3], "ts timestamp, endpoint string, latency_seconds double")
        landed.selectExpr("ts", "endpoint", "'GET' as method", "'success' as status", "200 as status_code", "latency_seconds").write.mode("append").parquet(str(tmp_path / "log"))
        latency.start_rollup(landed_stream(spark, str(tmp_path / "log"), "request_log"), str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
    found = latency.percentiles(latency.read_summaries(spark, str(tmp_path / "out")), [5, 60, 1440]).collect()
    assert {m: sum(r.requests for r in found if r.period_minutes == m) for m in (5, 60, 1440)} == {5: 6000, 60: 6000, 1440: 6000}
    for r in found:
        end = r.period_start + datetime.timedelta(minutes=r.period_minutes)
        own = sorted(v for ts, e, v in rows if v is not None and v == v and r.period_start <= ts < end and (e or "unknown") == r.endpoint)
        assert len(own) == r.requests
        for q, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            low, high = own.index(value) + 1, len(own) - own[::-1].index(value)
            assert low - 0.01 * len(own) - 1 <= q * len(own) <= high + 0.01 * len(own) + 1
