"""Declared schemas of the landed tables and a typed reader for them.

Tables are read against their declared types, never inferred, so a file whose
columns drift fails at the scan instead of producing silently retyped data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "team_matches": (
        "match_id string, league string, season string, kickoff timestamp, team_name string, "
        "opponent string, side string, result string, goals double, goals_against double, "
        "xg double, xga double, possession double, pts int"
    ),
    "player_seasons": (
        "league string, season string, team_name string, player_id string, xg_per_game double, "
        "goals_per_game double, assists int, pass_accuracy double, tackles_per_game double, "
        "interceptions_per_game double"
    ),
    "standings_rows": (
        "row_id bigint, league string, file_name string, line_number int, season string, "
        "team_name string, games_played string, wins string, draws string, losses string, "
        "goals_for string, goals_against string, points string, xg string, xga string, "
        "ranking string, top_6_label string"
    ),
    "season_pages": (
        "page_id bigint, league string, season int, url string, fetched_at timestamp, "
        "http_status int, html string"
    ),
    "roster_snapshots": (
        "snapshot_id bigint, league string, fetched_at timestamp, "
        "elements array<struct<id int, first_name string, second_name string, web_name string, "
        "team int, element_type int, penalties_order int>>, "
        "element_types array<struct<id int, singular_name string, plural_name string>>"
    ),
    "match_events": (
        "msg_offset bigint, topic_partition int, arrival_ts timestamp, match_id string, "
        "team_name string, opponent string, xg double, goals double, possession double, "
        "shots int, shots_on_target int, timestamp string"
    ),
    "stat_updates": "msg_offset bigint, arrival_ts timestamp, value string",
    "prediction_requests": "request_id string, received_at timestamp, body string",
    "request_log": (
        "ts timestamp, endpoint string, method string, status string, status_code int, "
        "latency_seconds double"
    ),
    "team_forecasts": (
        "forecast_id bigint, run_id string, model_version string, scored_at timestamp, "
        "league string, season string, team_name string, prediction int, probability double"
    ),
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``base_dir`` against its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(base_dir, name))


def table_files(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The files of a landed table: path, modificationTime and length. They are listed, not read."""
    return spark.read.format("binaryFile").load(table_path(base_dir, name)).select("path", "modificationTime", "length")


def tables_state(spark: SparkSession, base_dir: str, names: list[str]) -> str:
    """A text that changes whenever a file of these tables is added, removed or replaced."""
    files = reduce(DataFrame.union, [table_files(spark, base_dir, name) for name in names])
    count, total = files.agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()
    return f"{count}:{total}"


class Tables:
    """Lazy access to the landed tables of one dataset folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
