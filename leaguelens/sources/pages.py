"""Stored statistics pages: pulling the embedded JSON payloads out and flattening them.

A page embeds its data as JavaScript string literals, ``JSON.parse('...')``,
whose special and non-ASCII bytes are written as ``\\xNN``. Everything here
is built from Spark's regular-expression, URL-decoding and JSON functions,
so pages are parsed inside the scan's generated code, one page per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguelens.functions.columns import hex_unescape, parse_utc_timestamp, plain_decimal, season_label
from leaguelens.session import checkpoint_root

SCRIPT_BODIES = r"(?s)<script[^>]*>(.*?)</script>"
TEAM_LITERAL = r"(?s)JSON\.parse\('(.*?)'\)"
PLAYER_LITERAL = r"(?s)\('(.*?)'\);"
TEAM_MARKER = "teamsData"
PLAYER_SCRIPT_INDEX = 3  # the fourth script of the page

TEAM_PAYLOAD = (
    "map<string, struct<id string, title string, history array<struct<h_a string, xG double, "
    "xGA double, scored int, missed int, pts int, result string, date string>>>>"
)
PLAYER_FIELDS = [
    "id", "player_name", "games", "time", "goals", "xG", "assists", "xA", "shots", "key_passes",
    "position", "team_title", "npg", "npxG",
]
PLAYER_PAYLOAD = "array<struct<" + ", ".join(f"{f} string" for f in PLAYER_FIELDS) + ">>"
# Numeric player fields, payload name -> column name, in output order.
PLAYER_NUMBERS = [
    ("time", "minutes"), ("games", "games"), ("goals", "goals"), ("assists", "assists"),
    ("xG", "xg"), ("xA", "xa"), ("shots", "shots"), ("key_passes", "key_passes"), ("npg", "npg"),
    ("npxG", "npxg"),
]
PLAYER_COLUMNS = [
    "league", "season", "list_pos", "player_id", "player_name", "team_title", "position",
    *[name for _, name in PLAYER_NUMBERS],
]


def _nonempty(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def _dealt_out(pages: DataFrame) -> DataFrame:
    """The same pages, dealt to all tasks. Pages are few and long, so that a file with an hour's parsing is
    still small enough to be read by one task. The number of parts is given, as parts would otherwise be
    merged by their size, which says little of the time that parsing takes."""
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pages.repartition(parts, "page_id")


def team_payload_text(html: Column) -> Column:
    """Decoded text of the first script that mentions teamsData, from JSON.parse(' to the next ')."""
    first = F.get(F.filter(F.regexp_extract_all(html, F.lit(SCRIPT_BODIES), 1),
                           lambda s: s.contains(TEAM_MARKER)), 0)
    return hex_unescape(_nonempty(F.regexp_extract(first, TEAM_LITERAL, 1)))


def player_payload_text(html: Column) -> Column:
    """Decoded text of the fourth script, from its first (' to the first ');."""
    fourth = F.get(F.regexp_extract_all(html, F.lit(SCRIPT_BODIES), 1), PLAYER_SCRIPT_INDEX)
    return hex_unescape(_nonempty(F.regexp_extract(fourth, PLAYER_LITERAL, 1)))


def team_payload(html: Column) -> Column:
    """The team payload as a map from team id to title and match history; NULL when absent."""
    return F.from_json(team_payload_text(html), TEAM_PAYLOAD)


def payload_status(pages: DataFrame) -> DataFrame:
    """Per page fetch: its keys and whether it carries a team payload that parses as an object."""
    return _dealt_out(pages).select("page_id", "league", "season", "fetched_at", "http_status",
                                    team_payload(F.col("html")).isNotNull().alias("has_payload"))


def chosen_pages(pages: DataFrame) -> DataFrame:
    """The payloads of one fetch of each league-season: the latest with a team payload, lowest page_id on
    ties. Returns league, season, page_id, teams and players.

    Pages are parsed once, and the choice is an aggregate of what they hold, combined before the
    shuffle: many fetches of one league-season never meet in one task. Fetches without a payload have no
    place in the order instead of being filtered out, as a filter would parse them before they are dealt out.
    """
    players = F.from_json(player_payload_text(F.col("html")), PLAYER_PAYLOAD)
    parsed = _dealt_out(pages).select("league", "season", "fetched_at", "page_id", team_payload(F.col("html")).alias("teams"), players.alias("players"))
    order = F.when(F.col("teams").isNotNull(), F.struct("fetched_at", -F.col("page_id")))
    latest = parsed.groupBy("league", "season").agg(F.max_by(F.struct("page_id", "teams", "players"), order).alias("page"))
    return latest.where(F.col("page").isNotNull()).select("league", "season", "page.*")


def payload_failures(pages: DataFrame) -> DataFrame:
    """Fetches without a team payload, and whether another fetch of the league-season has one.

    What each page holds is kept, so that pages are parsed once, after they are dealt out.
    """
    checkpoint_root(pages.sparkSession)
    status = payload_status(pages).checkpoint()
    with_payload = status.where("has_payload").select("league", "season").distinct().withColumn("covered", F.lit(True))
    failed = status.where(~F.col("has_payload"))
    same = failed["league"].eqNullSafe(with_payload["league"]) & failed["season"].eqNullSafe(with_payload["season"])
    return failed.join(with_payload, same, "left").select(
        failed["page_id"], failed["league"], failed["season"], failed["fetched_at"], failed["http_status"],
        F.coalesce(with_payload["covered"], F.lit(False)).alias("covered"))


def team_matches_from_pages(chosen: DataFrame) -> DataFrame:
    """One row per history entry of each team, from the chosen pages (see ``chosen_pages``)."""
    teams = chosen.select("league", "season", F.explode("teams").alias("team_id", "team"))
    entries = teams.select("league", "season", "team_id", F.col("team.title").alias("team_name"),
                           F.posexplode("team.history").alias("pos", "m"))
    return entries.select(
        "league",
        season_label(F.col("season")).alias("season"),
        "team_id", "team_name",
        (F.col("pos") + 1).cast("int").alias("match_no"),
        F.col("m.h_a").alias("side"),
        F.upper("m.result").alias("result"),
        F.col("m.scored").alias("scored"),
        F.col("m.missed").alias("missed"),
        F.col("m.pts").alias("pts"),
        F.col("m.xG").alias("xg"),
        F.col("m.xGA").alias("xga"),
        parse_utc_timestamp(F.col("m.date")).alias("match_date"),
    )


def players_from_pages(chosen: DataFrame) -> DataFrame:
    """Typed player rows of the chosen pages, in page order (list_pos from 1)."""
    rows = chosen.select("league", "season", F.posexplode("players").alias("pos", "p"))
    return rows.select(
        "league",
        season_label(F.col("season")).alias("season"),
        (F.col("pos") + 1).cast("int").alias("list_pos"),
        F.col("p.id").alias("player_id"),
        F.col("p.player_name").alias("player_name"),
        F.col("p.team_title").alias("team_title"),
        F.col("p.position").alias("position"),
        *[plain_decimal(F.col(f"p.{src}")).alias(name) for src, name in PLAYER_NUMBERS],
    )


def leading_players(players: DataFrame, n: int = 50) -> DataFrame:
    """Each league-season's first ``n`` players in page order, cut before any filter."""
    return players.where(F.col("list_pos") <= n)
