"""Jobs over match results and historical standings files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from leaguelens.operators import standings, team_features
from leaguelens.session import Workspace, prepare
from leaguelens.sources import standings_csv
from leaguelens.sources.published import publish
from leaguelens.sources.storage import write_table
from leaguelens.sources.tables import Tables

log = logging.getLogger(__name__)


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """League-table totals per team-season from the match results."""
    prepare(spark)
    return standings.season_standings(Tables(spark, data_dir).team_matches)


def season_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked and labelled league tables, sorted as printed."""
    prepare(spark)
    return standings.season_table(Tables(spark, data_dir).team_matches)


def top6_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each season's top six, with where each team finished in its previous season present."""
    prepare(spark)
    return standings.top_n_history(Tables(spark, data_dir).team_matches)


def match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team-season match statistics."""
    prepare(spark)
    return team_features.match_stats(Tables(spark, data_dir).team_matches)


def squad_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team-season squad statistics."""
    prepare(spark)
    return team_features.squad_stats(Tables(spark, data_dir).player_seasons)


def standings_csv_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed accepted standings lines; rejected lines are stored apart with their reason."""
    prepare(spark)
    lines = Tables(spark, data_dir).standings_rows
    ws = Workspace.for_session(spark, data_dir)
    write_table(standings_csv.rejected_lines(lines), ws.table("standings_rejects"))
    return standings_csv.accepted_lines(lines)


def team_training_table_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table as a lazy plan over the landed tables."""
    t = Tables(spark, data_dir)
    accepted = standings_csv.accepted_lines(t.standings_rows)
    return team_features.team_training_table(t.player_seasons, t.team_matches, accepted)


def team_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the team-season training table, store it (replacing earlier output) and return it."""
    prepare(spark)
    ws = Workspace.for_session(spark, data_dir)
    stored = publish(team_training_table_frame(spark, data_dir), ws, "team_training_table")
    log.info("team training table: %d rows written", stored.count())
    return stored


# The same results stated in DuckDB SQL, over the landed tables registered as views under
# their names; the tests compare each job with its statement.
SEASON_STANDINGS_SQL = """
SELECT league, season, team_name,
       count(*)::BIGINT AS games_played,
       count(*) FILTER (WHERE upper(result) = 'W')::BIGINT AS wins,
       count(*) FILTER (WHERE upper(result) = 'D')::BIGINT AS draws,
       count(*) FILTER (WHERE upper(result) = 'L')::BIGINT AS losses,
       sum(goals) AS goals_for,
       sum(goals_against) AS goals_against,
       sum(pts)::BIGINT AS points,
       round_even(sum(xg), 1) AS xg,
       round_even(sum(xga), 1) AS xga
FROM (SELECT DISTINCT * FROM team_matches)
GROUP BY league, season, team_name
"""

SEASON_TABLE_SQL = f"""
SELECT *, CASE WHEN ranking <= 6 THEN 1 ELSE 0 END::INT AS top_6_label
FROM (
  SELECT *, (rank() OVER (PARTITION BY league, season ORDER BY points DESC))::INT AS ranking
  FROM ({SEASON_STANDINGS_SQL})
)
ORDER BY league, season, points DESC, team_name
"""

TOP6_HISTORY_SQL = f"""
SELECT league, season, team_name, points, ranking, previous_season_rank
FROM (
  SELECT *, coalesce(lag(ranking) OVER (PARTITION BY league, team_name ORDER BY season), 0)::INT
            AS previous_season_rank
  FROM ({SEASON_TABLE_SQL})
)
WHERE top_6_label = 1
"""

MATCH_STATS_SQL = """
SELECT league, season, team_name,
       avg(xg) AS xg_per_match, avg(goals) AS goals_per_match, avg(possession) AS avg_possession,
       count(match_id)::BIGINT AS matches_played,
       count(*) FILTER (WHERE upper(result) = 'W')::BIGINT AS wins,
       count(*) FILTER (WHERE upper(result) = 'D')::BIGINT AS draws,
       count(*) FILTER (WHERE upper(result) = 'L')::BIGINT AS losses,
       (count(*) FILTER (WHERE upper(result) = 'W'))::DOUBLE / nullif(count(match_id), 0) AS win_ratio,
       (3 * count(*) FILTER (WHERE upper(result) = 'W') + count(*) FILTER (WHERE upper(result) = 'D'))::DOUBLE
         / nullif(count(match_id), 0) AS points_per_match
FROM (SELECT DISTINCT * FROM team_matches)
GROUP BY league, season, team_name
"""

SQUAD_STATS_SQL = """
SELECT league, season, team_name,
       avg(xg_per_game) AS avg_xg, avg(goals_per_game) AS avg_goals,
       sum(assists)::BIGINT AS total_assists, count(player_id)::BIGINT AS squad_depth,
       avg(pass_accuracy) AS avg_pass_accuracy, avg(tackles_per_game) AS avg_tackles,
       avg(interceptions_per_game) AS avg_interceptions
FROM (SELECT DISTINCT * FROM player_seasons)
GROUP BY league, season, team_name
"""

_INT_TEXT = "'^-?[0-9]+$'"
_DEC_TEXT = "'^[0-9]+(\\.[0-9]+)?$'"
_INTS = ["games_played", "wins", "draws", "losses", "goals_for", "goals_against", "points", "ranking", "top_6_label"]
_DECS = ["xg", "xga"]


def _typed_sql(c: str) -> str:
    if c in _DECS:
        return f"CASE WHEN regexp_full_match({c}, {_DEC_TEXT}) THEN TRY_CAST({c} AS DOUBLE) END"
    return f"CASE WHEN regexp_full_match({c}, {_INT_TEXT}) THEN TRY_CAST({c} AS INTEGER) END"


def _bad_sql(c: str) -> str:
    return f"(coalesce({c}, '') <> '' AND ({_typed_sql(c)}) IS NULL)"


STANDINGS_CSV_VALIDATE_SQL = (
    "SELECT row_id, league, season, team_name, "
    + ", ".join(f"{_typed_sql(c)} AS {c}" for c in
                ["games_played", "wins", "draws", "losses", "goals_for", "goals_against", "points", "xg", "xga",
                 "ranking", "top_6_label"])
    + " FROM standings_rows WHERE NOT ("
    + " AND ".join(f"coalesce({c}, '') = ''" for c in ["season", "team_name", *_INTS, *_DECS])
    + ") AND NOT ("
    + " OR ".join(_bad_sql(c) for c in _INTS + _DECS)
    + ")"
)

_TRAINING_FEATURES = (
    "avg_xg, avg_goals, total_assists, squad_depth, avg_pass_accuracy, avg_tackles, avg_interceptions, "
    "xg_per_match, goals_per_match, avg_possession, win_ratio, points_per_match, xg_momentum, xg_difference, "
    "defensive_rating"
)

TEAM_TRAINING_TABLE_SQL = f"""
WITH squads AS ({SQUAD_STATS_SQL}),
games AS ({MATCH_STATS_SQL}),
accepted AS ({STANDINGS_CSV_VALIDATE_SQL}),
labels AS (SELECT league, season, team_name,
                  (CASE WHEN min(ranking) <= 6 THEN 1 ELSE 0 END)::INT AS label
           FROM accepted GROUP BY league, season, team_name),
joined AS (
  SELECT s.*, g.xg_per_match, g.goals_per_match, g.avg_possession, g.win_ratio, g.points_per_match
  FROM squads s LEFT JOIN games g USING (league, season, team_name)),
trend AS (
  SELECT *, xg_per_match - coalesce(lag(points_per_match) OVER (PARTITION BY league, team_name ORDER BY season),
                                    xg_per_match) AS xg_momentum,
         xg_per_match - goals_per_match AS xg_difference,
         avg_tackles + avg_interceptions AS defensive_rating
  FROM joined)
SELECT t.league, t.season, t.team_name,
       coalesce(avg_xg, 0) AS avg_xg, coalesce(avg_goals, 0) AS avg_goals,
       coalesce(total_assists, 0)::BIGINT AS total_assists, coalesce(squad_depth, 11)::BIGINT AS squad_depth,
       avg_pass_accuracy, avg_tackles, avg_interceptions, xg_per_match, goals_per_match, avg_possession,
       coalesce(win_ratio, 0) AS win_ratio, points_per_match, xg_momentum,
       coalesce(xg_difference, 0) AS xg_difference, coalesce(defensive_rating, 0) AS defensive_rating,
       l.label
FROM trend t LEFT JOIN labels l USING (league, season, team_name)
"""
