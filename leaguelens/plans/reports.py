"""Reporting jobs: stored forecasts, request telemetry, standings indexing and raw ingest."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.operators import forecasts, indexing, standings, telemetry
from leaguelens.operators.form import last_n_form
from leaguelens.session import Workspace, prepare
from leaguelens.sources import csv_files, standings_csv
from leaguelens.sources.storage import write_table
from leaguelens.sources.tables import Tables

log = logging.getLogger(__name__)

LIVE_SEASON = "2025/2026"
PAST_SEASON = "2023/2024"


def forecast_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored forecasts rendered as label text, confidence string and whole percent."""
    prepare(spark)
    return forecasts.display(Tables(spark, data_dir).team_forecasts)


def current_top_n(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """The live season's top n forecast teams per league (n from 1 to 20, default 6)."""
    prepare(spark)
    return forecasts.current_top_n(Tables(spark, data_dir).team_forecasts, LIVE_SEASON, n)


def team_latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's latest-run forecast for its most recent forecast season."""
    prepare(spark)
    return forecasts.team_latest(Tables(spark, data_dir).team_forecasts)


def season_forecasts(spark: SparkSession, data_dir: str, season: str = PAST_SEASON) -> DataFrame:
    """All latest-run forecasts of one past season."""
    prepare(spark)
    return forecasts.season_rows(Tables(spark, data_dir).team_forecasts, season)


def predicted_top6(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league-season, the forecast top six ranked by probability."""
    prepare(spark)
    return forecasts.predicted_top_n(Tables(spark, data_dir).team_forecasts)


def _forecasts_and_tables(spark: SparkSession, data_dir: str):
    t = Tables(spark, data_dir)
    return t.team_forecasts, standings.season_table(t.team_matches)


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard totals of stored forecasts and their accuracy against final tables."""
    prepare(spark)
    fc, tables = _forecasts_and_tables(spark, data_dir)
    return forecasts.summary(fc, tables, LIVE_SEASON)


def forecast_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of stored forecast probabilities against actual top-six outcomes."""
    prepare(spark)
    fc, tables = _forecasts_and_tables(spark, data_dir)
    return forecasts.auc_report(fc, tables)


def forecast_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, weighted precision and weighted recall of stored forecast classes."""
    prepare(spark)
    fc, tables = _forecasts_and_tables(spark, data_dir)
    return forecasts.class_report(fc, tables)


def request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served requests per endpoint and outcome."""
    prepare(spark)
    return telemetry.request_counts(Tables(spark, data_dir).request_log)


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative latency histogram over the fixed bucket bounds."""
    prepare(spark)
    return telemetry.latency_histogram(Tables(spark, data_dir).request_log)


def latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 95th-percentile latency interpolated from the histogram."""
    prepare(spark)
    return telemetry.histogram_quantile(telemetry.latency_histogram(Tables(spark, data_dir).request_log), 0.95)


def latency_p95_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 95th-percentile latency per endpoint from the raw values."""
    prepare(spark)
    return telemetry.approx_quantile_by_endpoint(Tables(spark, data_dir).request_log, 0.95)


def request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per second by endpoint and outcome over aligned 1- and 5-minute windows."""
    prepare(spark)
    return telemetry.request_rate(Tables(spark, data_dir).request_log)


def team_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-insensitive teams per league with surrogate ids in order of first appearance."""
    prepare(spark)
    Workspace.for_session(spark, data_dir)  # makes sure a checkpoint directory is set
    accepted = standings_csv.accepted_lines(Tables(spark, data_dir).standings_rows)
    return indexing.team_dimension(accepted).drop("_key")


def standings_index_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexed standings with ids, ratios and previous rank, exported as CSV with a header."""
    prepare(spark)
    ws = Workspace.for_session(spark, data_dir)
    lines = Tables(spark, data_dir).standings_rows
    write_table(standings_csv.rejected_lines(lines), ws.table("standings_rejects"))
    accepted = standings_csv.accepted_lines(lines)
    indexed = indexing.index_standings(accepted, indexing.team_dimension(accepted))
    folder = ws.files("standings_index_csv")
    csv_files.write_csv(indexed, folder)
    return csv_files.read_csv(spark, folder, indexed.schema)


def standings_invariant_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standings lines that break the league-table rules."""
    prepare(spark)
    accepted = standings_csv.accepted_lines(Tables(spark, data_dir).standings_rows)
    return indexing.invariant_violations(accepted)


def last5_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team-match with a summary of the team's previous five matches of the season."""
    prepare(spark)
    return last_n_form(Tables(spark, data_dir).team_matches, 5)


def match_player_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store typed copies of the match and squad files (overwriting) and report row counts.

    Rows read are counted on the typed scan; rows written are counted from the
    stored table after the write. Stored tables are partitioned by league and
    season, so later jobs that filter on them read only those folders.
    """
    prepare(spark)
    ws = Workspace.for_session(spark, data_dir)
    t = Tables(spark, data_dir)
    sources = {
        "team_matches": t.team_matches.withColumn("result", F.upper("result")),
        "player_seasons": t.player_seasons,
    }
    report = []
    for name, df in sources.items():
        rows_read = df.count()
        write_table(df.hint("rebalance", "league", "season"), ws.table(f"stored_{name}"), partition_by=["league", "season"])
        written = spark.read.schema(df.schema).parquet(ws.table(f"stored_{name}")).count()
        log.info("%s: %d rows read, %d rows stored", name, rows_read, written)
        report.append((name, int(rows_read), int(written)))
    return spark.createDataFrame(report, "source string, rows_read bigint, rows_written bigint")


def team_season_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team's seasons with final position, change and what was forecast."""
    prepare(spark)
    return forecasts.season_history(*_forecasts_and_tables(spark, data_dir))


# The same results stated in DuckDB SQL, over the landed tables registered as views under
# their names; the tests compare each job with its statement.
LATEST_RUN_ROWS_SQL = """
(SELECT f.* FROM team_forecasts f JOIN (
   SELECT league, season, arg_max(run_id, (last_at, run_id)) AS run_id
   FROM (SELECT league, season, run_id, max(scored_at) AS last_at FROM team_forecasts GROUP BY ALL)
   GROUP BY ALL) r USING (league, season, run_id))
"""

FORECAST_DISPLAY_SQL = """
SELECT forecast_id,
       CASE WHEN prediction = 1 THEN 'Top 6' ELSE 'Not Top 6' END AS label,
       printf('%.1f%%', round_even(probability * 100, 1)) AS confidence,
       round_even(probability * 100, 0)::INT AS percent
FROM team_forecasts
"""

PREDICTED_TOP6_SQL = f"""
SELECT league, season, predicted_rank, team_name, probability FROM (
  SELECT *, (row_number() OVER (PARTITION BY league, season ORDER BY probability DESC, team_name))::INT
            AS predicted_rank
  FROM {LATEST_RUN_ROWS_SQL} WHERE prediction = 1 AND probability IS NOT NULL)
WHERE predicted_rank <= 6
"""

CURRENT_TOP_N_SQL = f"""
SELECT league, rank, team_name, probability, printf('%.1f%%', round_even(probability * 100, 1)) AS confidence
FROM (
  SELECT *, (row_number() OVER (PARTITION BY league ORDER BY probability DESC, team_name))::INT AS rank
  FROM {LATEST_RUN_ROWS_SQL} WHERE season = '{LIVE_SEASON}' AND probability IS NOT NULL)
WHERE rank <= 6
"""

TEAM_LATEST_FORECAST_SQL = f"""
SELECT league, team_name, arg_max(season, season) AS season,
       arg_max(prediction, season) AS prediction, arg_max(probability, season) AS probability
FROM {LATEST_RUN_ROWS_SQL} GROUP BY league, team_name
"""

SEASON_FORECASTS_SQL = f"""
SELECT league, team_name, prediction, probability, run_id, scored_at
FROM {LATEST_RUN_ROWS_SQL} WHERE season = '{PAST_SEASON}'
"""

REQUEST_COUNTS_SQL = """
SELECT coalesce(endpoint, 'unknown') AS endpoint, status, count(*)::BIGINT AS requests
FROM request_log GROUP BY ALL
"""

LATENCY_HISTOGRAM_SQL = """
WITH r AS (SELECT latency_seconds AS l FROM request_log WHERE latency_seconds IS NOT NULL),
b(le, upper) AS (VALUES ('0.01', 0.01::DOUBLE), ('0.05', 0.05), ('0.1', 0.1), ('0.5', 0.5), ('1.0', 1.0),
                        ('2.0', 2.0), ('5.0', 5.0), ('+Inf', 'inf'::DOUBLE))
SELECT le, upper, (SELECT count(*) FROM r WHERE l <= upper)::BIGINT AS cumulative_count,
       (SELECT count(*) FROM r)::BIGINT AS latency_count,
       (SELECT coalesce(sum(l), 0) FROM r) AS latency_sum
FROM b
"""

REQUEST_RATE_SQL = """
SELECT m AS window_minutes, window_start, window_start + to_minutes(m) AS window_end,
       coalesce(endpoint, 'unknown') AS endpoint, status, count(*)::BIGINT AS requests,
       count(*) / (60.0 * m) AS rate
FROM (SELECT *, time_bucket(to_minutes(m), ts::TIMESTAMP) AS window_start
      FROM request_log, (VALUES (1), (5)) t(m))
GROUP BY m, window_start, coalesce(endpoint, 'unknown'), status
"""

LAST5_FORM_SQL = """
SELECT league, season, team_name, match_id, kickoff,
       (count(*) OVER w)::INT AS form_games,
       coalesce(sum(pts) OVER w, 0)::BIGINT AS form_points,
       coalesce(sum(goals) OVER w, 0) AS form_goals_for,
       coalesce(sum(goals_against) OVER w, 0) AS form_goals_against,
       coalesce(array_to_string(list_reverse(list(coalesce(upper(result), '?')) OVER w), ''), '') AS form_text
FROM (SELECT DISTINCT * FROM team_matches)
WINDOW w AS (PARTITION BY league, season, team_name ORDER BY kickoff, match_id
             ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""


def _accepted_sql() -> str:
    from leaguelens.plans.league_tables import STANDINGS_CSV_VALIDATE_SQL
    return STANDINGS_CSV_VALIDATE_SQL


def _season_table_sql() -> str:
    from leaguelens.plans.league_tables import SEASON_TABLE_SQL
    return SEASON_TABLE_SQL


_FIRSTS_SQL = f"""
SELECT *, (row_number() OVER (ORDER BY first_season NULLS FIRST, first_ranking NULLS FIRST,
                                       key NULLS FIRST, league NULLS FIRST))::INT AS team_id
FROM (SELECT league, lower(team_name) AS key, team_name, season AS first_season, ranking AS first_ranking
      FROM (SELECT *, row_number() OVER (PARTITION BY league, lower(team_name)
                                        ORDER BY season NULLS FIRST, ranking NULLS FIRST, team_name NULLS FIRST,
                                                 row_id) AS n
            FROM ({_accepted_sql()}))
      WHERE n = 1)
"""

TEAM_DIMENSION_SQL = f"""
SELECT f.team_id, f.league, f.team_name, f.first_season, s.seasons
FROM ({_FIRSTS_SQL}) f
JOIN (SELECT league, lower(team_name) AS key, count(DISTINCT season)::BIGINT AS seasons
      FROM ({_accepted_sql()}) GROUP BY ALL) s
  ON f.league IS NOT DISTINCT FROM s.league AND f.key IS NOT DISTINCT FROM s.key
"""

STANDINGS_INDEX_EXPORT_SQL = f"""
SELECT a.row_id, f.team_id, a.league, a.season, a.team_name, games_played, wins, draws, losses, goals_for,
       goals_against, points, xg, xga, ranking, top_6_label,
       wins::DOUBLE / nullif(games_played, 0) * 100 AS win_percentage,
       losses::DOUBLE / nullif(games_played, 0) * 100 AS loss_percentage,
       points::DOUBLE / nullif(games_played, 0) AS points_per_game,
       goals_for::DOUBLE / nullif(games_played, 0) AS goals_for_per_game,
       goals_against::DOUBLE / nullif(games_played, 0) AS goals_against_per_game,
       goals_for::DOUBLE / nullif(goals_against, 0) AS attack_defense_ratio,
       goals_for - xg AS shooting_efficiency, goals_against - xga AS defensive_efficiency,
       CASE WHEN row_number() OVER w = 1 THEN 0 ELSE lag(ranking) OVER w END::INT AS previous_season_rank
FROM ({_accepted_sql()}) a
JOIN ({_FIRSTS_SQL}) f ON a.league IS NOT DISTINCT FROM f.league AND lower(a.team_name) IS NOT DISTINCT FROM f.key
WINDOW w AS (PARTITION BY f.team_id ORDER BY a.season NULLS FIRST, a.ranking NULLS FIRST, a.team_name NULLS FIRST,
             a.row_id)
"""

STANDINGS_INVARIANT_CHECK_SQL = f"""
WITH a AS (SELECT *, row_number() OVER (PARTITION BY league, season, lower(team_name) ORDER BY row_id) = 1 AS primary_row
           FROM ({_accepted_sql()})),
p AS (SELECT *, CASE WHEN points IS NOT NULL THEN
                  1 + (SELECT count(*) FROM a b WHERE b.primary_row AND b.league IS NOT DISTINCT FROM a.league
                       AND b.season IS NOT DISTINCT FROM a.season AND b.points > a.points) END AS expected_rank
      FROM a WHERE primary_row)
SELECT league, season, row_id, team_name, 'duplicate' AS rule FROM a WHERE NOT primary_row
UNION ALL SELECT league, season, row_id, team_name, 'games' FROM p WHERE wins + draws + losses <> games_played
UNION ALL SELECT league, season, row_id, team_name, 'points' FROM p WHERE points <> 3 * wins + draws
UNION ALL SELECT league, season, row_id, team_name, 'ranking' FROM p WHERE ranking <> expected_rank
UNION ALL SELECT league, season, row_id, team_name, 'label' FROM p
  WHERE top_6_label <> CASE WHEN ranking <= 6 THEN 1 WHEN ranking > 6 THEN 0 END
UNION ALL SELECT league, season, NULL::BIGINT, NULL::VARCHAR, 'balance' FROM p GROUP BY league, season
  HAVING sum(goals_for) <> sum(goals_against)
"""

_OUTCOMES_SQL = f"""
(SELECT f.*, t.top_6_label AS outcome FROM {LATEST_RUN_ROWS_SQL} f
 JOIN ({_season_table_sql()}) t USING (league, season, team_name))
"""

FORECAST_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM team_forecasts)::BIGINT AS total_predictions,
       (SELECT count(DISTINCT (league, team_name)) FROM team_forecasts WHERE season = '{LIVE_SEASON}')::BIGINT
         AS active_teams,
       (SELECT max(scored_at) FROM team_forecasts) AS last_update,
       (SELECT min(probability) FROM team_forecasts) AS min_probability,
       (SELECT max(probability) FROM team_forecasts) AS max_probability,
       (SELECT avg(CASE WHEN prediction = outcome THEN 1.0 ELSE 0.0 END) FROM {_OUTCOMES_SQL}) AS accuracy,
       (SELECT count(*) FROM {_OUTCOMES_SQL})::BIGINT AS evaluated
"""

FORECAST_AUC_SQL = f"""
WITH r AS (SELECT * FROM {_OUTCOMES_SQL} WHERE probability IS NOT NULL),
g AS (SELECT league, probability, outcome FROM r UNION ALL SELECT NULL, probability, outcome FROM r)
SELECT p.league,
       CASE WHEN count(DISTINCT p.k) > 0 AND max(c.negatives) > 0 THEN
         sum(CASE WHEN p.probability > n.probability THEN 1.0 WHEN p.probability = n.probability THEN 0.5 ELSE 0 END)
         / (max(c.positives) * max(c.negatives)) END AS auc,
       max(c.positives)::BIGINT AS positives, max(c.negatives)::BIGINT AS negatives
FROM (SELECT *, row_number() OVER () AS k FROM g WHERE outcome = 1) p
JOIN (SELECT * FROM g WHERE outcome = 0) n ON p.league IS NOT DISTINCT FROM n.league
JOIN (SELECT league, count(*) FILTER (WHERE outcome = 1) AS positives, count(*) FILTER (WHERE outcome = 0) AS negatives
      FROM g GROUP BY league) c ON p.league IS NOT DISTINCT FROM c.league
GROUP BY p.league
"""

FORECAST_CLASS_METRICS_SQL = f"""
WITH r AS (SELECT prediction, outcome FROM {_OUTCOMES_SQL}),
n AS (SELECT count(*) AS n FROM r),
c AS (SELECT k,
             count(*) FILTER (WHERE prediction = k AND outcome = k) AS hit,
             count(*) FILTER (WHERE prediction = k) AS pred,
             count(*) FILTER (WHERE outcome = k) AS actual
      FROM r, (VALUES (0), (1)) v(k) GROUP BY k)
SELECT n.n::BIGINT AS evaluated,
       CASE WHEN n.n > 0 THEN (SELECT count(*) FROM r WHERE prediction = outcome) / n.n END AS accuracy,
       CASE WHEN n.n > 0 THEN sum(CASE WHEN pred > 0 THEN hit / pred ELSE 0 END * actual) / n.n END
         AS weighted_precision,
       CASE WHEN n.n > 0 THEN sum(CASE WHEN actual > 0 THEN hit / actual ELSE 0 END * actual) / n.n END
         AS weighted_recall
FROM c, n GROUP BY n.n
"""

LATENCY_P95_SQL = f"""
WITH h AS ({LATENCY_HISTOGRAM_SQL}),
b AS (SELECT *, coalesce(lag(upper) OVER (ORDER BY upper), 0) AS lower,
             coalesce(lag(cumulative_count) OVER (ORDER BY upper), 0) AS prev, 0.95 * latency_count AS r FROM h),
t AS (SELECT * FROM b WHERE cumulative_count >= r ORDER BY upper LIMIT 1)
SELECT 0.95 AS quantile,
       CASE WHEN (SELECT max(latency_count) FROM h) = 0 THEN NULL
            WHEN t.upper = 'inf'::DOUBLE THEN 5.0
            ELSE t.lower + (t.upper - t.lower) * (t.r - t.prev) / (t.cumulative_count - t.prev) END AS value
FROM (SELECT 1) d LEFT JOIN t ON true
"""

MATCH_PLAYER_INGEST_SQL = """
SELECT 'team_matches' AS source, count(*)::BIGINT AS rows_read, count(*)::BIGINT AS rows_written FROM team_matches
UNION ALL
SELECT 'player_seasons', count(*)::BIGINT, count(*)::BIGINT FROM player_seasons
"""

TEAM_SEASON_HISTORY_SQL = f"""
WITH t AS (SELECT * FROM ({_season_table_sql()})),
runs AS (SELECT league, season, run_id, max(scored_at) AS last FROM team_forecasts GROUP BY ALL),
chosen AS (SELECT league, season, run_id FROM runs QUALIFY row_number() OVER (PARTITION BY league, season ORDER BY last DESC, run_id DESC) = 1),
f AS (SELECT * FROM team_forecasts JOIN chosen USING (league, season, run_id)
      QUALIFY row_number() OVER (PARTITION BY league, season, team_name ORDER BY forecast_id DESC) = 1),
k AS (SELECT league, season, team_name FROM t UNION SELECT league, season, team_name FROM f)
SELECT k.league, k.season, k.team_name, t.points, t.ranking, t.top_6_label, p.season AS previous_season,
       t.points - p.points AS points_change, (t.ranking - p.ranking)::BIGINT AS ranking_change,
       f.prediction, f.probability, f.prediction = t.top_6_label AS correct
FROM k LEFT JOIN t USING (league, season, team_name) LEFT JOIN f USING (league, season, team_name)
LEFT JOIN t p ON p.league = k.league AND p.team_name = k.team_name
  AND p.season = (SELECT max(season) FROM t x WHERE x.league = k.league AND x.team_name = k.team_name AND x.season < k.season)
"""
