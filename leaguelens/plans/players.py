"""Jobs over stored statistics pages and fantasy rosters: the player forecast chain.

Pages give match histories (hence league tables) and player lists; rosters
give positions and penalty takers. Players of the historical seasons train a
class-balanced forest; the live season's players are scored with it and
rolled up to a predicted top six per league for the following season.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguelens.functions.columns import confidence_text, season_label, season_start_year
from leaguelens.models import forest, registry
from leaguelens.operators import forecasts
from leaguelens.operators import players as ops
from leaguelens.operators import prep
from leaguelens.session import Workspace, prepare
from leaguelens.sources import pages as page_source
from leaguelens.sources.roster import roster_positions
from leaguelens.sources.storage import write_and_reload
from leaguelens.sources.tables import Tables, tables_state

INPUTS = ["season_pages", "roster_snapshots"]
LIVE_SEASON = "2025/2026"
TRAINING_MINUTES = 1000.0
SCORING_MINUTES = 500.0
LEADING_PLAYERS = 50
# The player model's 27 features, in model order.
PLAYER_FEATURES = [
    "minutes", "games", "xg_player", "xa", "shots", "key_passes", "npg", "npxg", "penalty_taker",
    *ops.RATES,
    "xg_team", "xga", "xg_balance", "win_ratio", "goal_efficiency", "defensive_leakiness",
    "attack_overperformance", "defense_overperformance", "position_encoded",
]
PLAYER_KEY = ["league", "season", "list_pos"]
ENRICH_COLUMNS = ["league", "season", "list_pos", "player_name", "position", "penalty_first", "penalty_any"]
ELIGIBLE_COLUMNS = [
    "league", "season", "list_pos", "player_name", "team_title", "position", "penalty_first", *ops.NUMBERS,
]


class PageData:
    """The page and roster inputs of one dataset, built lazily and shared by the chain's steps."""

    def __init__(self, spark: SparkSession, data_dir: str, live_season: str = LIVE_SEASON,
                 materialize: bool = False):
        """``materialize`` stores the flattened page rows and feature rows once, for jobs that
        use them in several steps, so that pages are parsed once per job."""
        prepare(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.live_season = live_season
        self.materialize = materialize
        self.tables = Tables(spark, data_dir)

    def _stored(self, df: DataFrame, name: str) -> DataFrame:
        if not self.materialize:
            return df
        return write_and_reload(df, Workspace.for_session(self.spark, self.data_dir).table(name))

    @cached_property
    def chosen(self) -> DataFrame:
        return self._stored(page_source.chosen_pages(self.tables.season_pages), "chosen_pages")

    @cached_property
    def page_matches(self) -> DataFrame:
        return page_source.team_matches_from_pages(self.chosen)

    @cached_property
    def player_list(self) -> DataFrame:
        return page_source.players_from_pages(self.chosen)

    @cached_property
    def leading(self) -> DataFrame:
        return page_source.leading_players(self.player_list, LEADING_PLAYERS)

    @cached_property
    def roster(self) -> DataFrame:
        return roster_positions(self.tables.roster_snapshots)

    @cached_property
    def enriched_all(self) -> DataFrame:
        return ops.enrich_positions(self.player_list, self.roster)

    @cached_property
    def enriched_leading(self) -> DataFrame:
        return ops.enrich_positions(self.leading, self.roster)

    @cached_property
    def season_tables(self) -> DataFrame:
        return ops.page_season_table(self.page_matches)

    @cached_property
    def team_efficiency(self) -> DataFrame:
        return ops.with_team_efficiency(self.season_tables)

    def eligible(self, live: bool) -> DataFrame:
        minutes = SCORING_MINUTES if live else TRAINING_MINUTES
        season = F.col("season")
        rows = self.enriched_leading.where(season == self.live_season if live else season < self.live_season)
        return ops.eligible(rows, minutes)

    def player_team(self, live: bool) -> DataFrame:
        rated = ops.with_rate_features(self.eligible(live))
        return ops.join_player_team(rated, self.team_efficiency)

    @cached_property
    def position_codes(self) -> DataFrame:
        return prep.position_codes(self.player_team(live=False))

    def feature_rows(self, live: bool) -> DataFrame:
        rows = self.player_team(live)
        rows = prep.encode_positions(rows, self.position_codes)
        penalty = "penalty_any" if live else "penalty_first"
        return rows.withColumn("penalty_taker", F.col(penalty).cast("double"))

    @cached_property
    def training_matrix(self) -> DataFrame:
        rows = self.feature_rows(live=False)
        aligned = self._stored(prep.align_features(rows, PLAYER_FEATURES, keep=PLAYER_KEY + ["top_6_label"]),
                               "player_training_rows")
        filled = prep.fill_with_medians(aligned, PLAYER_FEATURES, prep.exact_medians(aligned, PLAYER_FEATURES))
        return filled.select(*PLAYER_KEY, *PLAYER_FEATURES, F.col("top_6_label").cast("int").alias("label"))

    @cached_property
    def scoring_matrix(self) -> DataFrame:
        rows = self.feature_rows(live=True)
        keep = PLAYER_KEY + ["team_name", "player_name"]
        aligned = self._stored(prep.align_features(rows, PLAYER_FEATURES, keep=keep), "player_scoring_rows")
        return prep.fill_with_medians(aligned, PLAYER_FEATURES, prep.exact_medians(aligned, PLAYER_FEATURES))


def page_team_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per team per match from the team payloads of stored pages."""
    return PageData(spark, data_dir).page_matches


def page_player_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed player rows from the player payloads of stored pages, in page order."""
    return PageData(spark, data_dir).player_list


def page_payload_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page fetches without a team payload, and whether the league-season is covered by another."""
    prepare(spark)
    return page_source.payload_failures(Tables(spark, data_dir).season_pages)


def season_leading_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each league-season's first 50 players in page order, before any filter."""
    return PageData(spark, data_dir).leading


def roster_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each league's latest roster, one row per entry with its position name."""
    return PageData(spark, data_dir).roster


def player_position_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page players with roster position and the first-entry and any-entry penalty flags."""
    return PageData(spark, data_dir).enriched_all.select(*ENRICH_COLUMNS)


def eligible_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training cut: first 50 per season, forwards and midfielders, over 1000 minutes."""
    d = PageData(spark, data_dir)
    return ops.eligible(d.enriched_leading, TRAINING_MINUTES).select(*ELIGIBLE_COLUMNS)


def player_rate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible players with the nine per-game and efficiency rates."""
    d = PageData(spark, data_dir)
    rows = ops.eligible(d.enriched_leading, TRAINING_MINUTES).select(*ELIGIBLE_COLUMNS)
    return ops.with_rate_features(rows)


def page_season_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """League tables, ranks and labels from the match histories in stored pages."""
    return PageData(spark, data_dir).season_tables


def team_efficiency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-derived league tables with the seven team efficiency features."""
    return PageData(spark, data_dir).team_efficiency


def player_team_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible players joined to their team's season table and efficiency features."""
    d = PageData(spark, data_dir)
    rows = ops.eligible(d.enriched_leading, TRAINING_MINUTES).select(*ELIGIBLE_COLUMNS)
    return ops.join_player_team(ops.with_rate_features(rows), d.team_efficiency)


def position_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position codes learnt from the training seasons, applied to every joined player row."""
    d = PageData(spark, data_dir, materialize=True)
    rows = ops.join_player_team(
        ops.with_rate_features(ops.eligible(d.enriched_leading, TRAINING_MINUTES).select(*ELIGIBLE_COLUMNS)),
        d.team_efficiency)
    return prep.encode_positions(rows, d.position_codes).select(
        "league", "season", "list_pos", "position", "position_encoded")


def player_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 27-feature player training matrix with median-filled gaps and the team label."""
    return PageData(spark, data_dir, materialize=True).training_matrix


def live_scoring_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live season's player scoring matrix, aligned to the training features."""
    return PageData(spark, data_dir, materialize=True).scoring_matrix


def _fit_player_forest(d: PageData, ws: Workspace, settings: forest.ForestSettings):
    inputs = tables_state(d.spark, d.data_dir, INPUTS)
    train = write_and_reload(d.training_matrix, ws.table("player_training_matrix"))
    weighted = prep.with_balanced_weights(train)
    model = forest.player_pipeline(PLAYER_FEATURES, settings).fit(weighted)
    registry.save_model(d.spark, ws, "player_forest", inputs, model)
    return train, model


def player_forest_training(spark: SparkSession, data_dir: str,
                           settings: forest.ForestSettings = forest.PLAYER_FOREST) -> DataFrame:
    """Fit and save the class-balanced player forest; report its size and training accuracy."""
    d = PageData(spark, data_dir, materialize=True)
    ws = Workspace.for_session(spark, data_dir)
    train, model = _fit_player_forest(d, ws, settings)
    scored = forest.score(model, train, ["label"])
    return scored.agg(
        F.count(F.lit(1)).alias("train_rows"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.lit(settings.num_trees).alias("num_trees"),
        F.lit(settings.max_depth).alias("max_depth"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("train_accuracy"),
    )


def _player_model(d: PageData, ws: Workspace):
    """The player forest saved for the pages and rosters as they are now, fitted first if there is none."""
    path = registry.saved_model_path(d.spark, ws, "player_forest", tables_state(d.spark, d.data_dir, INPUTS))
    return forest.load_model(path) if path else _fit_player_forest(d, ws, forest.PLAYER_FOREST)[1]


def forest_feature_importance(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The k player features with the highest impurity importance in the fitted forest."""
    d = PageData(spark, data_dir, materialize=True)
    ws = Workspace.for_session(spark, data_dir)
    model = _player_model(d, ws)
    importances = forest.forest_of(model).featureImportances.toArray().tolist()
    rows = [(name, float(v)) for name, v in zip(PLAYER_FEATURES, importances, strict=True)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    ranked = df.withColumn("importance_rank", F.row_number().over(
        Window.orderBy(F.col("importance").desc(), "feature")).cast("int"))
    return ranked.where(F.col("importance_rank") <= k).select("importance_rank", "feature", "importance")


def live_player_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live-season player scored with the saved player forest."""
    d = PageData(spark, data_dir, materialize=True)
    ws = Workspace.for_session(spark, data_dir)
    model = _player_model(d, ws)
    return forest.score(model, d.scoring_matrix, PLAYER_KEY + ["team_name", "player_name"])


def next_season_top6_forecast(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """Each league's predicted top six for the season after the live one, stored as a forecast table."""
    d = PageData(spark, data_dir, materialize=True)
    ws = Workspace.for_session(spark, data_dir)
    _, model = _fit_player_forest(d, ws, forest.PLAYER_FOREST)
    scores = forest.score(model, d.scoring_matrix, ["league", "team_name"])
    ranked = forecasts.rank_positive_teams(forecasts.rollup_to_teams(scores), n)
    forecast = ranked.select(
        "league",
        season_label(season_start_year(F.lit(d.live_season)), offset=1).alias("season"),
        "predicted_rank", "team_name", "probability",
        confidence_text(F.col("probability")).alias("confidence"),
    )
    return write_and_reload(forecast, ws.table("next_season_forecast"))


# The same results stated in DuckDB SQL, over the landed tables registered as views under
# their names; the tests compare each job with its statement.
def _event_time_sql(text: str) -> str:
    from leaguelens.plans.match_events import event_time_sql
    return event_time_sql(text)


def _decode_sql(text: str) -> str:
    return f"url_decode(regexp_replace(replace({text}, '%', '%25'), '\\\\x([0-9A-Fa-f]{{2}})', '%\\1', 'g'))"


_PAGES_SQL = f"""
(SELECT *, coalesce(json_valid(team_text) AND json_type(team_text) = 'OBJECT', false) AS has_payload
 FROM (SELECT *, {_decode_sql("nullif(regexp_extract(list_filter(scripts, lambda s: s LIKE '%teamsData%')[1], "
                               "'(?s)JSON\\.parse\\(''(.*?)''\\)', 1), '')")} AS team_text,
              {_decode_sql("nullif(regexp_extract(scripts[4], '(?s)\\(''(.*?)''\\);', 1), '')")} AS player_text
       FROM (SELECT *, regexp_extract_all(html, '(?s)<script[^>]*>(.*?)</script>', 1) AS scripts
             FROM season_pages)))
"""

_CHOSEN_SQL = f"""
(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY league, season ORDER BY fetched_at DESC, page_id) AS n
                FROM {_PAGES_SQL} WHERE has_payload) WHERE n = 1)
"""

PAGE_PAYLOAD_FAILURES_SQL = f"""
WITH p AS (SELECT page_id, league, season, fetched_at, http_status, has_payload FROM {_PAGES_SQL})
SELECT page_id, league, season, fetched_at, http_status,
       EXISTS (SELECT 1 FROM p q WHERE q.has_payload AND q.league = p.league AND q.season = p.season) AS covered
FROM p WHERE NOT has_payload
"""

PAGE_TEAM_MATCHES_SQL = f"""
SELECT c.league, c.season::VARCHAR || '/' || (c.season + 1)::VARCHAR AS season, t.key AS team_id,
       t.value ->> '$.title' AS team_name, (h.key::INT + 1)::INT AS match_no, h.value ->> '$.h_a' AS side,
       upper(h.value ->> '$.result') AS result, (h.value ->> '$.scored')::INT AS scored,
       (h.value ->> '$.missed')::INT AS missed, (h.value ->> '$.pts')::INT AS pts,
       (h.value ->> '$.xG')::DOUBLE AS xg, (h.value ->> '$.xGA')::DOUBLE AS xga,
       {_event_time_sql("(h.value ->> '$.date')")} AS match_date
FROM {_CHOSEN_SQL} c, json_each(c.team_text) t, json_each(t.value -> '$.history') h
"""


def _plain_number_sql(field: str) -> str:
    return (f"CASE WHEN regexp_full_match(p.value ->> '$.{field}', '-?[0-9]+(\\.[0-9]+)?') "
            f"THEN (p.value ->> '$.{field}')::DOUBLE END")


PAGE_PLAYER_LIST_SQL = f"""
SELECT c.league, c.season::VARCHAR || '/' || (c.season + 1)::VARCHAR AS season, (p.key::INT + 1)::INT AS list_pos,
       p.value ->> '$.id' AS player_id, p.value ->> '$.player_name' AS player_name,
       p.value ->> '$.team_title' AS team_title, p.value ->> '$.position' AS position,
       {", ".join(f"{_plain_number_sql(src)} AS {name}" for src, name in page_source.PLAYER_NUMBERS)}
FROM {_CHOSEN_SQL} c, json_each(c.player_text) p
WHERE json_valid(c.player_text) AND json_type(c.player_text) = 'ARRAY'
"""

SEASON_LEADING_PLAYERS_SQL = f"SELECT * FROM ({PAGE_PLAYER_LIST_SQL}) WHERE list_pos <= {LEADING_PLAYERS}"

ROSTER_POSITIONS_SQL = """
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY league
                                                            ORDER BY fetched_at DESC, snapshot_id DESC) AS n
                               FROM roster_snapshots) WHERE n = 1),
e AS (SELECT league, element_types, unnest(elements) AS e, unnest(range(1, len(elements) + 1)) AS ordinal
      FROM latest)
SELECT league, ordinal::INT AS ordinal, e.first_name, e.second_name,
       lower(e.first_name || ' ' || e.second_name) AS name_key, e.element_type,
       coalesce(list_filter(element_types, lambda t: t.id = e.element_type)[1].singular_name, 'Midfielder') AS position,
       e.penalties_order
FROM e
"""

PAGE_SEASON_TABLE_SQL = f"""
SELECT *, (CASE WHEN ranking <= 6 THEN 1 ELSE 0 END)::INT AS top_6_label
FROM (SELECT *, (rank() OVER (PARTITION BY league, season ORDER BY points DESC))::INT AS ranking
      FROM (SELECT league, season, team_id, any_value(team_name) AS team_name, count(*)::BIGINT AS games_played,
                   count(*) FILTER (WHERE result = 'W')::BIGINT AS wins,
                   count(*) FILTER (WHERE result = 'D')::BIGINT AS draws,
                   count(*) FILTER (WHERE result = 'L')::BIGINT AS losses,
                   sum(scored)::BIGINT AS goals_for, sum(missed)::BIGINT AS goals_against,
                   sum(pts)::BIGINT AS points, round_even(sum(xg), 1) AS xg, round_even(sum(xga), 1) AS xga
            FROM ({PAGE_TEAM_MATCHES_SQL}) GROUP BY league, season, team_id))
"""

TEAM_EFFICIENCY_FEATURES_SQL = f"""
SELECT *, goals_for - goals_against AS goal_difference, xg - xga AS xg_balance,
       wins / (CASE WHEN games_played = 0 THEN 1 ELSE games_played END) AS win_ratio,
       goals_for / (CASE WHEN xg = 0 THEN 1 ELSE xg END) AS goal_efficiency,
       goals_against / (CASE WHEN xga = 0 THEN 1 ELSE xga END) AS defensive_leakiness,
       goals_for - xg AS attack_overperformance, xga - goals_against AS defense_overperformance
FROM ({PAGE_SEASON_TABLE_SQL})
"""

PLAYER_POSITION_ENRICH_SQL = f"""
WITH r AS ({ROSTER_POSITIONS_SQL}),
flags AS (SELECT league, name_key, arg_max(position, ordinal) AS position,
                 arg_min(CASE WHEN penalties_order > 0 THEN 1 ELSE 0 END, ordinal) AS penalty_first,
                 max(CASE WHEN penalties_order > 0 THEN 1 ELSE 0 END) AS penalty_any
          FROM r WHERE name_key IS NOT NULL GROUP BY league, name_key)
SELECT p.league, p.season, p.list_pos, p.player_name, coalesce(f.position, 'Midfielder') AS position,
       coalesce(f.penalty_first, 0)::INT AS penalty_first, coalesce(f.penalty_any, 0)::INT AS penalty_any
FROM ({PAGE_PLAYER_LIST_SQL}) p LEFT JOIN flags f ON f.league = p.league AND f.name_key = lower(p.player_name)
"""

ELIGIBLE_PLAYERS_SQL = f"""
SELECT l.league, l.season, l.list_pos, l.player_name, l.team_title, e.position, e.penalty_first,
       {", ".join(f"l.{c}" for c in ops.NUMBERS)}
FROM ({SEASON_LEADING_PLAYERS_SQL}) l JOIN ({PLAYER_POSITION_ENRICH_SQL}) e USING (league, season, list_pos)
WHERE e.position IN ('Forward', 'Midfielder') AND l.minutes > {TRAINING_MINUTES}
  AND l.player_name IS NOT NULL AND l.team_title IS NOT NULL AND e.position IS NOT NULL
"""

PLAYER_RATE_FEATURES_SQL = f"""
SELECT *, {", ".join(f"{num} / (CASE WHEN games = 0 THEN 1 ELSE games END) AS {name}" for name, num in ops.PER_GAME)},
       goals / (CASE WHEN shots = 0 THEN 1 ELSE shots END) AS shot_conversion, goals - xg AS xg_overperformance
FROM ({ELIGIBLE_PLAYERS_SQL})
"""

PLAYER_TEAM_JOIN_SQL = f"""
SELECT p.league, p.season, p.list_pos, p.player_name, t.team_name, p.position, p.penalty_first,
       p.minutes, p.games, p.goals, p.assists, p.xg AS xg_player, p.xa, p.shots, p.key_passes, p.npg, p.npxg,
       {", ".join(f"p.{c}" for c in ops.RATES)},
       t.games_played, t.wins, t.draws, t.losses, t.goals_for, t.goals_against, t.points, t.xg AS xg_team, t.xga,
       t.ranking, t.top_6_label, {", ".join(f"t.{c}" for c in ops.TEAM_EFFICIENCY)}
FROM ({PLAYER_RATE_FEATURES_SQL}) p
JOIN ({TEAM_EFFICIENCY_FEATURES_SQL}) t ON p.league = t.league AND p.season = t.season AND p.team_title = t.team_name
"""


def _eligible_sql(min_minutes: float, penalty: str) -> str:
    return f"""
SELECT l.league, l.season, l.list_pos, l.player_name, l.team_title, e.position, e.{penalty} AS penalty_taker,
       e.penalty_first, {", ".join(f"l.{c}" for c in ops.NUMBERS)}
FROM ({SEASON_LEADING_PLAYERS_SQL}) l JOIN ({PLAYER_POSITION_ENRICH_SQL}) e USING (league, season, list_pos)
WHERE e.position IN ('Forward', 'Midfielder') AND l.minutes > {min_minutes}
  AND l.player_name IS NOT NULL AND l.team_title IS NOT NULL AND e.position IS NOT NULL
"""


def _joined_sql(min_minutes: float, penalty: str, season_filter: str) -> str:
    rated = (f"SELECT *, {', '.join(f'{num} / (CASE WHEN games = 0 THEN 1 ELSE games END) AS {name}' for name, num in ops.PER_GAME)}, "
             f"goals / (CASE WHEN shots = 0 THEN 1 ELSE shots END) AS shot_conversion, goals - xg AS xg_overperformance "
             f"FROM ({_eligible_sql(min_minutes, penalty)}) WHERE {season_filter}")
    return f"""
SELECT p.league, p.season, p.list_pos, p.player_name, t.team_name, p.position, p.penalty_taker,
       p.minutes, p.games, p.xg AS xg_player, p.xa, p.shots, p.key_passes, p.npg, p.npxg,
       {", ".join(f"p.{c}" for c in ops.RATES)}, t.xg AS xg_team, t.xga, t.top_6_label,
       {", ".join(f"t.{c}" for c in ops.TEAM_EFFICIENCY)}
FROM ({rated}) p
JOIN ({TEAM_EFFICIENCY_FEATURES_SQL}) t ON p.league = t.league AND p.season = t.season AND p.team_title = t.team_name
"""


_CODES_SQL = f"""
SELECT position, (row_number() OVER (ORDER BY position) - 1)::INT AS code
FROM (SELECT DISTINCT position FROM ({PLAYER_TEAM_JOIN_SQL}) WHERE season < '{LIVE_SEASON}' AND position IS NOT NULL)
"""

POSITION_ENCODING_SQL = f"""
SELECT j.league, j.season, j.list_pos, j.position, coalesce(c.code, 0)::INT AS position_encoded
FROM ({PLAYER_TEAM_JOIN_SQL}) j LEFT JOIN ({_CODES_SQL}) c USING (position)
"""


def _matrix_sql(min_minutes: float, penalty: str, season_filter: str, keep: list[str], label: bool) -> str:
    rows = (f"SELECT j.*, coalesce(c.code, 0)::DOUBLE AS position_encoded FROM ({_joined_sql(min_minutes, penalty, season_filter)}) j "
            f"LEFT JOIN ({_CODES_SQL}) c USING (position)")
    feats = ", ".join(f"coalesce({c}::DOUBLE, m_{c}) AS {c}" for c in PLAYER_FEATURES)
    medians = ", ".join(f"median({c}::DOUBLE) AS m_{c}" for c in PLAYER_FEATURES)
    tail = ", top_6_label::INT AS label" if label else ""
    return f"WITH r AS ({rows}), m AS (SELECT {medians} FROM r) SELECT {', '.join(keep)}, {feats}{tail} FROM r, m"


PLAYER_FEATURE_MATRIX_SQL = _matrix_sql(TRAINING_MINUTES, "penalty_first", f"season < '{LIVE_SEASON}'",
                                        PLAYER_KEY, label=True)
LIVE_SCORING_MATRIX_SQL = _matrix_sql(SCORING_MINUTES, "penalty_any", f"season = '{LIVE_SEASON}'",
                                      PLAYER_KEY + ["team_name", "player_name"], label=False)
