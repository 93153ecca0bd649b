"""Player-season features for the player model, from stored pages and rosters.

Page players get a roster position and penalty flags by full-name match, pass
the eligibility cut, gain per-game rates and are joined to their team's season
standings with its efficiency features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.functions.columns import nz
from leaguelens.operators import standings
from leaguelens.sources.roster import DEFAULT_POSITION

PLAYER_KEY = ["league", "season", "list_pos"]
NUMBERS = ["minutes", "games", "goals", "assists", "xg", "xa", "shots", "key_passes", "npg", "npxg"]
# Per-game rates: column -> numerator, each over nz(games).
PER_GAME = [
    ("goals_per_game", "goals"), ("assists_per_game", "assists"), ("xg_per_game", "xg"),
    ("xa_per_game", "xa"), ("npxg_per_game", "npxg"), ("shots_per_game", "shots"),
    ("key_passes_per_game", "key_passes"),
]
RATES = [name for name, _ in PER_GAME] + ["shot_conversion", "xg_overperformance"]
TRAINING_POSITIONS = ["Forward", "Midfielder"]
TEAM_EFFICIENCY = [
    "goal_difference", "xg_balance", "win_ratio", "goal_efficiency", "defensive_leakiness",
    "attack_overperformance", "defense_overperformance",
]


def roster_name_flags(roster: DataFrame) -> DataFrame:
    """Per (league, name_key): the last entry's position and the two penalty-taker flags.

    penalty_first looks at the first entry with the name, penalty_any at all of
    them; a NULL penalty order is not a penalty taker.
    """
    taker = F.coalesce(F.col("penalties_order") > 0, F.lit(False)).cast("int")
    return (
        roster.where(F.col("name_key").isNotNull())
        .groupBy("league", "name_key")
        .agg(
            F.max_by("position", "ordinal").alias("roster_position"),
            F.min_by(taker, "ordinal").alias("penalty_first"),
            F.max(taker).alias("penalty_any"),
        )
    )


def enrich_positions(players: DataFrame, roster: DataFrame) -> DataFrame:
    """Attach roster position (default 'Midfielder') and penalty flags (default 0) to page players.

    The player's key is the lower-cased page name, untrimmed and not
    normalized, matched to roster entries of the same league.
    """
    flags = roster_name_flags(roster)
    keyed = players.withColumn("name_key", F.lower("player_name"))
    joined = keyed.join(flags, ["league", "name_key"], "left")
    return joined.withColumns({
        "position": F.coalesce("roster_position", F.lit(DEFAULT_POSITION)),
        "penalty_first": F.coalesce("penalty_first", F.lit(0)).cast("int"),
        "penalty_any": F.coalesce("penalty_any", F.lit(0)).cast("int"),
    }).drop("roster_position", "name_key")


def eligible(enriched: DataFrame, min_minutes: float = 1000.0,
             positions: list[str] | None = None) -> DataFrame:
    """Forwards and midfielders with more than ``min_minutes`` minutes and a full identity."""
    positions = positions or TRAINING_POSITIONS
    return enriched.where(
        F.col("position").isin(*positions)
        & (F.col("minutes") > min_minutes)
        & F.col("player_name").isNotNull()
        & F.col("team_title").isNotNull()
        & F.col("position").isNotNull()
    )


def with_rate_features(players: DataFrame) -> DataFrame:
    """Nine per-game and efficiency rates; a zero divisor returns the numerator."""
    cols = {name: F.col(num) / nz("games") for name, num in PER_GAME}
    cols["shot_conversion"] = F.col("goals") / nz("shots")
    cols["xg_overperformance"] = F.col("goals") - F.col("xg")
    return players.withColumns(cols)


def page_season_table(page_matches: DataFrame, n: int = 6) -> DataFrame:
    """League tables from page match histories, ranked by points with top-n labels."""
    totals = page_matches.groupBy("league", "season", "team_id").agg(
        F.any_value("team_name").alias("team_name"),
        F.count(F.lit(1)).alias("games_played"),
        F.count_if(F.col("result") == "W").alias("wins"),
        F.count_if(F.col("result") == "D").alias("draws"),
        F.count_if(F.col("result") == "L").alias("losses"),
        F.sum("scored").cast("bigint").alias("goals_for"),
        F.sum("missed").cast("bigint").alias("goals_against"),
        F.sum("pts").cast("bigint").alias("points"),
        F.bround(F.sum("xg"), 1).alias("xg"),
        F.bround(F.sum("xga"), 1).alias("xga"),
    )
    return standings.with_top_n_label(standings.with_points_rank(totals), n)


def with_team_efficiency(table: DataFrame) -> DataFrame:
    """The seven team efficiency features; a zero divisor returns the numerator."""
    return table.withColumns({
        "goal_difference": F.col("goals_for") - F.col("goals_against"),
        "xg_balance": F.col("xg") - F.col("xga"),
        "win_ratio": F.col("wins") / nz("games_played"),
        "goal_efficiency": F.col("goals_for") / nz("xg"),
        "defensive_leakiness": F.col("goals_against") / nz("xga"),
        "attack_overperformance": F.col("goals_for") - F.col("xg"),
        "defense_overperformance": F.col("xga") - F.col("goals_against"),
    })


def join_player_team(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Inner join of players to their team-season by exact title; xG becomes xg_player / xg_team.

    A title naming two teams or an unknown team drops the player.
    """
    p = players.withColumnRenamed("xg", "xg_player")
    t = teams.select(
        "league", "season", F.col("team_name"), "games_played", "wins", "draws", "losses",
        "goals_for", "goals_against", "points", F.col("xg").alias("xg_team"), "xga", "ranking",
        "top_6_label", *TEAM_EFFICIENCY,
    )
    joined = p.join(t, (p.league == t.league) & (p.season == t.season) & (p.team_title == t.team_name), "inner")
    return joined.select(
        p.league, p.season, p.list_pos, p.player_name, t.team_name, p.position, p.penalty_first,
        *[p[c] for c in ["penalty_any"] if "penalty_any" in players.columns],
        p.minutes, p.games, p.goals, p.assists, p.xg_player, p.xa, p.shots, p.key_passes, p.npg, p.npxg,
        *[p[c] for c in RATES],
        t.games_played, t.wins, t.draws, t.losses, t.goals_for, t.goals_against, t.points, t.xg_team,
        t.xga, t.ranking, t.top_6_label, *[t[c] for c in TEAM_EFFICIENCY],
    )
