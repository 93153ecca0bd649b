"""Team-season features for the team model: squad and match aggregates, trends and the label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.operators.sequences import with_previous_value

TEAM_SEASON = ["league", "season", "team_name"]

# The team model's 15 features, in model order.
TEAM_FEATURES = [
    "avg_xg", "avg_goals", "total_assists", "squad_depth", "avg_pass_accuracy", "avg_tackles",
    "avg_interceptions", "xg_per_match", "goals_per_match", "avg_possession", "win_ratio",
    "points_per_match", "xg_momentum", "xg_difference", "defensive_rating",
]
# The seven features the serving model scores requests and stat updates with.
SERVING_FEATURES = [
    "avg_xg", "avg_goals", "total_assists", "squad_depth", "win_ratio", "xg_difference",
    "defensive_rating",
]
# Defaults filled in before training: an eleven-player squad, zero elsewhere.
FILL_DEFAULTS = {
    "squad_depth": 11, "avg_xg": 0.0, "avg_goals": 0.0, "total_assists": 0, "win_ratio": 0.0,
    "xg_difference": 0.0, "defensive_rating": 0.0,
}


def squad_stats(players: DataFrame) -> DataFrame:
    """Per team-season: mean player rates, total assists and squad depth.

    Identical repeated rows count once; squad_depth counts rows with a player
    id (not distinct ids).
    """
    return (
        players.dropDuplicates()
        .groupBy(*TEAM_SEASON)
        .agg(
            F.avg("xg_per_game").alias("avg_xg"),
            F.avg("goals_per_game").alias("avg_goals"),
            F.sum("assists").cast("bigint").alias("total_assists"),
            F.count("player_id").alias("squad_depth"),
            F.avg("pass_accuracy").alias("avg_pass_accuracy"),
            F.avg("tackles_per_game").alias("avg_tackles"),
            F.avg("interceptions_per_game").alias("avg_interceptions"),
        )
    )


def match_stats(matches: DataFrame) -> DataFrame:
    """Per team-season: mean xG, goals and possession, results, win ratio and points per match."""
    result = F.upper("result")
    agg = (
        matches.dropDuplicates()
        .groupBy(*TEAM_SEASON)
        .agg(
            F.avg("xg").alias("xg_per_match"),
            F.avg("goals").alias("goals_per_match"),
            F.avg("possession").alias("avg_possession"),
            F.count("match_id").alias("matches_played"),
            F.count_if(result == "W").alias("wins"),
            F.count_if(result == "D").alias("draws"),
            F.count_if(result == "L").alias("losses"),
        )
    )
    played = F.col("matches_played")
    return agg.withColumns({
        "win_ratio": F.try_divide(F.col("wins").cast("double"), played),
        "points_per_match": F.try_divide((F.col("wins") * 3 + F.col("draws")).cast("double"), played),
    })


def with_trend_features(df: DataFrame, baseline: str = "points_per_match") -> DataFrame:
    """Momentum, xG difference and defensive rating.

    xg_momentum subtracts ``baseline`` of the team's latest earlier season
    present from this season's xG per match (0 on the first season);
    xg_difference is xG per match minus goals per match; defensive_rating adds
    tackles and interceptions.
    """
    with_prev = with_previous_value(df, ["league", "team_name"], ["season"], baseline, "_baseline")
    return with_prev.withColumns({
        "xg_momentum": F.col("xg_per_match") - F.coalesce(F.col("_baseline"), F.col("xg_per_match")),
        "xg_difference": F.col("xg_per_match") - F.col("goals_per_match"),
        "defensive_rating": F.col("avg_tackles") + F.col("avg_interceptions"),
    }).drop("_baseline", "_has_previous")


def final_position_labels(accepted_standings: DataFrame, n: int = 6) -> DataFrame:
    """Top-n label per team-season from accepted standings lines (lowest ranking when repeated)."""
    best = accepted_standings.groupBy(*TEAM_SEASON).agg(F.min("ranking").alias("ranking"))
    return best.select(*TEAM_SEASON, F.when(F.col("ranking") <= n, 1).otherwise(0).cast("int").alias("label"))


def team_training_table(players: DataFrame, matches: DataFrame, accepted_standings: DataFrame) -> DataFrame:
    """One row per squad team-season with match stats, trend features, filled defaults and label."""
    squads = squad_stats(players)
    games = match_stats(matches).select(
        *TEAM_SEASON, "xg_per_match", "goals_per_match", "avg_possession", "win_ratio", "points_per_match")
    joined = squads.join(games, TEAM_SEASON, "left")
    featured = with_trend_features(joined).fillna(FILL_DEFAULTS)
    labelled = featured.join(final_position_labels(accepted_standings), TEAM_SEASON, "left")
    return labelled.select(*TEAM_SEASON, *TEAM_FEATURES, "label")
