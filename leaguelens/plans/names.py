"""Jobs that bring the names of all sources together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leaguelens.operators.team_names import team_spellings
from leaguelens.plans.players import page_season_table
from leaguelens.session import prepare
from leaguelens.sources import messages
from leaguelens.sources.tables import Tables


def team_name_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of each team in all eight sources, with the team's usual one."""
    prepare(spark)
    landed = Tables(spark, data_dir)
    named = {name: getattr(landed, name) for name in ("team_matches", "player_seasons", "standings_rows", "match_events", "team_forecasts")}
    return team_spellings(named | {
        "season_pages": page_season_table(spark, data_dir),
        "stat_updates": messages.decode_stat_updates(landed.stat_updates),
        "prediction_requests": messages.validate_requests(landed.prediction_requests),  # only valid ones have a name
    })
