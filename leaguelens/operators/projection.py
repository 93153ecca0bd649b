"""The rest of a season, played out many times."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Seasons played out: BLOCKS tasks for each league, each with SEASONS of them. Chances are then off by
#: less than 0.015 and points by less than 0.25, at four standard errors.
BLOCKS, SEASONS = 20, 1000
#: Matches between any two teams of a league in a season.
MEETINGS = 2


def remaining_games(teams: DataFrame, results: DataFrame) -> DataFrame:
    """Pairs of teams of a league that still have to meet: team_id, other_id, how often (``left``), and the
    goals that both can expect (``goals``, ``other_goals``). Names are compared in lower case."""
    rated = teams.select(
        "league", "team_id", F.lower("team_name").alias("name"),
        *(F.try_divide(c, "games_played").alias(c) for c in ("xg", "xga")))
    other = rated.select("league", *(F.col(c).alias(f"other_{c}") for c in ("team_id", "name", "xg", "xga")))

    def pair(a: Column | str, b: Column | str) -> list[Column]:
        return [F.least(a, b).alias("one"), F.greatest(a, b).alias("two")]

    played = results.select("match_id", *pair(F.lower("team_name"), F.lower("opponent"))).distinct().groupBy("one", "two").agg(F.count("*").alias("played"))
    pairs = rated.join(other, "league").where("team_id < other_team_id").select("*", *pair("name", "other_name"))
    left = F.lit(MEETINGS) - F.coalesce("played", F.lit(0))

    def goals(own: str, against: str) -> Column:
        mean = (F.col(own) + F.col(against)) / 2
        return F.when((mean > 0) & ~F.isnan(mean), mean).otherwise(0.0)

    games = pairs.join(played, ["one", "two"], "left").withColumn("left", left.cast("int")).where("left > 0")
    return games.select("league", "team_id", F.col("other_team_id").alias("other_id"), "left",
                        goals("xg", "other_xga").alias("goals"), goals("other_xg", "xga").alias("other_goals"))


def _play(key: tuple, teams: pd.DataFrame) -> pd.DataFrame:
    """Points and places at the top of one league's teams, summed over SEASONS seasons."""
    league, block, top = key
    teams = teams.sort_values("team_id", ignore_index=True)
    place = {team: i for i, team in enumerate(teams["team_id"])}
    random = np.random.default_rng([zlib.crc32(str(league).encode()), block])
    points = np.repeat(teams["points"].to_numpy(np.int64)[:, None], SEASONS, 1)
    for home, games in zip(range(len(teams)), teams["games"], strict=True):
        for game in sorted(games, key=lambda g: g["other_id"]):
            away = place[game["other_id"]]
            for _ in range(game["left"]):
                ahead = np.sign(random.poisson(game["goals"], SEASONS) - random.poisson(game["other_goals"], SEASONS))
                points[home] += np.array([0, 1, 3])[ahead + 1]
                points[away] += np.array([3, 1, 0])[ahead + 1]
    # a team is at the top if fewer than ``top`` others have more points
    limit = np.sort(points, 0)[-min(top, len(teams))]
    return pd.DataFrame({"league": league, "team_id": teams["team_id"], "total": points.sum(1), "at_top": (points >= limit).sum(1)})


def project_season(teams: DataFrame, results: DataFrame, top: int = 6) -> DataFrame:
    """Expected final points and the chance of a place among the first ``top`` for each team.

    ``teams`` has a season's table so far, ``results`` the matches played. Goals are independent Poisson
    numbers. Random numbers depend on league and block alone, so repeated runs give the same rows.
    A task holds the teams of one league.
    """
    game = F.struct("other_id", "left", "goals", "other_goals")
    games = remaining_games(teams, results)
    own = games.groupBy("league", "team_id").agg(F.collect_list(game).alias("games"))
    entries = teams.select("league", "team_id", F.coalesce("points", F.lit(0)).alias("points")).join(own, ["league", "team_id"], "left")
    entries = entries.withColumn("games", F.coalesce("games", F.array().cast(own.schema["games"].dataType)))
    blocks = entries.select("*", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block"), F.lit(top).alias("top"))
    played = blocks.groupBy("league", "block", "top").applyInPandas(_play, "league string, team_id string, total long, at_top long")
    sums = played.groupBy("league", "team_id").agg(F.sum("total").alias("total"), F.sum("at_top").alias("at_top"))
    sides = F.explode(F.array("team_id", "other_id")).alias("team_id")
    left = games.select("league", sides, "left").groupBy("league", "team_id").agg(F.sum("left").alias("games_left"))
    rows = teams.select("league", "team_id", "team_name", "points").join(left, ["league", "team_id"], "left").join(sums, ["league", "team_id"])
    return rows.select(
        "league", "team_id", "team_name", "points", F.coalesce("games_left", F.lit(0)).cast("long").alias("games_left"),
        (F.col("total") / (BLOCKS * SEASONS)).alias("expected_points"), (F.col("at_top") / (BLOCKS * SEASONS)).alias("top6_probability"))
