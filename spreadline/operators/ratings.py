"""Team ratings in points, adjusted for the strength of opponents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadline.operators.aggregate import derive_season

#: Directions of a season's equations that are this weak beside the strongest one are the free constants.
FREE_DIRECTION = 1e-12


def team_ratings(plays: DataFrame) -> DataFrame:
    """Each team's rating per season: differences of ratings fit the margins of its games best.

    Ratings have mean 0 within each group of teams linked by games. A game counts
    once, with its final margin; games without a score or with one team on both
    sides don't count. Spark reduces plays to games and games to pairings; a
    task then holds one season's pairings, at most the square of its teams.
    """
    def rate_season(pairs: pd.DataFrame) -> pd.DataFrame:
        """Least-squares ratings from the number of games and summed margin of each (home, away) pair."""
        teams, ends = np.unique(np.concatenate([pairs["home"], pairs["away"]]), return_inverse=True)
        home, away = ends[:len(pairs)], ends[len(pairs):]
        games, margin = pairs["games"].to_numpy(float), pairs["margin"].to_numpy(float)
        normal, points = np.zeros((len(teams), len(teams))), np.zeros(len(teams))
        for team, other, sign in ((home, away, 1), (away, home, -1)):
            np.add.at(normal, (team, team), games)
            np.add.at(normal, (team, other), -games)
            np.add.at(points, team, sign * margin)
        # Of all solutions, the shortest has mean 0 in each group of linked teams.
        rating = np.linalg.lstsq(normal, points, rcond=FREE_DIRECTION)[0]
        played = normal.diagonal()
        return pd.DataFrame({"season_year": pairs["season_year"].iloc[0], "team": teams, "games": played.astype("int64"),
                             "avg_margin": points / played, "rating": rating})

    games = derive_season(plays).groupBy("season_year", "game_id").agg(
        F.min("home_team").alias("home"), F.min("away_team").alias("away"),
        (F.max("home_score") - F.max("away_score")).alias("margin")).where("home != away and margin is not null")
    pairs = games.groupBy("season_year", "home", "away").agg(F.count("*").alias("games"), F.sum("margin").alias("margin"))
    return pairs.groupBy("season_year").applyInPandas(
        rate_season, "season_year int, team string, games bigint, avg_margin double, rating double")
