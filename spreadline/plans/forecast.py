"""Forecast a game's points before kickoff, from both teams' earlier games of the season."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadline.operators.evaluate import game_spreads
from spreadline.operators.frames import numeric_feature_columns, season_form, training_frame
from spreadline.operators.model import PREDICTION, fit_predictor, score
from spreadline.operators.preprocess import RoofEncoder, TeamIndexer
from spreadline.presets import football as fb

KEYS = ("season_year", "game_id", "posteam")


def pregame_frame(features: DataFrame, kickoffs: DataFrame) -> DataFrame:
    """What is known of each team-game before kickoff, with the label and final scores for later use.

    The form of the team and its opponent come from earlier games. Sides without
    a form or an opponent stay, with NULLs.
    """
    frame = training_frame(features)
    form = season_form(frame, kickoffs).drop("kickoff")
    known = [c for c in form.columns if c not in KEYS]
    side = F.struct("posteam", *known)
    ends = form.groupBy("season_year", "game_id").agg(F.min(side).alias("first"), F.max(side).alias("last"))
    other = F.when(F.col("posteam") != F.col("first.posteam"), F.col("first")).when(
        F.col("posteam") != F.col("last.posteam"), F.col("last"))
    scores = features.select(*KEYS, "final_home_score", "final_away_score")
    return (frame.select(*KEYS, "is_home", "is_turf", "roof_type", fb.LABEL)
            .join(form, list(KEYS), "left").join(ends, ["season_year", "game_id"], "left")
            .withColumn("other", other).withColumns({f"opponent_{c}": F.col(f"other.{c}") for c in known})
            .drop("first", "last", "other").join(scores, list(KEYS)))


def fit_forecaster(frame: DataFrame, params: Mapping[str, object] | None = None,
                   cutoff: int = fb.CUTOFF_SEASON) -> tuple[PipelineModel, PipelineModel, list[str]]:
    """Encodings, boosted trees and their input columns, all from seasons before ``cutoff``."""
    train = frame.where(F.col(fb.SEASON_COL) < cutoff)
    encode = Pipeline(stages=[TeamIndexer(), RoofEncoder()]).fit(train)
    encoded = encode.transform(train)
    inputs = numeric_feature_columns(encoded, fb.LABEL)
    return encode, fit_predictor(encoded, params or {}, features=inputs), inputs


def forecast_games(frame: DataFrame, encode: PipelineModel, predictor: PipelineModel,
                   cutoff: int = fb.CUTOFF_SEASON) -> DataFrame:
    """One row per game of the ``cutoff`` season and later: forecast and actual spread and total."""
    rows = score(predictor, encode.transform(frame.where(F.col(fb.SEASON_COL) >= cutoff)))
    games = game_spreads(rows, PREDICTION).groupBy("season_year", "game_id").agg(
        F.min(F.when(F.col("is_home") == 1, F.col("posteam"))).alias("home_team"),
        F.min(F.when(F.col("is_home") == 0, F.col("posteam"))).alias("away_team"),
        *[F.first(c).alias(c) for c in ("pred_home", "pred_away", "predicted_spread", "actual_spread", "actual_total")])
    return games.select(F.col("season_year").cast("int"), "game_id", "home_team", "away_team", "pred_home", "pred_away", "predicted_spread",
                        (F.col("pred_home") + F.col("pred_away")).alias("predicted_total"), "actual_spread", "actual_total")
