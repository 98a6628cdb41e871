"""Scoring with a saved model: team-game rows of a season, and prediction requests.

The saved preprocessing is applied, never refitted. Request scoring builds a
home row and an away row inside the same DataFrame row and runs the predictor
twice, so home and away answers stay aligned without a join, and a request
table or stream is one narrow map.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadline.operators.evaluate import game_spreads
from spreadline.operators.model import PREDICTION
from spreadline.operators.preprocess import FeatureSelector, vocabulary_lookup
from spreadline.operators.requests import parse_requests, request_feature_columns
from spreadline.presets import football as fb


def design_with(preprocess: PipelineModel, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Apply the fitted preprocessing, keeping copies of ``keep`` columns as ``_key_<name>``."""
    df = rows
    for stage in preprocess.stages[:-1]:
        df = stage.transform(df)
    selector = preprocess.stages[-1]
    feats = selector.getOrDefault(selector.features)
    present = [c for c in keep if c in df.columns]
    df = df.withColumns({f"_key_{c}": F.col(c) for c in present})
    passthrough = [f"_key_{c}" for c in present] + ([fb.LABEL] if fb.LABEL in df.columns else [])
    return FeatureSelector(features=feats, passthrough=passthrough).transform(df)


def score_rows(preprocess: PipelineModel, predictor: PipelineModel, rows: DataFrame,
               keep: Sequence[str]) -> DataFrame:
    """Rows scored by the model, with ``keep`` columns restored under their own names."""
    design = design_with(preprocess, rows, keep)
    scored = predictor.transform(design).drop("features")
    return scored.select(*[F.col(f"_key_{c}").alias(c) for c in keep], F.col(PREDICTION))


def score_season(preprocess: PipelineModel, predictor: PipelineModel, features: DataFrame,
                 version: str) -> DataFrame:
    """Predicted points, game spreads and totals for every team-game row given."""
    keep = ["season_year", "game_id", "posteam", "is_home", "final_home_score", "final_away_score"]
    scored = score_rows(preprocess, predictor, features, keep)
    spreads = game_spreads(scored, PREDICTION)
    return spreads.select(
        F.col("season_year").cast("int"), "game_id", "posteam", F.col("is_home").cast("tinyint"),
        F.col(PREDICTION).cast("double").alias("predicted_points"), "pred_home", "pred_away",
        F.col("game_home_score").cast("int").alias("final_home_score"),
        F.col("game_away_score").cast("int").alias("final_away_score"),
        "predicted_spread", "actual_spread", "actual_total", "prediction_error",
        F.lit(version).alias("model_version"), F.col("final_home_score").cast("int").alias("_row_home_score"))


def answer_requests(requests: DataFrame, preprocess: PipelineModel, predictor: PipelineModel, version: str,
                    year: int) -> tuple[DataFrame, DataFrame]:
    """(answers, rejected) for a table or micro-batch of raw requests."""
    parsed = parse_requests(requests)
    rejected = parsed.filter(~F.col("valid")).select("request_id", "received_at", "body", "reasons")
    valid = parsed.filter(F.col("valid")).select("request_id", "received_at", "input")
    vocab = preprocess.stages[2].vocabulary()

    def side(df: DataFrame, team: str, is_home: float, out: str) -> DataFrame:
        looked = vocabulary_lookup(df, f"input.{team}", vocab, "_team_id", None)
        feats = request_feature_columns(F.col(f"input.{team}"), year, is_home, F.col("_team_id"))
        scored = predictor.transform(looked.withColumns(feats)).drop("features", "_team_id")
        return scored.withColumnRenamed(PREDICTION, out).drop(*fb.MODEL_FEATURES)

    both = side(side(valid, "home_team", 1.0, "_home"), "away_team", 0.0, "_away")
    answers = both.select("request_id", "received_at",
                          (F.col("_home") - F.col("_away")).cast("double").alias("predicted_spread"),
                          F.lit(version).alias("model_version"), "input")
    return answers, rejected
