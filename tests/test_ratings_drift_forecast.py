"""Ratings, drift and forecasts against plain computations over all games and values."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from conftest import sf_dir
from spreadline.operators.drift import feature_drift
from spreadline.operators.preprocess import TeamIndexer, sorted_vocabulary
from spreadline.operators.ratings import team_ratings
from spreadline.plans import forecast as fc
from spreadline.plans import jobs


def test_ratings_solve_all_games_at_once(spark):
    # Made-up results: two groups of teams that never meet, a pair that meets twice, and games that don't count.
    games = [("2020_1", "A", "B", 21, 14), ("2020_2", "B", "A", 10, 3), ("2020_3", "B", "C", 0, 9), ("2020_4", "X", "Y", 7, 7),
             ("2020_5", "Y", "Y", 3, 0), ("2020_6", "A", "Z", None, 4)]
    plays = spark.createDataFrame(games * 2, "game_id string, home_team string, away_team string, home_score int, away_score int")
    got = {r["team"]: r for r in team_ratings(plays).collect()}
    teams = ["A", "B", "C", "X", "Y"]
    design = np.array([[(t == h) - (t == a) for t in teams] for _, h, a, *_ in games[:4]], float)
    expected = np.linalg.pinv(design) @ np.array([h - a for *_, h, a in games[:4]], float)
    assert sorted(got) == teams and [got[t]["games"] for t in teams] == [2, 3, 1, 1, 1]
    assert np.allclose([got[t]["rating"] for t in teams], expected, atol=1e-9)
    assert got["A"]["avg_margin"] == 0.0 and got["C"]["avg_margin"] == 9.0


def test_drift_equals_the_distance_over_all_values(spark):
    nan = float("nan")
    old, new = [1.0, 1.0, 2.0, 5.0, nan, None, -0.0], [0.0, 2.0, 2.0, math.inf]
    rows = spark.createDataFrame([(True, v, None) for v in old] + [(False, v, 1.0) for v in new], "old boolean, x double, y double")
    x, y = feature_drift(rows, F.col("old"), ["x", "y"]).orderBy("feature").collect()
    a, b = [v for v in old if v is not None and v == v], new
    distance = max(abs(sum(v <= t for v in a) / len(a) - sum(v <= t for v in b) / len(b)) for t in a + b)
    assert math.isclose(x["distance"], distance) and x["train_mean"] == 9 / 5 and x["train_missing"] == 2 / 7
    assert (x["train_rows"], x["scored_rows"], x["scored_missing"]) == (7, 4, 0.0)
    assert y["distance"] is None and y["train_mean"] is None and y["train_missing"] == 1.0 and y["scored_mean"] == 1.0
    empty = feature_drift(rows.limit(0), F.col("old"), ["x"]).collect()
    assert [tuple(r) for r in empty] == [("x", 0, 0, None, None, None, None, None)]


def test_large_vocabularies_are_numbered_in_order_and_joined(spark):
    rows = spark.range(120_000).select(F.format_string("t%06d", F.col("id")).alias("posteam"))
    vocabulary = sorted_vocabulary(rows.unionByName(rows).union(spark.createDataFrame([(None,)], "posteam string")), "posteam")
    assert vocabulary.count() == 120_000 and vocabulary.where("cast(substr(value, 2) as int) != id").isEmpty()
    seen = TeamIndexer().fit(rows.where("posteam > 't000009'"))
    ids = seen.transform(spark.createDataFrame([("t000010",), ("t000001",), (None,)], "posteam string")).collect()
    assert {(r["posteam"], r["posteam_id"]) for r in ids} == {("t000010", 0), ("t000001", -1), (None, -1)}


def test_forecasts_ignore_the_games_own_plays(spark):
    folder = sf_dir("sf0.001")
    plays, small = jobs.plays(spark, folder), {"n_estimators": 3, "max_depth": 2}
    kickoffs = plays.groupBy("game_id").agg(F.min("game_start").alias("kickoff"))
    features = jobs.features(spark, folder)
    frame = fc.pregame_frame(features, kickoffs)
    assert frame.count() == features.count()
    encode, predictor, inputs = fc.fit_forecaster(frame, small)
    assert "form_avg_epa" in inputs and "opponent_form_points_scored" in inputs
    assert not {"avg_epa", "points_scored", "final_home_score"} & set(inputs)
    before = {r["game_id"]: r for r in fc.forecast_games(frame, encode, predictor).collect()}
    assert set(before) == {r[0] for r in features.where("season_year >= 2024").select("game_id").distinct().collect()}
    last = kickoffs.where(F.col("game_id").isin(list(before))).orderBy(F.desc("kickoff")).first()["game_id"]
    changed = features.withColumns({c: F.when(F.col("game_id") == last, F.col(c) + 30).otherwise(F.col(c))
                                    for c in ("avg_epa", "total_epa", "final_home_score")})
    after = fc.forecast_games(fc.pregame_frame(changed, kickoffs), encode, predictor).collect()
    assert {r["game_id"]: (r["pred_home"], r["pred_away"]) for r in after} == {g: (r["pred_home"], r["pred_away"]) for g, r in before.items()}
