"""The jobs around the points model, with a model of few trees."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from spreadline.operators.evaluate import inference_metrics
from spreadline.plans import jobs
from spreadline.presets import football as fb


@pytest.fixture(autouse=True)
def few_trees(monkeypatch):
    monkeypatch.setitem(fb.MODEL_DEFAULTS, "n_estimators", 8)
    monkeypatch.setitem(fb.MODEL_DEFAULTS, "learning_rate", 0.2)


@pytest.fixture(scope="module")
def folder() -> str:
    return sf_dir("sf0.01")


def test_training_reports_saves_and_records(spark, folder):
    metrics = {(r["split"], r["metric"]): r["value"] for r in jobs.train_points_model(spark, folder).collect()}
    assert len(metrics) == 16 and metrics["train", "spread_abs_mae"] == metrics["train", "spread_mae"]
    labels = jobs.design_matrix(spark, folder).where("split = 'train'")
    assert metrics["train", "rmse"] < labels.agg(F.stddev_pop(fb.LABEL)).first()[0]
    assert metrics == {(r["split"], r["metric"]): r["value"] for r in jobs.train_points_model(spark, folder).collect()}
    records = jobs.run_records(spark, folder).collect()
    assert {r["kind"] for r in records} >= {"param", "metric"} and len({r["run_id"] for r in records}) == 1
    assert next(r["value_num"] for r in records if r["key"] == "test_mae") == metrics["test", "mae"]


def test_predictions_and_importances(spark, folder):
    assert jobs.predict_team_points(spark, folder).where("predicted_points is null").count() == 0
    ranked = jobs.feature_importance(spark, folder).orderBy("rank").collect()
    assert sum(r["importance"] for r in ranked) == pytest.approx(1) and [r["rank"] for r in ranked] == [*range(1, len(ranked) + 1)]
    assert jobs.feature_importance(spark, folder, top_n=3).orderBy("rank").collect() == ranked[:3]


def test_a_loaded_model_scores_the_same(spark, folder):
    rows = jobs.model_roundtrip(spark, folder).collect()
    assert rows and all(r["score_before"] == r["score_after"] for r in rows) and len({r["model_version"] for r in rows}) == 1


def test_requests_are_answered_alike_in_batch_and_stream(spark, folder):
    batch = {(r["request_id"], r["received_at"], r["predicted_spread"]) for r in jobs.score_requests(spark, folder).collect()}
    stream = {(r["request_id"], r["received_at"], r["predicted_spread"]) for r in jobs.score_request_stream(spark, folder).collect()}
    assert batch and batch == stream


def test_forecasts_name_season_and_game(spark, folder):
    got = jobs.forecast_game_spreads(spark, folder)
    assert got.columns[:2] == ["season_year", "game_id"]
    assert got.where("season_year < 2024 or game_id not like season_year || '%'").count() == 0 < got.count()
