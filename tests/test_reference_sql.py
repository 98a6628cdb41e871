"""Each job with a reference SQL statement returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from conftest import assert_rows_match, duck_for, rows_of, sf_dir, sql_rows
from spreadline.plans import jobs
from spreadline.plans import reference_sql as ref

CASES = [
    ("build_team_game_features", jobs.features, ref.TEAM_GAME_FEATURES_SQL),
    ("training_frame", jobs.training_frame, ref.TRAINING_FRAME_SQL),
    ("validate_plays", jobs.validate_plays, ref.PLAY_RULE_VIOLATIONS_SQL),
    ("validate_features", jobs.validate_features, ref.FEATURE_NULL_COUNTS_SQL),
    ("duplicate_plays", jobs.duplicate_plays, ref.EXACT_DUPLICATE_PLAYS_SQL),
    ("run_metrics", jobs.run_metrics, ref.LATEST_RUN_METRICS_SQL),
    ("run_params", jobs.run_params, ref.RUN_PARAMETERS_SQL),
    ("study_winners", jobs.study_winners, ref.STUDY_WINNERS_SQL),
    ("best_run", jobs.best_run, ref.BEST_TEST_MAE_RUN_SQL),
    ("time_split_summary", jobs.time_split_summary, ref.SPLIT_SUMMARY_SQL),
    ("team_vocabulary", jobs.team_vocabulary, ref.TEAM_IDS_SQL),
    ("roof_vocabulary", jobs.roof_vocabulary, ref.ROOF_CATEGORIES_SQL),
    ("unseen_categories", jobs.unseen_categories, ref.UNSEEN_TEST_CATEGORIES_SQL),
    ("winsor_bounds", jobs.winsor_bounds, ref.WINSOR_BOUNDS_SQL),
    ("winsorize_splits", jobs.winsorize_splits, ref.WINSORIZED_SPLITS_SQL),
    ("encode_categoricals", jobs.encode_categoricals, ref.ENCODED_CATEGORIES_SQL),
    ("design_matrix", jobs.design_matrix, ref.DESIGN_MATRIX_SQL),
    ("tuning_holdout", jobs.tuning_holdout, ref.TUNING_HOLDOUT_SQL),
    ("align_features", jobs.align_features, ref.ALIGNED_2025_FEATURES_SQL),
    ("regression_metrics", jobs.regression_metrics, ref.STAND_IN_ROW_METRICS_SQL),
    ("pair_sides", jobs.pair_sides, ref.STAND_IN_PAIRS_SQL),
    ("spread_total_metrics", jobs.spread_total_metrics, ref.STAND_IN_GAME_METRICS_SQL),
    ("evaluate_splits", jobs.evaluate_splits, ref.STAND_IN_SPLIT_METRICS_SQL),
    ("mean_baseline_metrics", jobs.mean_baseline_metrics, ref.MEAN_BASELINE_SQL),
    ("game_spreads", jobs.game_spreads, ref.STAND_IN_GAME_SPREADS_SQL),
    ("inference_metrics", jobs.inference_metrics, ref.STAND_IN_INFERENCE_METRICS_SQL),
    ("inference_metrics_reference_total", jobs.inference_metrics_reference_total,
     ref.STAND_IN_REFERENCE_TOTAL_METRICS_SQL),
    ("ingest_seasons", jobs.ingest_seasons, ref.PBP_MANIFEST_CHECK_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, scale, name, job, sql):
    folder = sf_dir(scale)
    expected = sql_rows(duck_for(folder), sql)
    got = rows_of(job(spark, folder))
    assert_rows_match(got, expected)
