"""Physical-plan properties that matter at scale: pruning, pushdown, exchanges, no Python in scoring."""

from __future__ import annotations

from conftest import sf_dir
from spreadline.operators.aggregate import team_game_features
from spreadline.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_rollup_has_one_exchange_and_prunes_columns(spark):
    # Other tests cache the same roll-up; the plan under test is the uncached one.
    spark.catalog.clearCache()
    plays = jobs.plays(spark, sf_dir("sf0.01"))
    df = team_game_features(plays)
    assert _plan(df).count("Exchange hashpartitioning") == 1
    read = [line for line in _formatted(df).split("\n") if line.startswith("ReadSchema")]
    assert read and "desc:" not in read[0] and "passer_player_name" not in read[0]


def test_season_filter_reaches_the_scan(spark):
    plays = jobs.plays(spark, sf_dir("sf0.01"))
    plan = _formatted(team_game_features(plays, seasons=[2024]))
    assert "StringStartsWith(game_id,2024_)" in plan


def test_value_frequencies_cut_before_shuffle(spark):
    plan = _plan(jobs.value_frequencies(spark, sf_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
