"""Operator tests on small tables built here, including odd rows (NULL, NaN, ties, empty groups)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from spreadline.functions.exprs import md5_bucket
from spreadline.functions.selection import Target, nearest_rank, select_positions, with_global_position
from spreadline.operators import evaluate as ev
from spreadline.operators import frames as fr
from spreadline.operators import preprocess as pp
from spreadline.operators.aggregate import team_game_measures
from spreadline.operators.contracts import ContractError, check_columns, count_violations
from spreadline.presets import football as fb

#: What a play is unless a test says otherwise: a short completed pass.
PLAIN_PLAY = {
    "epa": 0.0, "success": 0.0, "drive_ended_with_score": 0.0, "yards_gained": 4.0, "drive_yards_penalized": None, "penalty_yards": None,
    "interception": 0.0, "fumble_lost": 0.0, "third_down_converted": 0.0, "third_down_failed": 0.0, "fourth_down_converted": 0.0,
    "fourth_down_failed": 0.0, "pass_attempt": 1.0, "rush_attempt": 0.0, "yardline_100": 60.0, "passing_yards": 4.0, "rushing_yards": None,
    "complete_pass": 1.0, "touchdown": 0.0}
PLAY_SCHEMA = ("game_id string, season_year int, play_id bigint, ingested_at timestamp, posteam string, posteam_type string, roof string, surface string, "
               "temp int, wind int, home_score int, away_score int, " + ", ".join(f"{c} double" for c in PLAIN_PLAY))
RUN = {"pass_attempt": 0.0, "rush_attempt": 1.0, "passing_yards": None, "complete_pass": None}


def game_plays(spark):
    """A made-up game: five plays of LAR, of which two in the red zone, and two of its guest OTT."""
    home = [
        {"epa": 1.5, "success": 1.0, "yards_gained": 22.0, "passing_yards": 22.0, "third_down_converted": 1.0},
        {"epa": -2.5, "passing_yards": None, "complete_pass": 0.0, "yards_gained": 0.0, "interception": 1.0, "third_down_failed": 1.0},
        {**RUN, "epa": 0.5, "success": 1.0, "yards_gained": 16.0, "rushing_yards": 16.0, "yardline_100": 19.0, "penalty_yards": 5.0},
        {**RUN, "epa": 2.0, "success": 1.0, "yards_gained": 3.0, "rushing_yards": 3.0, "yardline_100": 3.0, "touchdown": 1.0, "drive_ended_with_score": 1.0},
        {**RUN, "epa": -1.0, "yards_gained": -1.0, "rushing_yards": -1.0, "fumble_lost": 1.0, "third_down_failed": 1.0, "penalty_yards": 10.0},
    ]
    away = [{"epa": 0.25, "drive_yards_penalized": 15.0}, {**RUN, "epa": 0.75, "rushing_yards": 4.0, "drive_yards_penalized": 5.0}]
    at, rows = dt.datetime(2022, 11, 5), []
    for play, (team, own) in enumerate([*(("LAR", p) for p in home), *(("OTT", p) for p in away)], 11):
        where = ("home", "dome", "turf", None, None) if team == "LAR" else ("away", "dome", "turf", 68, 0)
        rows.append(("2022_09_OTT_LAR_1", 2022, play, at, team, *where, 7 * (play > 13), 3, *{**PLAIN_PLAY, **own}.values()))
    return spark.createDataFrame(rows, PLAY_SCHEMA)


def test_measures_of_a_game(spark):
    rows = game_plays(spark).groupBy("season_year", "game_id", "posteam").agg(*team_game_measures()).collect()
    home, away = sorted(rows, key=lambda r: r["posteam"])
    expected = {
        "avg_epa": 0.1, "total_epa": 0.5, "success_rate": 0.6, "pct_drives_scored": 0.2, "penalty_yards_total": 15.0, "turnover_count": 2.0,
        "pass_epa_mean": -0.5, "pass_yards_avg": 22.0, "comp_pct": 0.5, "rush_epa_mean": 0.5, "rush_yards_avg": 6.0, "td_rate_in_redzone": 0.5,
        "pct_plays_over_15yds": 0.4, "third_down_success_rate": 1 / 3, "final_home_score": 7, "final_away_score": 3}
    assert {name: home[name] for name in expected} == pytest.approx(expected)
    assert home["avg_drive_yards_penalized"] is None and home["temp"] is None
    assert (home["home_away_flag"], home["roof_type"], home["surface"]) == ("home", "dome", "turf")
    assert (away["avg_epa"], away["avg_drive_yards_penalized"], away["temp"], away["wind"]) == (0.5, 10.0, 68, 0)
    assert away["third_down_success_rate"] == 0.0


def test_all_null_sum_is_zero_and_null_first_value_kept(spark):
    plays = game_plays(spark).withColumns({"penalty_yards": F.lit(None).cast("double"), "roof": F.when(F.col("play_id") != 11, F.col("roof"))})
    out = {r["posteam"]: r for r in plays.groupBy("season_year", "game_id", "posteam").agg(*team_game_measures()).collect()}
    assert out["LAR"]["penalty_yards_total"] == 0.0
    assert out["LAR"]["roof_type"] is None and out["OTT"]["roof_type"] == "dome"


def test_first_value_independent_of_partitioning(spark):
    df = game_plays(spark)
    one = df.coalesce(1).groupBy("posteam").agg(*team_game_measures()).orderBy("posteam").collect()
    many = df.repartition(4, "play_id").groupBy("posteam").agg(*team_game_measures()).orderBy("posteam").collect()
    assert one == many


def test_contract_schema_and_rules(spark):
    df = spark.createDataFrame([(1.5, "HOME"), (float("nan"), "away"), (None, None)], "epa double, side string")
    with pytest.raises(ContractError):
        check_columns(df, {"epa": "int"})
    with pytest.raises(ContractError):
        check_columns(df, {"missing": "double"})
    rules = [("epa", "not_null", None), ("epa", "range", (-1.0, 1.0)), ("side", "isin", ("home", "away"))]
    got = {(r["column"], r["rule"]): r["violations"] for r in count_violations(df, rules).collect()}
    assert got == {("epa", "not_null"): 1, ("epa", "range"): 2, ("side", "isin"): 1}


def test_indicators_label_and_leakage(spark):
    df = spark.createDataFrame([("home", "turf", 21, 10), ("away", "turf ", 17, 28), (None, None, 3, 4)],
                               "home_away_flag string, surface string, final_home_score int, final_away_score int")
    out = fr.points_target(fr.indicator_flags(df)).collect()
    assert [(r["is_home"], r["is_turf"], r["points_scored"]) for r in out] == [(1, 1, 21), (0, 0, 28), (None, None, 4)]
    assert fr.drop_leakage(df).columns == ["home_away_flag", "surface"]
    with pytest.raises(ValueError):
        fr.points_target(df)


def test_time_split_and_summary(spark):
    df = spark.createDataFrame([(2020,), (2021,), (2022,), (2023,), (None,)], "season_year int")
    train, test = fr.time_split(df, cutoff=2022)
    assert sorted(r[0] for r in train.collect()) == [2020, 2021]
    assert [r[0] for r in test.collect()] == [2022]
    with pytest.raises(ValueError):
        fr.split_summary(df, cutoff=2030)
    with pytest.raises(ValueError):
        fr.time_split(df.withColumnRenamed("season_year", "x"))


def test_nearest_rank_quantile_is_not_interpolated(spark):
    # 10, 20, ..., 100 at q = 0.3: nearest rank gives 40 (interpolation would give 37).
    df = spark.createDataFrame([(float(v),) for v in range(10, 101, 10)], "x double")
    bounds = pp.fit_winsor_bounds(df, ["x"], 0.3, 0.9)
    assert bounds["x"] == (40.0, 90.0)


def test_exact_selection_matches_sorting(spark):
    import random
    rnd = random.Random(7)
    values = [rnd.choice([rnd.gauss(0, 1), 0.5, -2.0, float(rnd.randint(0, 3))]) for _ in range(5000)]
    values += [float("nan")] * 5
    df = spark.createDataFrame([("a", v) for v in values], "key string, value double")
    finite = sorted(v for v in values if not math.isnan(v))
    positions = [0, 1, 17, 2500, len(finite) - 1, len(finite) + 2]
    targets = [Target(i, "a", p) for i, p in enumerate(positions)]
    got = select_positions(df, targets, final_rows=100, bins=8)
    for i, p in enumerate(positions):
        if p < len(finite):
            assert got[i] == finite[p]
        else:
            assert math.isnan(got[i])


def test_winsorizer_clips_to_train_bounds_only(spark):
    train = spark.createDataFrame([(1.0,), (2.0,), (100.0,)], "x double")
    test = spark.createDataFrame([(0.0,), (50.0,), (None,), (float("nan"),)], "x double")
    model = pp.Winsorizer(columns=["x"], lower=0.0, upper=0.5).fit(train)
    assert [r[0] for r in model.transform(train).collect()] == [1.0, 2.0, 2.0]
    out = [r[0] for r in model.transform(test).collect()]
    assert out[:3] == [1.0, 2.0, None] and math.isnan(out[3])
    with pytest.raises(ValueError):
        pp.Winsorizer(columns=["x"], lower=0.6, upper=0.5)


def test_encoders_unseen_values(spark):
    train = spark.createDataFrame([("BUF", "indoors"), ("KC", "indoors")], "posteam string, roof_type string")
    test = spark.createDataFrame([("NE", "domed"), ("KC", None)], "posteam string, roof_type string")
    teams = pp.TeamIndexer().fit(train)
    roofs = pp.RoofEncoder().fit(train)
    out = roofs.transform(teams.transform(test)).collect()
    assert [(r["posteam_id"], r["roof_type_indoors"]) for r in out] == [(-1, 0), (1, 0)]


def test_numeric_features_and_alignment(spark):
    df = spark.createDataFrame([(1, 2.0, "a", 5), (3, None, "b", 6)],
                               "num1 bigint, num2 double, team string, target bigint")
    assert fr.numeric_feature_columns(df, "target") == ["num1", "num2"]
    aligned = fr.align_features(df, ["num2", "absent", "num1"]).collect()
    assert [tuple(r) for r in aligned] == [(2.0, 0.0, 1.0), (0.0, 0.0, 3.0)]


def test_metrics_fixture_values(spark):
    rows = [("test", "1", 1, 24, 27.0), ("test", "1", 0, 17, 20.0), ("test", "2", 1, 30, 28.0),
            ("test", "2", 0, 20, 21.0)]
    df = spark.createDataFrame(rows, "split string, game_id string, is_home int, points int, pred double")
    df = df.withColumn("posteam", F.concat(F.col("game_id"), F.col("is_home").cast("string")))
    out = ev.evaluate_splits(df, "pred", "points", groups=["test"]).first()
    assert out["mae"] == pytest.approx(2.25) and out["spread_mae"] == pytest.approx(1.5)
    assert out["total_mae"] == pytest.approx(3.5) and out["rmse"] == pytest.approx(2.397916, rel=1e-6)
    assert out["r2"] == pytest.approx(0.757256, rel=1e-5) and out["spread_rmse"] == pytest.approx(2.121320, rel=1e-6)
    assert out["total_rmse"] == pytest.approx(4.301163, rel=1e-6)


def test_r2_edge_cases(spark):
    one = spark.createDataFrame([("a", 1.0, 2.0)], "split string, y double, p double")
    assert math.isnan(ev.regression_metrics(one, "y", "p", groups=["a"]).first()["r2"])
    const = spark.createDataFrame([("a", 3.0, 3.0), ("a", 3.0, 3.0)], "split string, y double, p double")
    assert ev.regression_metrics(const, "y", "p", groups=["a"]).first()["r2"] == 1.0
    off = spark.createDataFrame([("a", 3.0, 4.0), ("a", 3.0, 3.0)], "split string, y double, p double")
    assert ev.regression_metrics(off, "y", "p", groups=["a"]).first()["r2"] == 0.0
    empty = ev.regression_metrics(off, "y", "p", groups=["a", "b"]).filter("split = 'b'").first()
    assert empty["n"] == 0 and empty["mae"] is None


def test_one_sided_game_keeps_rows(spark):
    df = spark.createDataFrame([("g", "A", 1, 10.0, 21, 7)], "game_id string, posteam string, is_home int, "
                               "predicted_points double, final_home_score int, final_away_score int")
    row = ev.game_spreads(df).first()
    assert row["pred_home"] == 10.0 and row["pred_away"] is None and row["predicted_spread"] is None
    assert row["actual_spread"] == 14


def test_global_position_is_dense(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("v")).repartition(5)
    got = sorted((r["v"], r["position"]) for r in with_global_position(df, ["v"], "position").collect())
    assert [p for _, p in got] == list(range(1000))


def test_md5_bucket_is_stable(spark):
    import hashlib
    df = spark.createDataFrame([("KRK",), (" krk ",), (None,)], "t string")
    got = [r[0] for r in df.select(md5_bucket("t", 1000)).collect()]
    expect = [int(hashlib.md5(s.encode()).hexdigest()[:8], 16) % 1000 for s in ("KRK", " krk ")] + [0]
    assert got == expect


def test_nearest_rank_helper():
    assert nearest_rank(10, 0.3) == 3 and nearest_rank(1, 0.99) == 0 and nearest_rank(100, 0.01) == 1


def test_model_features_are_25():
    assert len(fb.MODEL_FEATURES) == 25 and len(set(fb.MODEL_FEATURES)) == 25
