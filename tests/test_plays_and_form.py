"""Current records, season form, folder tables in streams, odd request bodies and order statistics with infinities."""

from __future__ import annotations

import math
import os

import pandas as pd
from pyspark.sql import functions as F

from conftest import rows_of
from spreadline.functions.selection import Target, approx_positions, select_positions
from spreadline.operators.requests import parse_requests
from spreadline.plans import jobs


def test_current_plays_keep_the_latest_record(spark, tiny_dir):
    plays = spark.read.parquet(os.path.join(tiny_dir, "plays.parquet"))
    got = jobs.current_plays(spark, tiny_dir)
    assert got.columns == plays.columns
    latest = plays.groupBy("game_id", "play_id").agg(F.max("ingested_at").alias("ingested_at"))
    assert rows_of(got.select("game_id", "play_id", "ingested_at")) == rows_of(latest)
    assert got.exceptAll(plays).isEmpty()


def test_form_is_the_mean_of_earlier_games(spark, tiny_dir):
    got = jobs.season_team_form(spark, tiny_dir).toPandas()
    frame = jobs.training_frame(spark, tiny_dir).toPandas().merge(got[["season_year", "game_id", "posteam", "kickoff"]])
    assert len(got) == len(frame)
    for row in got.itertuples():
        earlier = frame[(frame.season_year == row.season_year) & (frame.posteam == row.posteam) & (frame.kickoff < row.kickoff)]
        assert row.prior_games == len(earlier)
        for measure in ("avg_epa", "points_scored"):
            mean, own = earlier[measure].astype(float).mean(), getattr(row, f"form_{measure}")
            assert math.isclose(mean, own, abs_tol=1e-9) if not pd.isna(mean) else pd.isna(own)


def test_stream_reads_a_table_of_many_files(spark, tiny_dir, tmp_path):
    spark.read.parquet(os.path.join(tiny_dir, "plays.parquet")).repartition(3).write.parquet(str(tmp_path / "plays.parquet"))
    got = jobs.team_game_features_stream(spark, str(tmp_path))
    assert got.count() == jobs.build_team_game_features(spark, tiny_dir).count()


def test_bodies_must_be_one_json_object(spark):
    good = '{"home_team": "KRK", "away_team": "SLV"}'
    # Bodies made up for the test.
    bodies = {good: True, f"\n\t{good} \n": True, '{"home_team": "A", "away_team": "B", "x": 1, "x": 2}': True,
              good + ' {"x": 1}': False, good + "}": False, good + "] [" + good: False, good + "," + good: False,
              f"[{good}]": False, "": False, "null": False, '{"home_team": ': False, "3": False}
    frame = spark.createDataFrame([(k, b) for k, b in enumerate(bodies)], "request_id long, body string")
    got = {r.body: r for r in parse_requests(frame).collect()}
    assert {b: r.valid for b, r in got.items()} == bodies
    assert all(r.reasons == ["malformed_json"] for r in got.values() if not r.valid)


def test_order_statistics_with_infinities(spark):
    values = sorted([float("-inf"), *[x * 1.5 for x in range(3000)], 1e300, float("inf"), float("inf")])
    frame = spark.createDataFrame([("a", v) for v in values] + [("a", float("nan")), ("a", None)], "key string, value double")
    places = [0, 1, 7, 1500, 2999, 3001, 3002, 3003]
    got = select_positions(frame, [Target(k, "a", p) for k, p in enumerate(places)], final_rows=100)
    assert [got[k] for k in range(len(places))] == [values[p] for p in places]
    near = approx_positions(frame, [Target(k, "a", p) for k, p in enumerate(places)], 0.001)
    assert all(abs(values.index(near[k]) - p) <= 4 for k, p in enumerate(places))
