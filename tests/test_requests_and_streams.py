"""Request validation on made-up bodies, and streaming jobs against their batch results."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from conftest import assert_rows_match, rows_of, sf_dir
from spreadline.operators.aggregate import team_game_features
from spreadline.operators.requests import parse_requests, request_features
from spreadline.streaming.features_stream import latest_features, run_features_stream

# Made-up request bodies covering each rejection reason and the accepted edge cases.
BODIES = [
    ('{"home_team": "KRK", "away_team": "DRV", "spread": -3.5}', []),
    ('{"home_team": " krk ", "away_team": "DRV", "spread": "7.0", "extra": {"x": 1}}', []),
    ('{"home_team": "KRK", "away_team": "DRV", "spread": 50}', []),
    ('{"home_team": "KRK", "away_team": "DRV", "spread": 50.5}', ["spread_out_of_range"]),
    ('{"home_team": "KRK", "away_team": "DRV", "spread": "abc"}', ["spread_invalid"]),
    ('{"home_team": null, "away_team": "DRV"}', ["home_team_missing"]),
    ('{"home_team": 5, "game_id": 7, "location": ["x"]}',
     ["home_team_missing", "away_team_missing", "game_id_invalid", "location_invalid"]),
    ('{"home_team": "KRK", "away_team": "DRV", "spread": tru', ["malformed_json"]),
    ('[1, 2]', ["malformed_json"]),
    ('{"home_team": "KRK", "away_team": "DRV"} trailing', ["malformed_json"]),
    ('{"home_team": "Čertova", "away_team": "S\\u00e4l", "location": null}', []),
]


def test_request_reasons(spark):
    t = dt.datetime(2025, 8, 1)
    df = spark.createDataFrame([(i, t, "web", b) for i, (b, _) in enumerate(BODIES)],
                               "request_id bigint, received_at timestamp, client string, body string")
    got = {r["request_id"]: (r["valid"], r["reasons"], r["input"]) for r in parse_requests(df).collect()}
    for i, (_, reasons) in enumerate(BODIES):
        assert got[i][1] == reasons, BODIES[i][0]
        assert got[i][0] == (not reasons)
    assert got[1][2]["home_team"] == " krk " and got[1][2]["spread"] == 7.0
    assert got[10][2]["away_team"] == "Säl" and got[10][2]["location"] is None


def test_request_features_use_hash_and_fixed_values(spark):
    import hashlib
    t = dt.datetime(2025, 8, 1)
    df = spark.createDataFrame([(1, t, "web", '{"home_team": "KRK", "away_team": "DRV"}')],
                               "request_id bigint, received_at timestamp, client string, body string")
    row = request_features(parse_requests(df).filter("valid"), 2025).first()
    assert row["season_year"] == 2025.0 and row["temp"] == 70.0 and row["wind"] == 5.0
    assert row["comp_pct"] == 0.5 and row["is_home"] == 1.0 and row["roof_type_outdoors"] == 1.0
    assert row["posteam_id"] == float(int(hashlib.md5(b"KRK").hexdigest()[:8], 16) % 1000)
    assert row["avg_epa"] == 0.0 and len(row) == 27


def _split_files(spark, source: str, column: str, folder: str, name: str, parts: int, which=None) -> None:
    """Write the table as several files ordered by ``column`` so a stream sees them arrive in turn."""
    df = spark.read.parquet(source)
    # Test tables are small, so one ordered window is fine for cutting them into arrival batches.
    ordered = df.withColumn("_b", F.ntile(parts).over(Window.orderBy(column)))
    for i in which or range(1, parts + 1):
        (ordered.filter(F.col("_b") == i).drop("_b").coalesce(1).write.mode("overwrite")
         .parquet(os.path.join(folder, f"_stage_{i}")))
        produced = [f for f in os.listdir(os.path.join(folder, f"_stage_{i}")) if f.endswith(".parquet")]
        os.rename(os.path.join(folder, f"_stage_{i}", produced[0]), os.path.join(folder, f"{name}_{i:03d}.parquet"))


def test_feature_stream_equals_batch_across_restart(spark):
    source = os.path.join(sf_dir("sf0.001"), "plays.parquet")
    work = tempfile.mkdtemp(prefix="spreadline-stream-")
    incoming = os.path.join(work, "incoming")
    os.makedirs(incoming)
    _split_files(spark, source, "ingested_at", incoming, "plays", 4, which=[1, 2])
    out, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    run_features_stream(spark, incoming, out, ckpt, glob="plays_*.parquet", files_per_trigger=1)
    # The job stops; later plays (late arrivals and corrections among them) land, and a restart resumes.
    _split_files(spark, source, "ingested_at", incoming, "plays", 4, which=[3, 4])
    run_features_stream(spark, incoming, out, ckpt, glob="plays_*.parquet", files_per_trigger=1)
    run_features_stream(spark, incoming, out, ckpt, glob="plays_*.parquet", files_per_trigger=1)
    got = latest_features(spark, out)
    expected = team_game_features(spark.read.parquet(source))
    assert_rows_match(rows_of(got), rows_of(expected))
