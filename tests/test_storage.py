"""Sources and sinks: season reads, write-once outputs, incremental features and season ingest."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from conftest import assert_rows_match, rows_of, sf_dir
from spreadline import session as ss
from spreadline.operators.runs import append_runs, run_record_rows
from spreadline.plans import features as feat
from spreadline.sources.parquet import read_seasons, read_table, write_if_absent


def test_read_table_errors(spark):
    with pytest.raises(ValueError):
        read_table(spark, "")
    with pytest.raises(FileNotFoundError):
        read_table(spark, os.path.join(tempfile.mkdtemp(prefix="run-"), "absent.parquet"))


def test_read_seasons_tags_and_checks_schema(spark):
    work = tempfile.mkdtemp(prefix="run-")
    for year in (2020, 2021):
        spark.createDataFrame([(1, "a")], "x bigint, y string").write.parquet(os.path.join(work, f"{year}.parquet"))
    spark.createDataFrame([(1.5, "a")], "x double, y string").write.parquet(os.path.join(work, "2022.parquet"))
    df = read_seasons(spark, os.path.join(work, "{year}.parquet"), [2020, 2021])
    assert sorted(r["season_year"] for r in df.collect()) == [2020, 2021]
    with pytest.raises(ValueError):
        read_seasons(spark, os.path.join(work, "{year}.parquet"), [2020, 2022])


def test_write_if_absent(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), "out.parquet")
    df = spark.createDataFrame([(1, 2), (3, 4)], "a bigint, b bigint")
    assert write_if_absent(df, target) is True
    assert write_if_absent(df.limit(1), target) is False
    assert spark.read.parquet(target).count() == 2


def test_a_stopped_write_is_repeated(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), "out")
    df = spark.createDataFrame([(1, 2), (3, 4)], "a bigint, b bigint")
    df.limit(1).write.parquet(target)
    os.remove(os.path.join(target, "_SUCCESS"))  # as if the write had been stopped
    assert write_if_absent(df, target) is True
    assert spark.read.parquet(target).count() == 2


def test_features_incremental_second_run_skips(spark):
    plays = feat.read_plays(spark, ss.table_path(sf_dir("sf0.001"), "plays"))
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "features")
    first = {r["season_year"]: (r["action"], r["rows"]) for r in
             feat.features_incremental(spark, plays, out, seasons=[2019, 2020]).collect()}
    assert {s: a for s, (a, _) in first.items()} == {2019: "written", 2020: "written"}
    stamp = os.path.getmtime(os.path.join(out, "season_year=2019", "_COMPLETE"))
    second = {r["season_year"]: r["action"] for r in feat.features_incremental(spark, plays, out).collect()}
    assert second[2019] == "skipped" and second[2020] == "skipped" and second[2021] == "written"
    assert os.path.getmtime(os.path.join(out, "season_year=2019", "_COMPLETE")) == stamp
    # A season without its completion mark counts as absent and is rewritten.
    os.remove(os.path.join(out, "season_year=2021", "_COMPLETE"))
    third = {r["season_year"]: r["action"] for r in feat.features_incremental(spark, plays, out).collect()}
    assert third[2021] == "written" and third[2019] == "skipped"
    expected = spark.read.parquet(out).filter("season_year = 2019").count()
    assert first[2019][1] == expected


def _manifest(spark, rows):
    return spark.createDataFrame(rows, "season string, url string, listed_at timestamp")


def test_ingest_rejects_everything_when_one_row_is_bad(spark):
    t = dt.datetime(2025, 7, 1)
    landing = tempfile.mkdtemp(prefix="run-")
    # Made-up manifest rows pointing at reserved test hosts.
    m = _manifest(spark, [("2019", "https://example.test/2019.parquet", t), ("2018", "ftp://example.test/x", t),
                          ("2026", None, t)])
    res = feat.ingest_seasons(spark, m, landing)
    got = {r["season"]: (r["status"], r["reason"]) for r in res.report.collect()}
    assert res.failed and got == {"2019": ("blocked", None), "2018": ("rejected", "bad_scheme"),
                                  "2026": ("rejected", "missing_url")}
    assert os.listdir(landing) == []


def _one_file(df) -> str:
    """Write the rows as a single Parquet file and return its path."""
    folder = tempfile.mkdtemp(prefix="run-")
    df.coalesce(1).write.mode("append").parquet(folder)
    return next(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def test_ingest_lands_once_and_skips_on_rerun(spark):
    t = dt.datetime(2025, 7, 1)
    source = _one_file(spark.createDataFrame([(1, "x"), (2, "y")], "play_id bigint, v string"))
    landing = tempfile.mkdtemp(prefix="run-")
    # Made-up URLs, all opened as one local file.
    m = _manifest(spark, [("2019", "https://example.test/a.parquet", t),
                          ("2019", "https://example.test/mirror.parquet", t + dt.timedelta(days=1)),
                          (" 20%20 ", "https://example.test/b.parquet", t)])

    def open_url(url):
        assert url.startswith("https://example.test/")
        return open(source, "rb")

    report = feat.ingest_seasons(spark, m, landing, open_url).report
    first = {(r["season"], r["url"]): r["status"] for r in report.collect()}
    assert first[("2019", "https://example.test/a.parquet")] == "landed"
    assert first[("2019", "https://example.test/mirror.parquet")] == "skipped"
    with open(source, "rb") as a, open(os.path.join(landing, "2019_pbp_data.parquet"), "rb") as b:
        assert a.read() == b.read()
    assert sorted(os.listdir(landing)) == [" 20%20 _pbp_data.parquet", "2019_pbp_data.parquet"]
    second = {r["status"] for r in feat.ingest_seasons(spark, m, f"file://{landing}", open_url).report.collect()}
    assert second == {"skipped"}
    elsewhere = tempfile.mkdtemp(prefix="run-")
    feat.ingest_seasons(spark, m, f"file://{elsewhere}", open_url)
    assert sorted(os.listdir(elsewhere)) == sorted(os.listdir(landing))


def test_features_from_season_files_equal_the_plays_table(spark):
    plays = feat.read_plays(spark, ss.table_path(sf_dir("sf0.001"), "plays"))
    published = {y: f"file://{_one_file(plays.where(F.col('game_id').startswith(str(y))))}" for y in (2020, 2021)}
    work = tempfile.mkdtemp(prefix="run-")
    got = feat.features_from_season_files(spark, published, f"{work}/landing", f"file:{work}/out", years=[2021, 2020])
    assert_rows_match(rows_of(got), rows_of(feat.team_game_features(plays, [2020, 2021])))
    assert os.path.isdir(f"{work}/out/features_2020-2021")
    with pytest.raises(FileNotFoundError):
        feat.features_from_season_files(spark, published, f"{work}/landing", f"{work}/other", years=[2020, 2022])
    published[2022] = f"file://{_one_file(plays.withColumn('play_id', F.col('play_id').cast('int')))}"
    with pytest.raises(ValueError):
        feat.features_from_season_files(spark, published, f"{work}/landing", f"{work}/other", years=[2020, 2022])
    assert not os.path.exists(f"{work}/other")


def test_build_features_writes_then_skips(spark):
    plays = feat.read_plays(spark, ss.table_path(sf_dir("sf0.001"), "plays"))
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "features")
    first = feat.build_features(spark, plays, out)
    assert first.written == sorted(first.written) and first.skipped == []
    second = feat.build_features(spark, plays, out)
    assert second.written == [] and second.skipped == first.written
    stored = spark.read.parquet(out)
    assert stored.count() == first.features.count()
    assert first.input_report.count() == 17 and first.output_report.count() == 24
    assert first.summary.filter(F.col("column") == "avg_epa").first()["n_cols"] == 25


def test_runs_appended_at_the_same_time_are_all_kept(spark):
    table = tempfile.mkdtemp(prefix="run-") + "/runs"
    slow = F.udf(lambda x: time.sleep(8 if x == "late" else 0) or x, "string")
    with ThreadPoolExecutor() as pool:
        first = pool.submit(append_runs, run_record_rows(spark, "a", "e", {"k": 1, "late": 2}, {}).withColumn("key", slow("key")), table)
        time.sleep(4)
        append_runs(run_record_rows(spark, "b", "e", {"k": 2}, {}), table)
        first.result()
    assert {(r["run_id"], r["key"]) for r in spark.read.parquet(table).collect()} == {("a", "k"), ("a", "late"), ("b", "k")}
