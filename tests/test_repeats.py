"""Marks of rows whose key may occur again, and what relies on them."""

from __future__ import annotations

from pyspark.sql import functions as F

from spreadline.functions.repeats import with_repeat_mark
from spreadline.operators.frames import current_records
from spreadline.operators.profile import duplicate_rows

NAN = float("nan")


def test_only_rows_whose_key_occurs_again_are_marked(spark):
    rows = [(k, str(k)) for k in range(2000)] + [(5, "5"), (None, "x"), (None, "x"), (7, None)]
    frame = spark.createDataFrame(rows, "a int, b string")
    marked = with_repeat_mark(frame, [F.col("a"), F.col("b")], "again")
    assert marked.columns == ["a", "b", "again"] and marked.count() == len(rows)
    assert sorted(map(str, marked.where("again").drop("again").collect())) == sorted(map(str, frame.where("a = 5 or a is null").collect()))


def test_records_and_copies_with_odd_keys(spark):
    rows = [("g", 1.0, 1, 0.0), ("g", 1.0, 2, -0.0), (None, NAN, 1, NAN), (None, NAN, 1, NAN), ("h", 0.0, 3, 1.0), ("h", -0.0, 4, 2.0), ("i", 1.0, 1, 1.0)]
    frame = spark.createDataFrame(rows, "game_id string, play_id double, day int, value double").withColumn("ingested_at", F.expr("timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(day)"))
    latest = current_records(frame, ("game_id", "play_id"), "ingested_at")
    assert sorted((str(r.game_id), r.day) for r in latest.collect()) == [("None", 1), ("g", 2), ("h", 4), ("i", 1)]
    assert [(r.game_id, r.copies) for r in duplicate_rows(frame).collect()] == [(None, 2)]
