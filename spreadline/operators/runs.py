"""Experiment-run tables: flatten metric histories and parameters, pick winners, append records.

Runs carry nested lists (parameters, metric histories). Flattening is an
``explode`` followed by a grouped aggregation on (run, key), so no run's history
is ever gathered in one place beyond its own group.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_RECORD_SCHEMA = ("run_id string, parent_run_id string, experiment string, kind string, key string, "
                     "value_text string, value_num double, recorded_at timestamp")


def latest_metrics(runs: DataFrame) -> DataFrame:
    """One row per (run_id, key): the entry with the highest step (ties: latest ts, then least value).

    NULL entries and entries with a NULL key are ignored; ``entries`` counts the
    run's entries with that key.
    """
    e = (runs.select("run_id", "experiment", "parent_run_id", "status", F.explode("metrics").alias("m"))
         .filter(F.col("m").isNotNull() & F.col("m.key").isNotNull()))
    v = F.col("m.value")
    # Preference: higher step, later ts, then smaller value (NaN least preferred).
    pref = F.struct(F.col("m.step"), F.col("m.ts"), F.when(~F.isnan(v), -v))
    return (e.groupBy("run_id", F.col("m.key").alias("key"))
            .agg(F.first("experiment").alias("experiment"),
                 F.first("parent_run_id").alias("parent_run_id"),
                 F.first("status").alias("status"),
                 F.max_by(v, pref).alias("value"),
                 F.count(F.lit(1)).alias("entries"))
            .select("run_id", "experiment", "parent_run_id", "status", F.col("key").cast("string"),
                    F.col("value").cast("double"), F.col("entries").cast("bigint")))


def run_params(runs: DataFrame) -> DataFrame:
    """One row per (run_id, key); a key listed twice keeps its later entry's text."""
    e = (runs.select("run_id", "experiment", F.posexplode("params").alias("pos", "p"))
         .filter(F.col("p").isNotNull() & F.col("p.key").isNotNull()))
    return (e.groupBy("run_id", F.col("p.key").alias("key"))
            .agg(F.first("experiment").alias("experiment"), F.max_by(F.col("p.value"), F.col("pos")).alias("value"))
            .select("run_id", "experiment", F.col("key").cast("string"), F.col("value").cast("string")))


def study_winners(runs: DataFrame, metric: str = "test_mae") -> DataFrame:
    """Per tuning study: trial counts and the finished trial with the least non-NaN metric.

    A study is a run named as parent by at least one run; parents missing from
    the table give no row. Ties go to the smallest run id.
    """
    trials = runs.filter(F.col("parent_run_id").isNotNull()).select(
        "run_id", "run_name", "parent_run_id", "status")
    score = (latest_metrics(runs).filter(F.col("key") == metric)
             .select("run_id", F.col("value").alias("score")))
    scored = trials.join(score, on="run_id", how="left")
    ok = (F.col("status") == "FINISHED") & F.col("score").isNotNull() & ~F.isnan(F.col("score"))
    pick = F.when(ok, F.struct(F.col("score"), F.col("run_id")))
    per_study = scored.groupBy("parent_run_id").agg(
        F.count(F.lit(1)).alias("trials"),
        F.count_if(F.col("status") == "FINISHED").alias("finished"),
        F.min_by(F.when(ok, F.struct("run_id", "run_name", "score")), pick).alias("best"))
    studies = runs.select(F.col("run_id").alias("parent_run_id"), "experiment")
    return per_study.join(studies, on="parent_run_id").select(
        F.col("parent_run_id").alias("study_run_id"), "experiment",
        F.col("trials").cast("bigint"), F.col("finished").cast("bigint"),
        F.col("best.run_id").alias("best_trial_run_id"), F.col("best.run_name").alias("best_trial_name"),
        F.col("best.score").cast("double").alias("best_test_mae"))


def best_run(runs: DataFrame, experiment: str, metric: str = "val_mae", exclude_nested: bool = False) -> DataFrame:
    """Parameters of the run with the least value of ``metric`` in ``experiment``.

    Ties go to the smallest run id; a best run without parameters gives one row of
    NULLs; no candidate gives no rows; an experiment without runs is an error.
    """
    in_exp = runs.filter(F.col("experiment") == F.lit(experiment))
    if in_exp.limit(1).count() == 0:
        raise ValueError(f"experiment {experiment!r} has no runs")
    if exclude_nested:
        in_exp = in_exp.filter(F.col("parent_run_id").isNull())
    values = (latest_metrics(in_exp).filter((F.col("key") == metric) & F.col("value").isNotNull()
                                            & ~F.isnan(F.col("value")))
              .select("run_id", F.col("value").alias("metric_value")))
    best = values.orderBy(F.col("metric_value").asc(), F.col("run_id").asc()).limit(1)
    params = run_params(in_exp).select("run_id", F.col("key").alias("param_key"),
                                       F.col("value").alias("param_value"))
    return best.join(params, on="run_id", how="left").select(
        "run_id", F.col("metric_value").cast("double"), "param_key", "param_value")


def new_run_id() -> str:
    return uuid.uuid4().hex


def run_record_rows(spark: SparkSession, run_id: str, experiment: str, params: Mapping[str, object],
                    metrics: Mapping[str, float | None], parent_run_id: str | None = None) -> DataFrame:
    """Rows of one run: kind 'param' with text values and kind 'metric' with numbers."""
    rows = [(run_id, parent_run_id, experiment, "param", k, _as_text(v), None) for k, v in params.items()]
    rows += [(run_id, parent_run_id, experiment, "metric", k, None, None if v is None else float(v))
             for k, v in metrics.items()]
    df = spark.createDataFrame(rows, "run_id string, parent_run_id string, experiment string, kind string, "
                                     "key string, value_text string, value_num double")
    return df.withColumn("recorded_at", F.current_timestamp())


def _as_text(v: object) -> str:
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (list, tuple)):
        return ",".join(str(x) for x in v)
    return str(v)


def append_runs(rows: DataFrame, table: str) -> None:
    """Append run rows to the run table; earlier runs are never rewritten.

    Each call writes a folder of its own, since writers that share one delete
    each other's unfinished files.
    """
    rows.coalesce(1).write.parquet(f"{table.rstrip('/')}/append={uuid.uuid4().hex}")


def read_runs(spark: SparkSession, table: str) -> DataFrame:
    """All rows of the run table."""
    return spark.read.option("recursiveFileLookup", "true").parquet(table)
