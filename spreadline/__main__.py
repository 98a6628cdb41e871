"""Run one job from the command line.

    python -m spreadline JOB DATA_DIR [--output PATH] [--show N]

JOB is a function name of ``spreadline.plans.jobs`` (for example
``build_team_game_features`` or ``train_points_model``); DATA_DIR holds the
``plays``, ``requests``, ``runs`` and ``pbp_sources`` tables. The result is
written as Parquet to PATH when given, else its first N rows are printed. The
season ingest exits with status 1 when the manifest has a rejected row.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from spreadline.plans import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="spreadline", description="Run a spreadline job.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"spreadline-{args.job}").getOrCreate()
    failed = False
    if args.job == "ingest_seasons":
        run = jobs.ingest_seasons_run(spark, args.data_dir)
        result, failed = run.report, run.failed
    else:
        job = getattr(jobs, args.job, None)
        if job is None or args.job.startswith("_") or not callable(job):
            parser.error(f"unknown job {args.job!r}")
        result = job(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main())
