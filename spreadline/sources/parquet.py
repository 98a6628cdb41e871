"""Parquet sources and sinks.

Reads are lazy: Spark prunes columns and pushes filters into the scan, so a job
that needs a few columns of the plays never reads the rest. Writes of
season-partitioned tables are idempotent: a season is complete only when its
completion marker exists, and only then is it skipped on a rerun.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadline import session as ss
from spreadline.operators.contracts import check_columns

COMPLETE_MARKER = "_COMPLETE"


def read_table(spark: SparkSession, uri: str, declared: Mapping[str, str] | None = None,
               what: str | None = None) -> DataFrame:
    """Read a Parquet table; with ``declared``, fail when a declared column is missing or mistyped.

    A missing location is an error, as is an empty location string.
    """
    if not uri:
        raise ValueError("a table location is required")
    if not ss.path_exists(spark, uri):
        raise FileNotFoundError(f"no table at {uri}")
    df = spark.read.parquet(uri)
    if declared is not None:
        check_columns(df, declared, what or uri)
    return df


def read_seasons(spark: SparkSession, template: str, seasons: Iterable[int],
                 tag_col: str = "season_year") -> DataFrame:
    """Read one Parquet location per season from ``template`` (with ``{year}``) and tag each row.

    The seasons are unioned by name after checking that their schemas agree,
    since a silent type widening would hide a broken source.
    """
    frames = []
    first_schema = None
    for year in seasons:
        df = read_table(spark, template.format(year=year))
        if first_schema is None:
            first_schema = df.schema
        elif {f.name: f.dataType for f in df.schema} != {f.name: f.dataType for f in first_schema}:
            raise ValueError(f"season {year} does not have the schema of the first season")
        frames.append(df.withColumn(tag_col, F.lit(int(year))))
    if not frames:
        raise ValueError("no seasons requested")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def completed_partitions(spark: SparkSession, root: str, column: str) -> set[str]:
    """Values of ``column`` whose partition folder carries a completion marker."""
    done = set()
    prefix = f"{column}="
    for name in ss.list_dir(spark, root):
        if name.startswith(prefix) and ss.path_exists(spark, f"{root.rstrip('/')}/{name}/{COMPLETE_MARKER}"):
            done.add(name[len(prefix):])
    return done


def write_if_absent(df: DataFrame, uri: str) -> bool:
    """Write Parquet unless a finished table is at ``uri``. Returns whether it wrote.

    What a stopped write left behind lacks the ``_SUCCESS`` file and is replaced.
    """
    if ss.path_exists(df.sparkSession, f"{uri.rstrip('/')}/_SUCCESS"):
        return False
    df.write.mode("overwrite").parquet(uri)
    return True


def overwrite(df: DataFrame, uri: str) -> None:
    df.write.mode("overwrite").parquet(uri)
