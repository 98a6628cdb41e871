"""Joins in which one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tasks that share the rows of one key.
SALTS = 16


def salted_join(many: DataFrame, few: DataFrame, keys: list[str], spread: Column, how: str = "inner") -> DataFrame:
    """Join ``many`` rows per key with ``few`` (one or a handful), many tasks sharing a frequent key.

    ``spread`` is an expression that differs between the many rows of a key.
    """
    few = few.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return many.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int")).join(few, [*keys, "_salt"], how).drop("_salt")
