"""Compare the members of groups of any size in tasks of bounded size.

A group is dealt into parts by a hash of its members' ids. Every two parts
meet in one block, and a part also meets itself, so each pair of members comes
together exactly once as long as a block compares across its two parts only.
Blocks are independent; no task holds a whole large group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_COLUMNS = ["block_group", "block_i", "block_j"]


def dealt_into_blocks(members: DataFrame, group: str, member: str, weights: DataFrame, limit: int, turn: int = 0, turns: int = 1) -> DataFrame:
    """One row per member and block, sorted by block within each partition.

    ``weights`` has a row per member with its group and ``weight``, what it adds
    to a part; a part holds about ``limit``. Only groups of several parts are
    looked up, and there is at most one per ``limit``, so they are broadcast and
    members move once. With several ``turns`` only the blocks of one are dealt.
    Adds BLOCK_COLUMNS and ``part``, the part that the row is of.
    """
    parts = weights.groupBy(F.col(group).alias("_group")).agg(F.ceil(F.sum("weight") / F.lit(limit)).cast("int").alias("_parts")).where("_parts > 1")
    met = members.join(F.broadcast(parts), F.col(group) == F.col("_group"), "left").withColumn("_parts", F.coalesce("_parts", F.lit(1)))
    met = met.withColumn("part", F.pmod(F.xxhash64(member), F.col("_parts")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    met = met.withColumns({"block_group": F.col(group), "block_i": F.least("part", "other"), "block_j": F.greatest("part", "other")})
    if turns > 1:
        met = met.where(F.pmod(F.col("block_i") + F.col("block_j"), F.lit(turns)) == turn)
    return met.drop("_group", "_parts", "other").repartition(*BLOCK_COLUMNS).sortWithinPartitions(*BLOCK_COLUMNS)


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The runs of equal keys in batches that are sorted by them."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changes = np.zeros(batch.num_rows - 1, bool)
        for c in columns:
            changes |= c[1:] != c[:-1]
        cuts = [0, *(np.flatnonzero(changes) + 1), batch.num_rows]
        if rest and any(rest[-1].column(k)[-1] != batch.column(k)[0] for k in keys):
            yield pa.Table.from_batches(rest)
            rest = []
        for start, end in zip(cuts[:-1], cuts[1:]):
            rest.append(batch.slice(start, end - start))
            if end < batch.num_rows:
                yield pa.Table.from_batches(rest)
                rest = []
    if rest:
        yield pa.Table.from_batches(rest)


def smallest_linked(linked: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and column of a link matrix reaches inside it."""
    low_a, low_b = ids_a.copy(), ids_b.copy()
    rows, columns = np.nonzero(linked)
    while True:
        was = low_a.sum(dtype=object), low_b.sum(dtype=object)
        np.minimum.at(low_a, rows, low_b[columns])
        np.minimum.at(low_b, columns, low_a[rows])
        if (low_a.sum(dtype=object), low_b.sum(dtype=object)) == was:
            return low_a, low_b
