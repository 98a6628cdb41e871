"""Exact order statistics and global positions without funnelling a group into one task.

``select_positions`` finds the value at a 0-based position in the ascending order
of each key's values (for example, a quantile of each column in a long-form
table). It narrows a value bracket per target with equal-width histograms: each
round is one distributed aggregation that counts values per bin, and the next
bracket is the bin holding the wanted position. Once a bracket holds at most
``final_rows`` values they are ranked with a window partitioned by target, so
no task ever sees more than ``final_rows`` rows. Only per-target summaries
(a handful of numbers) reach the driver.

``with_global_position`` numbers rows in a total order using a range-partitioned
sort plus per-partition offsets, the distributed form of ``row_number()`` over
an unpartitioned window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spreadline import session as ss


INFINITE = float("inf")


@dataclass
class Target:
    tid: int
    key: str
    position: int  # 0-based position in ascending order of the key's non-NaN values


def key_stats(long_df: DataFrame, key_col: str = "key", value_col: str = "value") -> dict[str, dict]:
    """Per key: counts of non-NULL, NaN and infinite values, least and greatest finite value."""
    v = F.col(value_col)
    rows = (long_df.filter(v.isNotNull())
            .groupBy(key_col)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.isnan(v)).alias("n_nan"),
                 F.count_if(v == -INFINITE).alias("n_low"),
                 F.count_if(v == INFINITE).alias("n_high"),
                 F.min(F.when(F.abs(v) < INFINITE, v)).alias("lo"),
                 F.max(F.when(F.abs(v) < INFINITE, v)).alias("hi"))
            .collect())
    return {r[key_col]: {k: r[k] for k in ("n", "n_nan", "n_low", "n_high", "lo", "hi")} for r in rows}


def select_positions(
    long_df: DataFrame,
    targets: Sequence[Target],
    key_col: str = "key",
    value_col: str = "value",
    stats: dict[str, dict] | None = None,
    bins: int = 1024,
    final_rows: int = 100_000,
) -> dict[int, float | None]:
    """Exact value at each target's position among its key's non-NULL, non-NaN values.

    A position past the last non-NaN value yields NaN (NaN sorts last); a key
    without values yields None.
    """
    spark = long_df.sparkSession
    stats = stats if stats is not None else key_stats(long_df, key_col, value_col)
    data = long_df.select(F.col(key_col).alias("key"), F.col(value_col).cast("double").alias("value")).filter(
        F.abs(F.col("value")) < INFINITE)

    result: dict[int, float | None] = {}
    state: dict[int, dict] = {}
    for t in targets:
        s = stats.get(t.key)
        if s is None or s["n"] == 0:
            result[t.tid] = None
            continue
        finite_n = s["n"] - s["n_nan"]
        if t.position >= finite_n:
            result[t.tid] = float("nan")
            continue
        if t.position < s["n_low"] or t.position >= finite_n - s["n_high"]:
            result[t.tid] = -INFINITE if t.position < s["n_low"] else INFINITE
            continue
        state[t.tid] = {"key": t.key, "k": t.position - s["n_low"], "lo": s["lo"], "hi": s["hi"], "below": 0,
                        "count": finite_n - s["n_low"] - s["n_high"]}

    while True:  # the least and the greatest value of a bracket lie in different bins, so each round leaves some out
        open_ids = [tid for tid, st in state.items()
                    if tid not in result and st["count"] > final_rows and st["lo"] < st["hi"]]
        for tid, st in state.items():
            if tid not in result and st["lo"] == st["hi"]:
                result[tid] = st["lo"]
        if not open_ids:
            break
        # Targets of one key share a bracket until they diverge, so each distinct
        # (key, lo, hi) is binned once per round.
        ranges: dict[tuple, int] = {}
        for tid in open_ids:
            st = state[tid]
            st["range"] = ranges.setdefault((st["key"], float(st["lo"]), float(st["hi"])), len(ranges))
        tdf = spark.createDataFrame([(rid, key, lo, hi) for (key, lo, hi), rid in ranges.items()],
                                    "rid int, key string, lo double, hi double")
        joined = data.join(F.broadcast(tdf), on="key").filter(
            (F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi")))
        b = F.least(F.floor((F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo")) * bins),
                    F.lit(bins - 1)).cast("int")
        hist = (joined.groupBy("rid", b.alias("bin"))
                .agg(F.count(F.lit(1)).alias("c"), F.min("value").alias("vmin"), F.max("value").alias("vmax"))
                .collect())
        per_range: dict[int, list] = {}
        for r in hist:
            per_range.setdefault(r["rid"], []).append((r["bin"], r["c"], r["vmin"], r["vmax"]))
        for tid in open_ids:
            st = state[tid]
            need = st["k"] - st["below"]
            acc = 0
            for _, c, vmin, vmax in sorted(per_range.get(st["range"], [])):
                if acc + c > need:
                    st["below"] += acc
                    st["count"] = c
                    st["lo"], st["hi"] = vmin, vmax
                    break
                acc += c

    remaining = [tid for tid in state if tid not in result]
    for tid in remaining:
        st = state[tid]
        if st["lo"] == st["hi"]:
            result[tid] = st["lo"]
    remaining = [tid for tid in state if tid not in result]
    if remaining:
        tdf = spark.createDataFrame(
            [(tid, state[tid]["key"], float(state[tid]["lo"]), float(state[tid]["hi"]),
              int(state[tid]["k"] - state[tid]["below"])) for tid in remaining],
            "tid int, key string, lo double, hi double, rank long")
        joined = data.join(F.broadcast(tdf), on="key").filter(
            (F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi")))
        w = Window.partitionBy("tid").orderBy("value")
        picked = (joined.withColumn("rn", F.row_number().over(w) - 1)
                  .filter(F.col("rn") == F.col("rank"))
                  .select("tid", "value").collect())
        for r in picked:
            result[r["tid"]] = r["value"]
    return result


def approx_positions(
    long_df: DataFrame,
    targets: Sequence[Target],
    tolerance: float,
    key_col: str = "key",
    value_col: str = "value",
    stats: dict[str, dict] | None = None,
    accuracy: int | None = None,
) -> dict[int, float | None]:
    """Values whose position lies within ``tolerance``·n of each target's position.

    One pass with ``percentile_approx``, whose memory is bounded, for keys of every size.
    """
    stats = stats if stats is not None else key_stats(long_df, key_col, value_col)
    accuracy = accuracy or max(10_000, int(math.ceil(10.0 / tolerance)))
    result: dict[int, float | None] = {}
    wanted: dict[int, tuple[str, float]] = {}
    for t in targets:
        s = stats.get(t.key)
        count = s["n"] - s["n_nan"] if s else 0
        if t.position >= count:
            result[t.tid] = float("nan") if s and s["n"] else None
        else:
            wanted[t.tid] = (t.key, round((t.position + 0.5) / count, 12))
    if wanted:
        shares = sorted({q for _, q in wanted.values()})
        value = F.col(value_col).cast("double")
        rows = (long_df.filter(F.col(key_col).isin(sorted({k for k, _ in wanted.values()})) & value.isNotNull() & ~F.isnan(value))
                .groupBy(F.col(key_col).alias("key")).agg(F.percentile_approx(value, shares, accuracy).alias("values")).collect())
        found = {r["key"]: dict(zip(shares, r["values"])) for r in rows}
        result.update({tid: found[key][q] for tid, (key, q) in wanted.items()})
    return result


def nearest_rank(n: int, q: float) -> int:
    """0-based nearest-rank position used for clipping bounds: floor((n − 1)·q + 0.5)."""
    return int(math.floor((n - 1) * q + 0.5))


def with_global_position(df: DataFrame, order_cols: Sequence, out: str = "position") -> DataFrame:
    """Add a 0-based position in the total order of ``order_cols``.

    The sort is range-partitioned across tasks; each partition's rows are
    counted, partition offsets are summed on a table with one row per partition
    (bounded by the partition count, so it is broadcast), and each row's
    position is its partition offset plus its index in the partition. A unique
    row id breaks ties in the sort, so a value shared by a large share of rows
    still spreads over many range partitions instead of landing in one task.
    The tagged rows are checkpointed so both uses see the same positions.
    """
    ss.checkpoint_dir(df.sparkSession)
    tagged = (df.withColumn("_tie", F.monotonically_increasing_id())
              .orderBy(*order_cols, F.col("_tie"))
              .drop("_tie")
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"), "_first")
    return (tagged.join(F.broadcast(offsets), on="_part")
            .withColumn(out, (F.col("_offset") + F.col("_mono") - F.col("_first")).cast("bigint"))
            .drop("_part", "_mono", "_offset", "_first"))
