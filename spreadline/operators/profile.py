"""Column profiles, frequencies, histograms, alerts, duplicates and association matrices.

Profiles work on a long (column, value) form so the job count does not grow with
the column count: one aggregation grouped by column gives every column's
statistics. Exact quantiles use the distributed selection of
``functions.selection``; the approximate profile swaps in ``approx_count_distinct``
and ``percentile_approx``. Pairwise matrices are single aggregations over all
pairs (Pearson, missingness) or pair-keyed long forms (Spearman, Cramér's V).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spreadline import session as ss
from spreadline.functions.exprs import is_finite, safe_corr
from spreadline.functions.repeats import with_repeat_mark
from spreadline.functions.selection import (
    Target,
    approx_positions,
    key_stats,
    select_positions,
    with_global_position,
)

NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")
PROFILE_QUANTILES = (("p05", 0.05), ("p25", 0.25), ("p50", 0.50), ("p75", 0.75), ("p95", 0.95))


def _types(df: DataFrame) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in df.schema.fields}


def numeric_columns(df: DataFrame, types: Sequence[str] = NUMERIC_TYPES) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() in types]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]


def table_info(df: DataFrame) -> DataFrame:
    """One row per column: name, position, short type, NULL count, row and column counts."""
    cols = df.columns
    types = _types(df)
    counts = df.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.count_if(F.col(c).isNull()).alias(f"_z{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column"), F.lit(i).alias("position"), F.lit(types[c]).alias("dtype"),
                        F.col(f"_z{i}").alias("nulls")) for i, c in enumerate(cols)]
    return counts.select(F.inline(F.array(*entries)), F.col("_n").alias("n_rows")).select(
        F.col("column").cast("string"), F.col("position").cast("int"), F.col("dtype").cast("string"),
        F.col("nulls").cast("bigint"), F.col("n_rows").cast("bigint"), F.lit(len(cols)).cast("int").alias("n_cols"))


def _normalized(c: str, dtype: str) -> Column:
    """A value that compares like the column does when grouping: −0.0 folded into 0.0."""
    x = F.col(c)
    if dtype in ("double", "float"):
        return F.when(x == 0, F.lit(0.0).cast(dtype)).otherwise(x)
    return x


def duplicate_rows(df: DataFrame, shown: Sequence[str] = ("game_id", "play_id", "ingested_at")) -> DataFrame:
    """Groups of rows equal in every column (NULL = NULL, NaN = NaN), with their copy counts.

    Two phases keep the shuffle small: first only hashes of the rows are grouped
    to mark those that may occur twice; then just the marked rows are grouped on
    all columns, which makes the result exact whatever the hashes.
    """
    types = _types(df)
    marked = with_repeat_mark(df, [_normalized(c, types[c]) for c in df.columns], "_again")
    groups = marked.where("_again").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    return groups.select(*[F.col(c) for c in shown], F.col("copies").cast("bigint"))


def _long_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return (df.select(*[F.col(c).cast("double").alias(c) for c in cols])
            .unpivot([], list(cols), "key", "value"))


INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOAT_TYPES = ("float", "double")


def _typed_long(df: DataFrame, cols: Sequence[str], types: dict[str, str]) -> DataFrame:
    """(key, ival, dval, sval) rows, one per value: integers, floats and everything else as text.

    Grouping on native integers and doubles avoids formatting every number as
    text; only the few values a report shows are formatted. −0.0 is folded into
    0.0 and NaN groups as one value, as Spark's grouping does.
    """
    entries = []
    for c in cols:
        t = types[c]
        x = _normalized(c, t)
        ival = x.cast("bigint") if t in INTEGER_TYPES else F.lit(None).cast("bigint")
        dval = x.cast("double") if t in FLOAT_TYPES else F.lit(None).cast("double")
        sval = F.lit(None).cast("string") if t in INTEGER_TYPES + FLOAT_TYPES else x.cast("string")
        entries.append(F.struct(F.lit(c).alias("key"), ival.alias("ival"), dval.alias("dval"), sval.alias("sval")))
    return df.select(F.inline(F.array(*entries)))


def _present(long: DataFrame) -> DataFrame:
    return long.filter(F.col("ival").isNotNull() | F.col("dval").isNotNull() | F.col("sval").isNotNull())


def value_counts(df: DataFrame) -> DataFrame:
    """(key, ival, dval, sval, count): how often each non-NULL value occurs in each column.

    ``profile_columns``, ``value_frequencies`` and ``histograms`` accept it, so that a
    report of all three groups the values once.
    """
    return _present(_typed_long(df, df.columns, _types(df))).groupBy("key", "ival", "dval", "sval").agg(F.count(F.lit(1)).alias("count"))


def profile_columns(df: DataFrame, exact: bool = True, distinct_rsd: float = 0.01,
                    quantile_tolerance: float = 0.01, counts: DataFrame | None = None) -> DataFrame:
    """Per column: counts, distinct values and, for numeric columns, summary statistics and quantiles.

    Quantiles are linearly interpolated at position q·(m − 1) of the m finite values
    when ``exact``; otherwise each is a finite value whose rank lies within
    ``quantile_tolerance``·m of that position. Skewness and kurtosis are the
    bias-corrected G1 and G2.
    """
    spark = df.sparkSession
    cols = df.columns
    types = _types(df)
    nums = [c for c in cols if types[c] in NUMERIC_TYPES]

    nulls = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    n_rows = nulls["_rows"]
    if exact:
        counts = counts if counts is not None else value_counts(df)
        distinct = counts.groupBy("key").agg(F.count(F.lit(1)).alias("distinct"))
    else:
        distinct = _present(_typed_long(df, cols, types)).groupBy("key").agg(
            F.approx_count_distinct(F.xxhash64("ival", "dval", "sval"), distinct_rsd).alias("distinct"))
    missing = spark.createDataFrame([(c, int(nulls[c])) for c in cols], "key string, missing bigint")
    base = missing.join(distinct, on="key", how="left").withColumn(
        "distinct", F.coalesce(F.col("distinct"), F.lit(0)))

    v = F.col("value")
    fin = is_finite(v)
    fv = F.when(fin, v)
    # The numeric columns feed several passes (moments, bracket statistics, histogram
    # rounds), so their projection is cached once and released after the last pass.
    num_wide = df.select(*nums).persist(StorageLevel.MEMORY_AND_DISK)
    num_long = _long_numeric(num_wide, nums)
    stats = num_long.groupBy("key").agg(
        F.count_if(v == 0).alias("zeros"), F.count_if(v < 0).alias("negatives"),
        F.count_if(v.isNotNull() & ~F.isnan(v) & (F.abs(v) == F.lit(float("inf")))).alias("infinite"),
        F.count_if(fin).alias("m"), F.min(fv).alias("min"), F.max(fv).alias("max"), F.avg(fv).alias("mean"),
        F.stddev_samp(fv).alias("std"), F.skewness(fv).alias("g1"), F.kurtosis(fv).alias("g2"),
        F.var_pop(fv).alias("_var"))

    m = F.col("m").cast("double")
    g1 = F.when((F.col("m") > 2) & (F.col("_var") > 0),
                F.col("g1") * F.sqrt(m * (m - 1)) / (m - 2))
    g2 = F.when((F.col("m") > 3) & (F.col("_var") > 0),
                ((m + 1) * F.col("g2") + 6) * (m - 1) / ((m - 2) * (m - 3)))
    stat_cols = ["zeros", "negatives", "infinite", "min", "max", "mean", "std", "skewness", "kurtosis"]
    stat_rows = stats.select("key", "zeros", "negatives", "infinite", "m", "min", "max", "mean",
                             F.when(F.col("m") > 1, F.col("std")).alias("std"), g1.alias("skewness"),
                             g2.alias("kurtosis")).collect()
    finite_stats = {r["key"]: {"n": r["m"], "n_nan": 0, "n_low": 0, "n_high": 0, "lo": r["min"], "hi": r["max"]} for r in stat_rows}
    qrows = _profile_quantiles(num_long.filter(fin), nums, exact, quantile_tolerance, finite_stats)
    num_wide.unpersist()
    stats = spark.createDataFrame(
        [tuple(r[c] for c in ["key"] + stat_cols) for r in stat_rows],
        "key string, zeros bigint, negatives bigint, infinite bigint, min double, max double, mean double, "
        "std double, skewness double, kurtosis double")
    qdf = spark.createDataFrame(qrows, "key string, " + ", ".join(f"{n} double" for n, _ in PROFILE_QUANTILES))
    order = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "key string, _pos int")
    out = order.join(base, on="key", how="left").join(stats, on="key", how="left").join(qdf, on="key", how="left")
    return out.orderBy("_pos").select(
        F.col("key").alias("column"), F.lit(n_rows).cast("bigint").alias("n"),
        F.col("missing").cast("bigint"), (F.lit(n_rows) - F.col("missing")).cast("bigint").alias("count"),
        F.col("distinct").cast("bigint"), F.col("zeros").cast("bigint"), F.col("negatives").cast("bigint"),
        F.col("infinite").cast("bigint"), *[F.col(c).cast("double") for c in
                                            ("min", "max", "mean", "std", "skewness", "kurtosis")],
        *[F.col(n).cast("double") for n, _ in PROFILE_QUANTILES])


def _profile_quantiles(finite_long: DataFrame, cols: Sequence[str], exact: bool, tol: float,
                       stats: dict[str, dict] | None = None) -> list[tuple]:
    if not cols:
        return []
    stats = stats if stats is not None else key_stats(finite_long)
    stats = {k: v for k, v in stats.items() if v["n"]}
    targets, plan, tid = [], {}, 0
    for c in cols:
        mcount = stats.get(c, {"n": 0})["n"]
        for name, q in PROFILE_QUANTILES:
            if mcount == 0:
                plan[(c, name)] = None
                continue
            h = q * (mcount - 1)
            if exact:
                lo_pos, hi_pos = math.floor(h), math.ceil(h)
                targets.append(Target(tid, c, lo_pos))
                targets.append(Target(tid + 1, c, hi_pos))
                plan[(c, name)] = (tid, tid + 1, h - lo_pos)
                tid += 2
            else:
                targets.append(Target(tid, c, int(round(h))))
                plan[(c, name)] = (tid, None, 0.0)
                tid += 1
    found = (select_positions(finite_long, targets, stats=stats) if exact
             else approx_positions(finite_long, targets, tol, stats=stats))
    rows = []
    for c in cols:
        vals = []
        for name, _ in PROFILE_QUANTILES:
            p = plan[(c, name)]
            if p is None:
                vals.append(None)
                continue
            a = found.get(p[0])
            if p[1] is None:
                vals.append(a)
            else:
                b = found.get(p[1])
                vals.append(None if a is None or b is None else a + (b - a) * p[2])
        rows.append((c, *vals))
    return rows


def value_frequencies(df: DataFrame, top: int = 10, counts: DataFrame | None = None) -> DataFrame:
    """Per column, the ``top`` most frequent non-NULL values with counts and table shares.

    Ties are broken by value in the column's own order. The per-column top-k
    filter on ``row_number`` lets Spark cut each partition to k rows per column
    before the shuffle (a partial window group limit).
    """
    cols = df.columns
    total = df.count()
    counts = counts if counts is not None else value_counts(df)
    w = Window.partitionBy("key").orderBy(F.col("count").desc(), F.col("ival").asc_nulls_last(),
                                         F.col("dval").asc_nulls_last(), F.col("sval").asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    order = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "key string, _pos int")
    value = F.coalesce(F.col("ival").cast("string"), F.col("dval").cast("string"), F.col("sval"))
    return (ranked.join(F.broadcast(order), on="key")
            .orderBy("_pos", "rank")
            .select(F.col("key").alias("column"), F.col("rank").cast("int"), value.alias("value"),
                    F.col("count").cast("bigint"), (F.col("count") / F.lit(float(total))).alias("share")))


def histograms(df: DataFrame, bins: int = 50, counts: DataFrame | None = None) -> DataFrame:
    """Equal-width bin counts of the finite values of each numeric column, empty bins included."""
    nums = numeric_columns(df)
    if counts is None:
        long = _long_numeric(df, nums).withColumn("times", F.lit(1))
    else:
        long = counts.where(F.col("key").isin(nums)).select(
            "key", F.coalesce(F.col("ival").cast("double"), F.col("dval")).alias("value"), F.col("count").alias("times"))
    long = long.filter(is_finite("value"))
    ranges = long.groupBy("key").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    nb = F.when(F.col("lo") == F.col("hi"), F.lit(1)).otherwise(F.lit(bins))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    ranges = ranges.withColumn("nb", nb).withColumn("w", w)
    # Ranges hold one row per numeric column, so they are broadcast.
    joined = long.join(F.broadcast(ranges), on="key")
    raw = F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int")
    raw = F.when(F.col("nb") == 1, F.lit(0)).otherwise(raw)
    def lower_of(b: Column) -> Column:
        return F.col("lo") + b.cast("double") * F.col("w")

    adj = (F.when((F.col("nb") > 1) & (F.col("value") < lower_of(F.col("_b"))), F.col("_b") - 1)
           .when((F.col("nb") > 1) & (F.col("value") >= lower_of(F.col("_b") + 1)), F.col("_b") + 1)
           .otherwise(F.col("_b")))
    binned = (joined.withColumn("_b", raw).withColumn("_b", adj)
              .withColumn("bin", F.least(F.greatest(F.col("_b"), F.lit(0)), F.col("nb") - 1)))
    filled = binned.groupBy("key", "bin").agg(F.sum("times").alias("count"))
    grid = ranges.select("key", "lo", "hi", "nb", "w", F.explode(F.sequence(F.lit(0), F.col("nb") - 1)).alias("bin"))
    order = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(nums)], "key string, _pos int")
    lower = F.when(F.col("nb") == 1, F.col("lo")).otherwise(F.col("lo") + F.col("bin").cast("double") * F.col("w"))
    upper = (F.when(F.col("nb") == 1, F.col("hi"))
             .otherwise(F.col("lo") + (F.col("bin") + 1).cast("double") * F.col("w")))
    return (grid.join(filled, on=["key", "bin"], how="left").join(F.broadcast(order), on="key")
            .orderBy("_pos", "bin")
            .select(F.col("key").alias("column"), F.col("bin").cast("int"), lower.alias("lower"),
                    upper.alias("upper"), F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def profile_alerts(profile: DataFrame, types: dict[str, str], cardinality: int = 50, zeros_share: float = 0.1,
                   skew: float = 20.0) -> DataFrame:
    """(column, alert, measure) for each threshold a column's profile crosses."""
    numeric = [c for c, t in types.items() if t in NUMERIC_TYPES]
    is_num = F.col("column").isin(numeric) if numeric else F.lit(False)
    n = F.col("n").cast("double")
    unique = (F.col("distinct") == F.col("n")) & (F.col("missing") == 0)
    checks = [
        ("constant", F.col("distinct") == 1, F.col("distinct").cast("double")),
        ("unique", unique, F.lit(None).cast("double")),
        ("high_cardinality", ~is_num & (F.col("distinct") > cardinality) & ~unique, F.col("distinct").cast("double")),
        ("missing", F.col("missing") > 0, F.col("missing") / n),
        ("zeros", F.coalesce(F.col("zeros") / n > zeros_share, F.lit(False)), F.col("zeros") / n),
        ("skewed", F.coalesce(F.abs(F.col("skewness")) > skew, F.lit(False)), F.col("skewness")),
    ]
    entries = [F.when(cond, F.struct(F.lit(name).alias("alert"), measure.alias("measure")))
               for name, cond, measure in checks]
    return (profile.select("column", F.explode(F.array_compact(F.array(*entries))).alias("a"))
            .select("column", F.col("a.alert").cast("string").alias("alert"),
                    F.col("a.measure").cast("double").alias("measure")))


def _pairs(cols: Sequence[str]) -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]


def correlation_matrix(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Pearson r of every column pair on rows where both are non-NULL and not NaN.

    Each row is exploded into one (pair, a, b) entry per pair it completes, and a
    single grouped aggregation on the pair computes count and co-moments; partial
    aggregation on the map side shuffles one small buffer per pair and task. r is
    NULL when n < 2 or either column is constant on the pair's rows.
    """
    cols = list(cols) if cols is not None else numeric_columns(df, ("tinyint", "smallint", "int", "double",
                                                                    "float", "bigint"))
    pairs = _pairs(cols)
    spark = df.sparkSession
    if not pairs:
        return spark.createDataFrame([], "col_a string, col_b string, r double, n bigint")
    long = _pair_long(df, pairs, "double", lambda x: x.isNotNull() & ~F.isnan(x))
    agg = long.groupBy("pair").agg(F.count(F.lit(1)).alias("n"), safe_corr(F.col("a"), F.col("b")).alias("r"))
    names = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)],
                                  "pair int, col_a string, col_b string")
    ok = (F.col("n") >= 2) & ~F.isnan(F.col("r"))
    return (names.join(F.broadcast(agg), on="pair", how="left").orderBy("pair")
            .select("col_a", "col_b", F.when(ok, F.col("r")).cast("double").alias("r"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def missingness_correlation(df: DataFrame) -> DataFrame:
    """Pearson r of the is-NULL indicators of every pair of partly missing columns (NaN counts as present)."""
    cols = df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    n = df.count()
    partial = [c for c in cols if 0 < counts[c] < n]
    pairs = _pairs(partial)
    if not pairs:
        return df.sparkSession.createDataFrame([], "col_a string, col_b string, r double, n bigint")
    ind = {c: F.col(c).isNull().cast("double") for c in partial}
    wide = df.agg(*[safe_corr(ind[a], ind[b]).alias(f"r{i}") for i, (a, b) in enumerate(pairs)])
    entries = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"r{i}").alias("r"))
               for i, (a, b) in enumerate(pairs)]
    return wide.select(F.inline(F.array(*entries))).select(
        F.col("col_a").cast("string"), F.col("col_b").cast("string"), F.col("r").cast("double"),
        F.lit(n).cast("bigint").alias("n"))


def _pair_long(df: DataFrame, pairs: Sequence[tuple[str, str]], cast: str, complete) -> DataFrame:
    """(pair, a, b) rows for every pair on the rows where ``complete`` holds for both values."""
    entries = []
    for i, (a, b) in enumerate(pairs):
        va, vb = F.col(a).cast(cast), F.col(b).cast(cast)
        entries.append(F.when(complete(va) & complete(vb),
                              F.struct(F.lit(i).alias("pair"), va.alias("a"), vb.alias("b"))))
    return df.select(F.explode(F.array_compact(F.array(*entries))).alias("e")).select("e.pair", "e.a", "e.b")


def _average_ranks(long: DataFrame, value: str) -> DataFrame:
    """Average 1-based rank of each (pair, value) among the pair's rows, ties sharing their mean rank."""
    pos = with_global_position(long.select("pair", value), [F.col("pair"), F.col(value)], "_p")
    starts = pos.groupBy("pair").agg(F.min("_p").alias("_start"))
    spans = pos.groupBy("pair", value).agg(F.min("_p").alias("_lo"), F.max("_p").alias("_hi"))
    return (spans.join(starts, on="pair")
            .select("pair", value, ((F.col("_lo") + F.col("_hi")) / 2.0 - F.col("_start") + 1.0)
                    .alias(f"rank_{value}")))


def _rank_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per input row with each listed column replaced by its average rank over all rows.

    Every column is ranked once (a distributed sort of rows × columns) rather than
    once per pair; rows are identified by an id fixed by a checkpoint, and the
    ranks are pivoted back to one row per input row.
    """
    ss.checkpoint_dir(df.sparkSession)
    base = df.select(*cols).withColumn("_rid", F.monotonically_increasing_id()).checkpoint()
    entries = [F.struct(F.lit(i).alias("pair"), F.col(c).cast("double").alias("a")) for i, c in enumerate(cols)]
    long = base.select("_rid", F.inline(F.array(*entries)))
    ranks = _average_ranks(long.select("pair", "a"), "a")
    ranked = long.join(ranks, on=["pair", "a"])
    wide = ranked.groupBy("_rid").pivot("pair", list(range(len(cols)))).agg(F.first("rank_a"))
    return wide.select(*[F.col(str(i)).alias(c) for i, c in enumerate(cols)])


def spearman_correlation(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Spearman r of every numeric column pair on rows where both are non-NULL and not NaN.

    Ranks are average ranks over the pair's complete rows. For columns without
    NULL or NaN those rows are all rows, so such columns are ranked once and their
    pairs reduce to a Pearson matrix of the rank table; only pairs involving a
    column with gaps are ranked per pair. All ranking uses distributed sorts, never
    a single-task window.
    """
    cols = list(cols) if cols is not None else numeric_columns(df, ("tinyint", "smallint", "int", "double",
                                                                    "float", "bigint"))
    pairs = _pairs(cols)
    spark = df.sparkSession
    if not pairs:
        return spark.createDataFrame([], "col_a string, col_b string, r double, n bigint")
    gaps = df.agg(*[F.count_if(F.col(c).isNull() | F.isnan(F.col(c).cast("double"))).alias(c)
                    for c in cols]).first()
    full = [c for c in cols if gaps[c] == 0]
    parts = []
    if len(full) >= 2:
        parts.append(correlation_matrix(_rank_table(df, full), full))
    partial = [p for p in pairs if not (p[0] in full and p[1] in full)]
    if partial:
        long = _pair_long(df, partial, "double", lambda x: x.isNotNull() & ~F.isnan(x))
        ra = _average_ranks(long, "a")
        rb = _average_ranks(long, "b")
        ranked = long.join(ra, on=["pair", "a"]).join(rb, on=["pair", "b"])
        agg = ranked.groupBy("pair").agg(F.count(F.lit(1)).alias("n"),
                                         safe_corr(F.col("rank_a"), F.col("rank_b")).alias("r"))
        local = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(partial)],
                                      "pair int, col_a string, col_b string")
        ok = F.col("n") >= 2
        parts.append(local.join(agg, on="pair", how="left").select(
            "col_a", "col_b", F.when(ok & ~F.isnan(F.col("r")), F.col("r")).alias("r"), "n"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    names = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "pair int, col_a string, col_b string")
    return (names.join(found, on=["col_a", "col_b"], how="left").orderBy("pair")
            .select("col_a", "col_b", F.col("r").cast("double"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def _yates_empty_cells(rows_m: DataFrame, cols_m: DataFrame, sizes: DataFrame, obs: DataFrame) -> DataFrame:
    """Yates' contribution of the empty cells of every 2 x 2 table: at most four cells per pair."""
    small = sizes.filter((F.col("r") == 2) & (F.col("k") == 2)).select("pair", "n")
    grid = (rows_m.join(small, on="pair").join(cols_m, on="pair")
            .join(obs, on=["pair", "a", "b"], how="left_anti"))
    e = F.col("ra").cast("double") * F.col("cb") / F.col("n")
    return grid.groupBy("pair").agg(F.sum(F.pow(F.greatest(e - 0.5, F.lit(0.0)), 2) / e).alias("yates_empty"))


def cramers_v(df: DataFrame, cols: Sequence[str] | None = None, min_levels: int = 2,
              max_levels: int = 100) -> DataFrame:
    """Bias-corrected Cramér's V of every pair of text columns with 2..100 distinct values.

    Contingency counts come from one grouped aggregation over (pair, a, b); the
    full r × k grid (at most 100 × 100 cells per pair) is built from the
    marginals so empty cells count in χ². Yates' correction applies to 2 × 2.
    """
    spark = df.sparkSession
    candidates = list(cols) if cols is not None else text_columns(df)
    if candidates:
        levels = df.agg(*[F.count_distinct(c).alias(c) for c in candidates]).first()
        candidates = [c for c in candidates if min_levels <= levels[c] <= max_levels]
    pairs = _pairs(candidates)
    if not pairs:
        return spark.createDataFrame([], "col_a string, col_b string, v double, n bigint")
    long = _pair_long(df, pairs, "string", lambda x: x.isNotNull())
    obs = long.groupBy("pair", "a", "b").agg(F.count(F.lit(1)).alias("o"))
    rows_m = obs.groupBy("pair", "a").agg(F.sum("o").alias("ra"))
    cols_m = obs.groupBy("pair", "b").agg(F.sum("o").alias("cb"))
    sizes = obs.groupBy("pair").agg(F.sum("o").alias("n"), F.count_distinct("a").alias("r"),
                                    F.count_distinct("b").alias("k"))
    cells = obs.join(rows_m, on=["pair", "a"]).join(cols_m, on=["pair", "b"]).join(sizes, on="pair")
    e = F.col("ra").cast("double") * F.col("cb") / F.col("n")
    diff = F.abs(F.col("o") - e)
    # Without the correction, empty cells add their expected counts, which sum to n minus
    # those of the observed cells: chi2 = n + sum over observed cells of ((o - e)^2 / e - e).
    plain = diff * diff / e - e
    # With Yates' correction on a 2 x 2 table an empty cell adds max(e - 0.5, 0)^2 / e; the
    # four cells' expected counts come from the two row and two column totals.
    yates_obs = F.pow(F.greatest(diff - 0.5, F.lit(0.0)), 2) / e
    sums = cells.groupBy("pair").agg(F.sum(plain).alias("plain"), F.sum(yates_obs).alias("yates_obs"),
                                     F.first("n").alias("n"), F.first("r").alias("r"), F.first("k").alias("k"))
    two_by_two = _yates_empty_cells(rows_m, cols_m, sizes, obs)
    chi = (sums.join(two_by_two, on="pair", how="left")
           .select("pair", "n", "r", "k",
                   F.when((F.col("r") == 2) & (F.col("k") == 2),
                          F.col("yates_obs") + F.coalesce(F.col("yates_empty"), F.lit(0.0)))
                   .otherwise(F.col("plain") + F.col("n")).alias("chi2")))
    n, r, k = F.col("n").cast("double"), F.col("r").cast("double"), F.col("k").cast("double")
    phi2 = F.col("chi2") / n
    phi2c = F.greatest(F.lit(0.0), phi2 - (k - 1) * (r - 1) / (n - 1))
    rc = r - (r - 1) * (r - 1) / (n - 1)
    kc = k - (k - 1) * (k - 1) / (n - 1)
    denom = F.least(kc - 1, rc - 1)
    v = F.when((n > 1) & (denom > 0), F.sqrt(phi2c / denom))
    names = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "pair int, col_a string, col_b string")
    return (names.join(chi.select("pair", v.alias("v"), "n"), on="pair", how="left").orderBy("pair")
            .select("col_a", "col_b", F.col("v").cast("double"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))
