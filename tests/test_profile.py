"""Profiles and association matrices against brute-force pandas/NumPy computations on built tables."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest

from spreadline.operators import profile as pf


def _table(spark, n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        x = rnd.choice([rnd.gauss(5, 2), 0.0, -0.0, None, float("nan"), float("inf"), float(rnd.randint(0, 4))])
        y = None if i % 11 == 0 else rnd.gauss(0, 1) + (x if isinstance(x, float) and math.isfinite(x) else 0)
        k = rnd.choice(["a", "b", "c", None])
        m = rnd.choice(["u", "v"])
        rows.append((i, x, y, k, m, rnd.randint(0, 3)))
    return spark.createDataFrame(rows, "id bigint, x double, y double, k string, m string, z int")


def test_profile_columns_exact_matches_pandas(spark):
    df = _table(spark)
    pdf = df.toPandas()
    prof = {r["column"]: r for r in pf.profile_columns(df).collect()}
    for c in ["x", "y", "z"]:
        s = pdf[c].astype(float)
        r = prof[c]
        assert r["missing"] == df.filter(df[c].isNull()).count()
        finite = s[np.isfinite(s.to_numpy(dtype=float))]
        assert r["min"] == finite.min() and r["max"] == finite.max()
        assert r["mean"] == pytest.approx(finite.mean(), rel=1e-12)
        assert r["std"] == pytest.approx(finite.std(ddof=1), rel=1e-9)
        assert r["skewness"] == pytest.approx(finite.skew(), rel=1e-9)
        assert r["kurtosis"] == pytest.approx(finite.kurt(), rel=1e-9)
        for name, q in pf.PROFILE_QUANTILES:
            assert r[name] == pytest.approx(np.percentile(finite.to_numpy(), q * 100), rel=1e-12)
    assert prof["x"]["infinite"] == int(np.isinf(pdf["x"].to_numpy(dtype=float)).sum())
    assert prof["x"]["zeros"] == int((pdf["x"] == 0).sum())
    assert prof["k"]["distinct"] == 3 and prof["k"]["mean"] is None
    assert prof["m"]["missing"] == 0 and prof["id"]["distinct"] == 400


def test_profile_counts_nan_as_present_and_one_value(spark):
    df = spark.createDataFrame([(float("nan"),), (float("nan"),), (None,), (0.0,), (-0.0,)], "x double")
    r = pf.profile_columns(df).first()
    assert (r["n"], r["missing"], r["count"], r["distinct"], r["zeros"]) == (5, 1, 4, 2, 2)


def test_approximate_profile_within_tolerance(spark):
    df = spark.range(0, 20000).selectExpr("cast(id * 37 % 20000 as double) as v", "cast(id % 700 as string) as t")
    exact = {r["column"]: r for r in pf.profile_columns(df).collect()}
    approx = {r["column"]: r for r in pf.profile_columns(df, exact=False).collect()}
    for c in ("v", "t"):
        assert abs(approx[c]["distinct"] - exact[c]["distinct"]) <= 0.05 * exact[c]["distinct"]
    values = np.sort(np.arange(20000, dtype=float))
    m = len(values)
    for name, q in pf.PROFILE_QUANTILES:
        rank = np.searchsorted(values, approx["v"][name])
        assert abs(rank - q * (m - 1)) <= 0.01 * m
    assert approx["v"]["mean"] == pytest.approx(exact["v"]["mean"], rel=1e-9)


def test_histograms_brute_force(spark):
    df = _table(spark)
    vals = df.toPandas()["y"].to_numpy(dtype=float)
    vals = vals[np.isfinite(vals)]
    bins = 7
    got = [r for r in pf.histograms(df, bins).collect() if r["column"] == "y"]
    lo, hi = vals.min(), vals.max()
    w = (hi - lo) / bins
    expect = [0] * bins
    for v in vals:
        i = min(int(math.floor((v - lo) / w)), bins - 1)
        if v < lo + i * w:
            i -= 1
        elif i + 1 < bins and v >= lo + (i + 1) * w:
            i += 1
        expect[i] += 1
    assert [r["count"] for r in got] == expect and sum(expect) == len(vals)
    const = spark.createDataFrame([(2.0,), (2.0,), (None,)], "c double")
    rows = pf.histograms(const, 5).collect()
    assert [(r["bin"], r["lower"], r["upper"], r["count"]) for r in rows] == [(0, 2.0, 2.0, 2)]


def test_value_frequencies_brute_force(spark):
    df = _table(spark)
    pdf = df.toPandas()
    got = [r for r in pf.value_frequencies(df, 3).collect() if r["column"] == "z"]
    counts = pdf["z"].value_counts()
    expect = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    assert [(int(r["value"]), r["count"]) for r in got] == [(int(k), int(v)) for k, v in expect]
    assert [r["rank"] for r in got] == [1, 2, 3]
    assert got[0]["share"] == pytest.approx(expect[0][1] / len(pdf))


def test_pearson_and_spearman_pairwise(spark):
    df = _table(spark).drop("k", "m")
    pdf = df.toPandas().astype(float)
    pear = {(r["col_a"], r["col_b"]): r for r in pf.correlation_matrix(df).collect()}
    spear = {(r["col_a"], r["col_b"]): r for r in pf.spearman_correlation(df).collect()}
    cols = list(pdf.columns)
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            both = pdf[[a, b]].dropna()
            r = pear[(a, b)]
            assert r["n"] == len(both)
            if np.isfinite(both.to_numpy()).all():
                assert r["r"] == pytest.approx(both[a].corr(both[b]), rel=1e-9)
            ranks = pdf[[a, b]].dropna().rank()
            expect_s = ranks[a].corr(ranks[b])
            assert spear[(a, b)]["r"] == pytest.approx(expect_s, rel=1e-9)


def test_pearson_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, None)], "a double, b double")
    r = pf.correlation_matrix(df).first()
    assert r["r"] is None and r["n"] == 2


def test_missingness_correlation(spark):
    df = spark.createDataFrame([(None, 1.0, 1), (2.0, None, 1), (None, None, 1), (float("nan"), 3.0, 1)],
                               "a double, b double, c int")
    rows = pf.missingness_correlation(df).collect()
    a = np.array([1, 0, 1, 0], dtype=float)
    b = np.array([0, 1, 1, 0], dtype=float)
    assert [(r["col_a"], r["col_b"]) for r in rows] == [("a", "b")]
    assert rows[0]["r"] == pytest.approx(np.corrcoef(a, b)[0, 1]) and rows[0]["n"] == 4


def _cramers_v(x, y):
    table = pd.crosstab(x, y).to_numpy(dtype=float)
    n = table.sum()
    expected = np.outer(table.sum(1), table.sum(0)) / n
    r, k = table.shape
    if r == 2 and k == 2:
        diff = np.maximum(np.abs(table - expected) - 0.5, 0)
        chi2 = (diff ** 2 / expected).sum()
    else:
        chi2 = ((table - expected) ** 2 / expected).sum()
    phi2 = max(0.0, chi2 / n - (k - 1) * (r - 1) / (n - 1))
    rc = r - (r - 1) ** 2 / (n - 1)
    kc = k - (k - 1) ** 2 / (n - 1)
    d = min(kc - 1, rc - 1)
    return math.sqrt(phi2 / d) if d > 0 else None


def test_cramers_v_brute_force(spark):
    df = _table(spark, n=300, seed=9).select("k", "m")
    pdf = df.toPandas().dropna()
    got = pf.cramers_v(df).first()
    assert (got["col_a"], got["col_b"]) == ("k", "m") and got["n"] == len(pdf)
    assert got["v"] == pytest.approx(_cramers_v(pdf["k"], pdf["m"]), rel=1e-9, abs=1e-12)


def test_duplicates_exact_with_nan_and_null(spark):
    # Made-up rows: two exact copies with NaN and NULL, one near copy that differs in one column.
    rows = [("g", 1, float("nan"), None), ("g", 1, float("nan"), None), ("g", 1, float("nan"), "x"),
            ("g", 2, 0.0, "y"), ("g", 2, -0.0, "y")]
    df = spark.createDataFrame(rows, "game_id string, play_id bigint, v double, t string")
    got = sorted((r["play_id"], r["copies"]) for r in pf.duplicate_rows(df, ["game_id", "play_id"]).collect())
    assert got == [(1, 2), (2, 2)]


def test_table_info(spark):
    df = spark.createDataFrame([(1, None), (2, "a")], "a int, b string")
    rows = pf.table_info(df).collect()
    assert [(r["column"], r["position"], r["dtype"], r["nulls"], r["n_rows"], r["n_cols"]) for r in rows] == [
        ("a", 0, "int", 0, 2, 2), ("b", 1, "string", 1, 2, 2)]


def test_alerts(spark):
    df = spark.createDataFrame([(1, 0.0, "a", None), (1, 0.0, "b", 1.0), (1, 5.0, "c", 2.0)],
                               "c int, z double, u string, m double")
    prof = pf.profile_columns(df)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    got = {(r["column"], r["alert"]) for r in pf.profile_alerts(prof, types, cardinality=2).collect()}
    assert ("c", "constant") in got and ("u", "unique") in got and ("m", "missing") in got
    assert ("z", "zeros") in got and ("u", "high_cardinality") not in got


def test_cramers_v_two_by_two_with_empty_cell(spark):
    # A 2 x 2 table with one empty cell takes the corrected statistic over all four cells.
    rows = [("a", "u")] * 7 + [("a", "v")] * 3 + [("b", "u")] * 5
    df = spark.createDataFrame(rows, "k string, m string")
    pdf = df.toPandas()
    got = pf.cramers_v(df).first()
    assert got["n"] == 15
    expected = _cramers_v(pdf["k"], pdf["m"])
    if expected is None:
        assert got["v"] is None
    else:
        assert got["v"] == pytest.approx(expected, rel=1e-9, abs=1e-12)


def test_cramers_v_sparse_table(spark):
    rows = [("a", "u"), ("a", "u"), ("b", "v"), ("c", "w"), ("c", "w"), ("a", "w"), ("b", "u")]
    df = spark.createDataFrame(rows * 3, "k string, m string")
    pdf = df.toPandas()
    got = pf.cramers_v(df).first()
    assert got["v"] == pytest.approx(_cramers_v(pdf["k"], pdf["m"]), rel=1e-9)


def test_profiles_of_values_counted_before_equal_those_of_rows(spark):
    df = _table(spark)
    counts = pf.value_counts(df)
    for run in (pf.profile_columns, pf.value_frequencies, pf.histograms):
        assert [str(r) for r in run(df, counts=counts).collect()] == [str(r) for r in run(df).collect()]
