"""Jobs without reference SQL, checked against plain-Python computations over the same tables."""

from __future__ import annotations

import hashlib
import json
import math
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from conftest import sf_dir
from spreadline.functions.selection import nearest_rank
from spreadline.plans import jobs
from spreadline.presets import football as fb

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def _python_reasons(body: str) -> list[str]:
    try:
        obj = json.loads(body)
    except ValueError:
        return ["malformed_json"]
    if not isinstance(obj, dict):
        return ["malformed_json"]
    out = []
    for team in ("home_team", "away_team"):
        if not isinstance(obj.get(team), str):
            out.append(f"{team}_missing")
    for name in ("game_id", "location"):
        if obj.get(name) is not None and not isinstance(obj[name], str):
            out.append(f"{name}_invalid")
    spread = obj.get("spread")
    value = None
    if spread is not None:
        if isinstance(spread, bool) or not (isinstance(spread, (int, float))
                                            or (isinstance(spread, str) and DECIMAL.match(spread))):
            out.append("spread_invalid")
        else:
            value = float(spread)
    if value is not None and (math.isnan(value) or value < -50 or value > 50):
        out.append("spread_out_of_range")
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validate_requests_matches_python_json(spark, scale):
    folder = sf_dir(scale)
    table = pq.read_table(f"{folder}/requests.parquet").to_pylist()
    expected = sorted((r["request_id"], r["received_at"], not _python_reasons(r["body"]),
                       tuple(_python_reasons(r["body"]))) for r in table)
    got = sorted((r["request_id"], r["received_at"], r["valid"], tuple(r["reasons"]))
                 for r in jobs.validate_requests(spark, folder).collect())
    assert got == expected


def test_request_features_match_python(spark):
    folder = sf_dir("sf0.01")
    table = pq.read_table(f"{folder}/requests.parquet").to_pylist()
    expected = []
    for r in table:
        if _python_reasons(r["body"]):
            continue
        team = json.loads(r["body"])["home_team"]
        expected.append((r["request_id"], float(int(hashlib.md5(team.encode("utf-8")).hexdigest()[:8], 16) % 1000)))
    got = [(r["request_id"], r["posteam_id"]) for r in jobs.request_features_2025(spark, folder).collect()]
    assert sorted(got) == sorted(expected)


def test_table_info_matches_arrow(spark):
    folder = sf_dir("odd")
    table = pq.read_table(f"{folder}/plays.parquet")
    rows = {r["column"]: r for r in jobs.table_info(spark, folder).collect()}
    assert list(rows) == table.column_names
    for i, name in enumerate(table.column_names):
        assert rows[name]["position"] == i and rows[name]["nulls"] == table.column(name).null_count
        assert rows[name]["n_rows"] == table.num_rows and rows[name]["n_cols"] == table.num_columns


def test_approx_bounds_within_rank_tolerance(spark):
    folder = sf_dir("sf0.01")
    train = jobs.features(spark, folder).filter("season_year < 2024").toPandas()
    approx = {r["column"]: r for r in jobs.approx_winsor_bounds(spark, folder).collect()}
    exact = {r["column"]: r for r in jobs.winsor_bounds(spark, folder).collect()}
    for c in fb.WINSOR_COLUMNS:
        values = np.sort(train[c].dropna().to_numpy(dtype=float))
        n = len(values)
        for side, q in (("lower_bound", fb.WINSOR_LOWER), ("upper_bound", fb.WINSOR_UPPER)):
            target = nearest_rank(n, q)
            assert exact[c][side] == values[target]
            v = approx[c][side]
            positions = np.nonzero(values == v)[0]
            assert len(positions) and min(abs(positions - target)) <= 0.001 * n


def test_profile_alerts_follow_profile(spark):
    folder = sf_dir("sf0.001")
    prof = {r["column"]: r for r in jobs.profile_columns(spark, folder).collect()}
    got = {(r["column"], r["alert"]) for r in jobs.profile_alerts(spark, folder).collect()}
    types = {f.name: f.dataType.simpleString() for f in jobs.plays(spark, folder).schema.fields}
    expected = set()
    for c, p in prof.items():
        unique = p["distinct"] == p["n"] and p["missing"] == 0
        if p["distinct"] == 1:
            expected.add((c, "constant"))
        if unique:
            expected.add((c, "unique"))
        if types[c] not in ("int", "bigint", "double") and p["distinct"] > 50 and not unique:
            expected.add((c, "high_cardinality"))
        if p["missing"] > 0:
            expected.add((c, "missing"))
        if p["zeros"] is not None and p["zeros"] / p["n"] > 0.1:
            expected.add((c, "zeros"))
        if p["skewness"] is not None and abs(p["skewness"]) > 20:
            expected.add((c, "skewed"))
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_spearman_job_matches_pandas(spark, scale):
    folder = sf_dir(scale)
    feats = jobs.features(spark, folder).toPandas()
    got = {(r["col_a"], r["col_b"]): r for r in jobs.spearman_correlation(spark, folder).collect()}
    numeric = [c for c, t in fb.FEATURE_COLUMNS.items() if t in ("int", "double")]
    assert len(got) == len(numeric) * (len(numeric) - 1) // 2
    for i, a in enumerate(numeric):
        for b in numeric[i + 1:]:
            both = feats[[a, b]].astype(float).dropna()
            r = got[(a, b)]
            assert r["n"] == len(both)
            if len(both) >= 2 and both[a].nunique() > 1 and both[b].nunique() > 1:
                ranks = both.rank()
                assert r["r"] == pytest.approx(ranks[a].corr(ranks[b]), rel=1e-9, abs=1e-12)
            else:
                assert r["r"] is None


def _plays_pandas(folder):
    return pq.read_table(f"{folder}/plays.parquet").to_pandas()


def test_value_frequencies_on_plays(spark):
    folder = sf_dir("sf0.001")
    pdf = _plays_pandas(folder)
    got = {}
    for r in jobs.value_frequencies(spark, folder).collect():
        got.setdefault(r["column"], []).append((r["rank"], r["count"]))
    for c in ["posteam", "play_type", "week", "epa", "roof"]:
        counts = sorted(pdf[c].dropna().value_counts().tolist(), reverse=True)[:10]
        assert [n for _, n in sorted(got[c])] == counts
        assert [k for k, _ in sorted(got[c])] == list(range(1, len(counts) + 1))


def test_histograms_on_plays(spark):
    folder = sf_dir("sf0.001")
    pdf = _plays_pandas(folder)
    rows = {}
    for r in jobs.histograms(spark, folder).collect():
        rows.setdefault(r["column"], []).append(r)
    for c in ["epa", "yards_gained", "temp", "play_id"]:
        v = pdf[c].dropna().to_numpy(dtype=float)
        v = v[np.isfinite(v)]
        got = sorted(rows[c], key=lambda r: r["bin"])
        assert sum(r["count"] for r in got) == len(v) and len(got) == 50
        assert got[0]["lower"] == v.min() and got[-1]["upper"] == pytest.approx(v.max())


def test_pearson_and_missingness_on_features(spark):
    folder = sf_dir("odd")
    feats = jobs.features(spark, folder).toPandas()
    numeric = [c for c, t in fb.FEATURE_COLUMNS.items() if t in ("int", "double")]
    got = {(r["col_a"], r["col_b"]): r for r in jobs.correlation_matrix(spark, folder).collect()}
    for i, a in enumerate(numeric):
        for b in numeric[i + 1:]:
            both = feats[[a, b]].astype(float).dropna()
            assert got[(a, b)]["n"] == len(both)
            if len(both) >= 2 and both[a].std() > 0 and both[b].std() > 0:
                assert got[(a, b)]["r"] == pytest.approx(both[a].corr(both[b]), rel=1e-9, abs=1e-12)
    miss = {(r["col_a"], r["col_b"]): r["r"] for r in jobs.missingness_correlation(spark, folder).collect()}
    isnull = feats.isna()
    partial = [c for c in feats.columns if 0 < isnull[c].sum() < len(feats)]
    for (a, b), r in miss.items():
        assert a in partial and b in partial
        expected = np.corrcoef(isnull[a].astype(float), isnull[b].astype(float))[0, 1]
        assert r == pytest.approx(expected, rel=1e-9, abs=1e-12)


def test_profile_columns_on_plays(spark):
    folder = sf_dir("sf0.001")
    pdf = _plays_pandas(folder)
    prof = {r["column"]: r for r in jobs.profile_columns(spark, folder).collect()}
    for c in ["epa", "yards_gained", "temp", "wind", "play_id", "penalty_yards"]:
        s = pdf[c].astype(float)
        finite = s[np.isfinite(s)]
        r = prof[c]
        assert r["n"] == len(pdf) and r["missing"] == int(pdf[c].isna().sum())
        assert r["distinct"] == pdf[c].dropna().nunique()
        assert r["mean"] == pytest.approx(finite.mean(), rel=1e-9)
        assert r["std"] == pytest.approx(finite.std(ddof=1), rel=1e-9)
        assert r["skewness"] == pytest.approx(finite.skew(), rel=1e-6)
        assert r["kurtosis"] == pytest.approx(finite.kurt(), rel=1e-6)
        for name, q in ((n, q) for n, q in (("p05", 5), ("p50", 50), ("p95", 95))):
            assert r[name] == pytest.approx(np.percentile(finite.to_numpy(), q), rel=1e-12)
