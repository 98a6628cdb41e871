"""Data contracts: declared column types plus named value rules.

File sources do not enforce nullability or value ranges, so a contract is checked
in two parts: the schema (names and types, which fail fast on the driver) and the
value rules, which run as one aggregation over the data and report a count of
breaking rows per rule. Nothing is collected but the counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ContractError(ValueError):
    """A table does not meet its declared contract."""


def check_columns(df: DataFrame, declared: Mapping[str, str], what: str = "table") -> None:
    """Fail when a declared column is missing or has another type. Extra columns are allowed."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    problems = []
    for name, dtype in declared.items():
        if name not in actual:
            problems.append(f"missing column {name!r}")
        elif actual[name] != dtype:
            problems.append(f"column {name!r} is {actual[name]}, expected {dtype}")
    if problems:
        raise ContractError(f"{what} breaks its contract: " + "; ".join(problems))


def rule_breaks(column: str, rule: str, arg) -> Column:
    """Boolean column: this row breaks the rule. NULL never breaks 'range' or 'isin'."""
    c = F.col(column)
    if rule == "not_null":
        return c.isNull()
    if rule == "range":
        lo, hi = arg
        x = c.cast("double")
        return c.isNotNull() & (F.isnan(x) | (x < F.lit(float(lo))) | (x > F.lit(float(hi))))
    if rule == "isin":
        return c.isNotNull() & ~c.isin(*arg)
    raise ValueError(f"unknown rule {rule!r}")


def count_violations(df: DataFrame, rules: Sequence[tuple[str, str, object]]) -> DataFrame:
    """One row per rule: (column, rule, violations). Zero counts are kept.

    All rules are evaluated in a single pass with partial aggregation, so the
    cost is one scan of the referenced columns whatever the number of rules.
    """
    aggs = [F.count_if(rule_breaks(c, r, a)).alias(f"v{i}") for i, (c, r, a) in enumerate(rules)]
    counts = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column"), F.lit(r).alias("rule"), F.col(f"v{i}").alias("violations"))
               for i, (c, r, _) in enumerate(rules)]
    return counts.select(F.inline(F.array(*entries))).select(
        F.col("column").cast("string"), F.col("rule").cast("string"), F.col("violations").cast("bigint"))


def not_null_rules(columns: Iterable[str]) -> list[tuple[str, str, None]]:
    return [(c, "not_null", None) for c in columns]


def validate(
    df: DataFrame,
    declared: Mapping[str, str],
    rules: Sequence[tuple[str, str, object]],
    strict: bool = False,
    what: str = "table",
) -> DataFrame:
    """Check names and types (fail fast), then count rule violations.

    With ``strict`` the call fails when any count is above zero; otherwise the
    counts are returned for the caller to report.
    """
    check_columns(df, declared, what)
    report = count_violations(df, rules)
    if strict:
        bad = report.filter(F.col("violations") > 0).collect()
        if bad:
            detail = ", ".join(f"{r['column']}:{r['rule']}={r['violations']}" for r in bad)
            raise ContractError(f"{what} breaks value rules: {detail}")
    return report
