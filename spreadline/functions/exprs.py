"""Column expressions shared by the operators. All are JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True for a value that is neither NULL, NaN nor infinite."""
    x = col_(c).cast("double")
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def zero_sum(c: str | Column) -> Column:
    """Sum that is 0 (not NULL) when every value is NULL."""
    return F.coalesce(F.sum(col_(c)), F.lit(0.0))


def safe_ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """num / den when den > 0, else ``default``. Never divides by zero under ANSI."""
    fallback = F.lit(default).cast("double") if default is not None else F.lit(None).cast("double")
    return F.when(den > 0, num / den).otherwise(fallback)


def exact_flag(c: str | Column, value: str) -> Column:
    """1 when the text equals ``value`` exactly, 0 for another non-NULL value, NULL for NULL."""
    return (col_(c) == F.lit(value)).cast("tinyint")


def clip(c: str | Column, lower: float | None, upper: float | None, dtype: str) -> Column:
    """Clip to [lower, upper]; NULL and NaN pass through, a NULL bound clips nothing.

    The result keeps ``dtype``.
    """
    x = col_(c)
    out = x
    if upper is not None:
        out = F.when(x.isNotNull() & ~F.isnan(x.cast("double")) & (x.cast("double") > F.lit(float(upper))),
                     F.lit(upper).cast(dtype)).otherwise(out)
    if lower is not None:
        out = F.when(x.isNotNull() & ~F.isnan(x.cast("double")) & (x.cast("double") < F.lit(float(lower))),
                     F.lit(lower).cast(dtype)).otherwise(out)
    return out.cast(dtype)


def md5_bucket(c: str | Column, buckets: int) -> Column:
    """Stable bucket of a text: the first 8 hex digits of its MD5, as an unsigned number, mod ``buckets``.

    NULL text gives bucket 0.
    """
    digits = F.substring(F.md5(F.encode(col_(c), "UTF-8")), 1, 8)
    value = F.conv(digits, 16, 10).cast("bigint")
    return F.coalesce(F.pmod(value, F.lit(buckets)), F.lit(0)).cast("bigint")


def safe_corr(a: Column, b: Column) -> Column:
    """Pearson correlation aggregate over rows where both are non-NULL; NULL when either is constant.

    Spark's ``corr`` divides by zero on a constant column, which fails under ANSI
    mode; the co-moments here are combined with ``try_divide`` instead.
    """
    both = a.isNotNull() & b.isNotNull()
    x, y = F.when(both, a.cast("double")), F.when(both, b.cast("double"))
    return F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
