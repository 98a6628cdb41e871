"""Reusable column expressions and small DataFrame helpers."""

from spreadline.functions.exprs import (
    clip,
    exact_flag,
    is_finite,
    md5_bucket,
    safe_corr,
    safe_ratio,
    zero_sum,
)

__all__ = ["clip", "exact_flag", "is_finite", "md5_bucket", "safe_corr", "safe_ratio", "zero_sum"]
