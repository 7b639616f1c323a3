"""Duration and step-count buckets and the ratio arithmetic of the report.

Bounds are inclusive integers.  Labels and bounds are the report's published
bucket definitions; they are data, so callers may pass their own lists.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Duration buckets in seconds: (label, lowest, highest or None for open-ended).
VISIT_BUCKETS = [
    ("1s_3s", 1, 3),
    ("4s_6s", 4, 6),
    ("7s_9s", 7, 9),
    ("10s_30s", 10, 30),
    ("30s_60s", 31, 60),
    ("1m_3m", 61, 180),
    ("3m_10m", 181, 600),
    ("10m_30m", 601, 1800),
    ("30m", 1801, None),
]

# Step-count buckets in actions: (label, lowest, highest or None for open-ended).
STEP_BUCKETS = [
    ("1_3", 1, 3),
    ("4_6", 4, 6),
    ("7_9", 7, 9),
    ("10_30", 10, 30),
    ("30_60", 31, 60),
    ("60", 61, None),
]

VISIT_DIMENSION = "visit_length"
STEP_DIMENSION = "step_length"


def in_bucket(value: Column, low: int, high: int | None) -> Column:
    """Whether ``value`` lies in the inclusive bucket; null never does."""
    if high is None:
        return value >= F.lit(low)
    return value.between(F.lit(low), F.lit(high))


def bucket_label(value: Column, buckets: list) -> Column:
    """The label of the bucket holding ``value``, or null when none does."""
    expr = None
    for label, low, high in buckets:
        cond = in_bucket(value, low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def count_columns(visit_buckets: list = VISIT_BUCKETS, step_buckets: list = STEP_BUCKETS) -> list[str]:
    """Names of the fifteen bucket count columns, in report order."""
    return ([f"{VISIT_DIMENSION}_{b[0]}" for b in visit_buckets]
            + [f"{STEP_DIMENSION}_{b[0]}" for b in step_buckets])


def ratio_columns(visit_buckets: list = VISIT_BUCKETS, step_buckets: list = STEP_BUCKETS) -> list[str]:
    """Names of the fifteen ratio columns, in report order."""
    return [f"{c}_ratio" for c in count_columns(visit_buckets, step_buckets)]


def bucket_count_aggs(visit_col: Column, step_col: Column,
                      visit_buckets: list = VISIT_BUCKETS, step_buckets: list = STEP_BUCKETS) -> list[Column]:
    """One ``count_if`` aggregate per bucket, named as ``count_columns``."""
    aggs = [F.count_if(in_bucket(visit_col, lo, hi)).alias(f"{VISIT_DIMENSION}_{label}")
            for label, lo, hi in visit_buckets]
    aggs += [F.count_if(in_bucket(step_col, lo, hi)).alias(f"{STEP_DIMENSION}_{label}")
             for label, lo, hi in step_buckets]
    return aggs


def half_up_ratio(n: str, d: str) -> Column:
    """Column ``n`` over column ``d`` rounded half-up to two decimals, exactly.

    ``(200n + d) div (2d) / 100`` in integer arithmetic: 29/200 gives 0.15,
    3/200 gives 0.02 and 1/8 gives 0.13.  Null when ``d`` is 0.
    """
    return F.expr(f"CAST((200 * `{n}` + `{d}`) div (2 * nullif(`{d}`, 0)) AS DOUBLE) / 100")
