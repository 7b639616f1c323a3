"""Counting selected sessions into buckets and turning counts into ratios.

All counts of one report come from a single aggregate: ``count`` plus one
``count_if`` per bucket.  Spark computes them partially on every partition
and merges the partial rows, so the counts are pure aggregates that do not
depend on partitioning or recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.functions.buckets import (
    STEP_BUCKETS, STEP_DIMENSION, VISIT_BUCKETS, VISIT_DIMENSION, bucket_count_aggs, count_columns,
    half_up_ratio, ratio_columns,
)

COUNTER_COLUMNS = ["session_count"] + count_columns()


def counter_aggs() -> list:
    """The sixteen counter aggregates over session rows (``visit_length``, ``step_length``)."""
    return [F.count(F.lit(1)).alias("session_count")] + bucket_count_aggs(F.col("visit_length"),
                                                                          F.col("step_length"))


def session_counters(selected: DataFrame, task_id=None) -> DataFrame:
    """One row: the session count and the fifteen bucket counts of ``selected`` session rows.

    A global aggregate returns its row even over no input, so an empty
    selection gives zeros.
    """
    out = selected.agg(*counter_aggs())
    if task_id is not None:
        out = out.select(F.lit(int(task_id)).cast("bigint").alias("task_id"), *COUNTER_COLUMNS)
    return out


def counters_by_task(selected: DataFrame) -> DataFrame:
    """Counters per ``task_id`` of session rows tagged with their task."""
    return selected.groupBy("task_id").agg(*counter_aggs())


def session_ratios(counters: DataFrame) -> DataFrame:
    """Each bucket count over the session count, rounded half-up to two places; null when the count is 0.

    Nothing is renormalised: zero-length sessions fall in no duration bucket.
    """
    lead = [c for c in ("task_id",) if c in counters.columns]
    ratios = [half_up_ratio(c, "session_count").alias(r) for c, r in zip(count_columns(), ratio_columns())]
    return counters.select(*lead, F.col("session_count").cast("bigint").alias("session_count"), *ratios)


def _long_form(counters: DataFrame, *dimensions: tuple[str, list]) -> DataFrame:
    """One row per bucket of the (dimension, buckets) pairs, all from one pass over ``counters``."""
    rows = [f"'{dimension}', '{label}', `{dimension}_{label}`" for dimension, buckets in dimensions for label, _, _ in buckets]
    lead = [c for c in ("task_id",) if c in counters.columns]
    return counters.select(*lead, F.expr(f"stack({len(rows)}, {', '.join(rows)}) AS (dimension, bucket, session_count)"))


def visit_length_histogram(counters: DataFrame) -> DataFrame:
    """Nine rows, one per duration bucket, zero-filled: bucket and session count."""
    return _long_form(counters, (VISIT_DIMENSION, VISIT_BUCKETS)).drop("dimension")


def step_length_histogram(counters: DataFrame) -> DataFrame:
    """Six rows, one per step bucket, zero-filled: bucket and session count."""
    return _long_form(counters, (STEP_DIMENSION, STEP_BUCKETS)).drop("dimension")


def bucket_counts_long(counters: DataFrame) -> DataFrame:
    """Fifteen rows per counter row: dimension, bucket label and session count."""
    return _long_form(counters, (VISIT_DIMENSION, VISIT_BUCKETS), (STEP_DIMENSION, STEP_BUCKETS))
