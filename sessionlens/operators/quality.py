"""Data-quality reports over the action log and the user profiles.

Each is a grouped aggregate that Spark combines map-side, so a hot date,
session or user reaches the shuffle as one partial row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens import schemas
from sessionlens.functions.parsing import parse_action_time, parse_date
from sessionlens.operators.sessions import owner_key


def multi_user_sessions(actions: DataFrame) -> DataFrame:
    """Sessions whose rows carry two or more user ids, with the owner the rollup assigns."""
    rows = actions.where(F.col("session_id").isNotNull() & F.col("user_id").isNotNull())
    agg = rows.groupBy("session_id").agg(
        F.array_sort(F.collect_set("user_id")).alias("user_ids"),
        F.min(owner_key(parse_action_time("action_time"), F.col("user_id"))).alias("owner"),
        F.count(F.lit(1)).alias("step_length"))
    return agg.where(F.size("user_ids") >= 2).select(
        "session_id", "user_ids", F.col("owner.user_id").alias("owner_user_id"), "step_length")


def unmatched_session_users(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions whose owner has no profile row (they drop out of every joined report)."""
    return (sessions.select("session_id", "user_id", "step_length")
            .join(users.select("user_id"), "user_id", "left_anti")
            .select("session_id", "user_id", "step_length"))


def duplicate_user_profiles(users: DataFrame) -> DataFrame:
    """User ids with several profile rows: row count and number of distinct versions.

    Versions are compared on all seven columns with nulls equal to nulls; the
    two-level aggregate (per distinct row, then per user) keeps every group
    map-side combined.
    """
    versions = users.groupBy(*schemas.USER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_user = versions.groupBy("user_id").agg(F.sum("n").alias("row_count"),
                                               F.count(F.lit(1)).alias("version_count"))
    return per_user.where(F.col("row_count") > 1).select(
        "user_id", F.col("row_count").cast("bigint"), F.col("version_count").cast("bigint"))


def repeated_action_rows(actions: DataFrame) -> DataFrame:
    """Per stored load-date text (null its own group): rows and distinct rows on all twelve columns."""
    distinct_rows = actions.groupBy(*schemas.ACTION_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_date = distinct_rows.groupBy("date").agg(F.sum("n").alias("row_count"),
                                                 F.count(F.lit(1)).alias("distinct_row_count"))
    return per_date.select("date", F.col("row_count").cast("bigint"), F.col("distinct_row_count").cast("bigint"))


def late_action_rows(actions: DataFrame) -> DataFrame:
    """Per load date d: rows whose action happened on a day before d, and the largest delay in days."""
    d = parse_date("date")
    day = F.to_date(parse_action_time("action_time"))
    rows = actions.select(d.alias("d"), day.alias("day")).where(
        F.col("d").isNotNull() & F.col("day").isNotNull() & (F.col("day") < F.col("d")))
    return rows.groupBy(F.col("d").alias("date")).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max(F.datediff("d", "day")).cast("int").alias("max_delay_days"))


def approx_distinct_sessions_by_date(actions: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per non-null load-date text, a HyperLogLog++ estimate of its distinct non-null session ids.

    ``relative_sd`` 0.01 keeps each estimate well within 5% of the exact
    count; the sketches merge map-side, so a hot date costs no more shuffle
    than any other.
    """
    return (actions.where(F.col("date").isNotNull())
            .groupBy("date")
            .agg(F.approx_count_distinct("session_id", relative_sd).cast("double").alias("approx_sessions")))
