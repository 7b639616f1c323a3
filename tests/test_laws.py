"""Laws the reports keep on the stored tables."""

from pyspark.sql import functions as F

from sessionlens.plans import jobs
from sessionlens.sources.tables import Tables


def test_sessions_by_hour_counts_every_timed_session(spark, tables_001):
    by_hour = jobs.sessions_by_hour(spark, tables_001).agg(F.sum("session_count")).first()[0]
    timed = jobs.session_rollup(spark, tables_001).where(F.col("start_time").isNotNull()).count()
    assert by_hour == timed


def test_unmatched_and_enriched_sessions_cover_all_sessions(spark, tables_001):
    all_ids = {r[0] for r in jobs.session_rollup(spark, tables_001).select("session_id").collect()}
    unmatched = {r[0] for r in jobs.unmatched_session_users(spark, tables_001).select("session_id").collect()}
    enriched = {r[0] for r in jobs.session_table_build(spark, tables_001).select("session_id").distinct().collect()}
    assert unmatched | enriched == all_ids and not unmatched & enriched


def test_repeated_rows_account_for_every_row(spark, tables_001):
    t = Tables(spark, tables_001)
    row = jobs.repeated_action_rows(spark, tables_001).agg(
        F.sum("row_count").alias("rows"), F.sum("distinct_row_count").alias("distinct")).first()
    assert row["rows"] == t.actions.count()
    assert row["distinct"] == t.actions.distinct().count()


def test_step_lengths_sum_to_kept_rows(spark, tables_001):
    t = Tables(spark, tables_001)
    steps = jobs.session_step_length(spark, tables_001).agg(F.sum("step_length")).first()[0]
    assert steps == t.actions.where(F.col("session_id").isNotNull() & F.col("user_id").isNotNull()).count()
