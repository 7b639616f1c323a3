"""Jobs over a folder of tables, one per report, each returning a DataFrame.

Every job takes the SparkSession and the folder holding one
``<table>.parquet`` per table, reads the tables it needs with their declared
schemas and returns a lazy DataFrame.  Parameters default to values that
make the job meaningful on any data: a task-driven job without a task id
reports on the smallest valid task id of the task table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionlens import schemas
from sessionlens.operators import actions as act
from sessionlens.operators import (
    accounts, audience, categories, flows, purchases, quality, records, segments, sessions, stats, tasks as task_ops, traffic,
)
from sessionlens.plans import all_tasks, catalog_reports, overlap, report
from sessionlens.sources import catalog, views
from sessionlens.sources.tables import Tables
from sessionlens.streaming import jobs as streaming

# Default parameters of the single-filter jobs.
DEFAULT_START_DATE = "2026-03-05"
DEFAULT_END_DATE = "2026-03-20"
DEFAULT_START_AGE = 20
DEFAULT_END_AGE = 40
DEFAULT_PROFESSIONALS = ("teacher", "nurse", "engineer")
DEFAULT_CITIES = ("Anmu", "Vikdra", "Corsuntor")
DEFAULT_SEXES = ("male", "female")
DEFAULT_KEYWORDS = ("helmet", "yoga noodle tray", "rain pocket steel")
DEFAULT_CATEGORY_IDS = (0, 1, 12)
DEFAULT_EQUAL_FIELD = "professional"
DEFAULT_EQUAL_VALUE = "teacher"
DEFAULT_INSTANT = "2026-03-15 12:00:00"


def _task_id(t: Tables, task_id):
    """The given task id, or the decoded valid task with the smallest id."""
    if task_id is not None:
        return task_id
    return task_ops.load_first_valid_task(t.tasks)


# --- scans and views ---------------------------------------------------------

def scan_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).actions


def scan_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).users


def register_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    views.register_views(t.actions, t.users)
    return views.view_row_counts(spark)


# --- actions -------------------------------------------------------------------

def filter_date_range(spark: SparkSession, tables_dir: str, start_date=DEFAULT_START_DATE,
                      end_date=DEFAULT_END_DATE) -> DataFrame:
    return act.filter_date_range(Tables(spark, tables_dir).actions, start_date, end_date)


def clean_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.clean_actions(Tables(spark, tables_dir).actions)


def actions_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.ingest_actions(Tables(spark, tables_dir).actions)


def actions_before(spark: SparkSession, tables_dir: str, instant=DEFAULT_INSTANT) -> DataFrame:
    return act.actions_before(Tables(spark, tables_dir).actions, instant)


def actions_after(spark: SparkSession, tables_dir: str, instant=DEFAULT_INSTANT) -> DataFrame:
    return act.actions_after(Tables(spark, tables_dir).actions, instant)


def actions_today_yesterday(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return act.actions_today_yesterday(Tables(spark, tables_dir).actions, as_of)


# --- sessions ------------------------------------------------------------------

def session_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_rollup(Tables(spark, tables_dir).actions)


def session_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_owner(Tables(spark, tables_dir).actions)


def session_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_keywords(Tables(spark, tables_dir).actions)


def session_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_categories(Tables(spark, tables_dir).actions)


def session_visit_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_visit_length(Tables(spark, tables_dir).actions)


def session_step_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_step_length(Tables(spark, tables_dir).actions)


def join_session_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sessions.join_session_user(sessions.session_rollup(t.actions), t.users)


def session_table_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sessions.session_table_build(t.actions, t.users)


def project_session_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.project_session_profile(session_table_build(spark, tables_dir))


def sessions_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.sessions_by_hour(session_rollup(spark, tables_dir))


# --- segment filters -------------------------------------------------------------

def filter_age_range(spark: SparkSession, tables_dir: str, start_age=DEFAULT_START_AGE,
                     end_age=DEFAULT_END_AGE) -> DataFrame:
    return segments.filter_age_range(session_table_build(spark, tables_dir), start_age, end_age)


def filter_professionals(spark: SparkSession, tables_dir: str, professionals=DEFAULT_PROFESSIONALS) -> DataFrame:
    return segments.filter_professionals(session_table_build(spark, tables_dir), professionals)


def filter_cities(spark: SparkSession, tables_dir: str, cities=DEFAULT_CITIES) -> DataFrame:
    return segments.filter_cities(session_table_build(spark, tables_dir), cities)


def filter_sex(spark: SparkSession, tables_dir: str, sexes=DEFAULT_SEXES) -> DataFrame:
    return segments.filter_sex(session_table_build(spark, tables_dir), sexes)


def filter_keywords(spark: SparkSession, tables_dir: str, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    return segments.filter_keywords(session_table_build(spark, tables_dir), keywords)


def filter_categories(spark: SparkSession, tables_dir: str, category_ids=DEFAULT_CATEGORY_IDS) -> DataFrame:
    return segments.filter_categories(session_table_build(spark, tables_dir), category_ids)


def filter_equal(spark: SparkSession, tables_dir: str, field=DEFAULT_EQUAL_FIELD,
                 value=DEFAULT_EQUAL_VALUE) -> DataFrame:
    return segments.filter_equal(session_table_build(spark, tables_dir), field, value)


def filter_segment(spark: SparkSession, tables_dir: str, task_id=None) -> DataFrame:
    """The enriched session table filtered by one task's demographic, keyword and category filters."""
    t = Tables(spark, tables_dir)
    task = report.resolve_task(t.tasks, _task_id(t, task_id))
    return segments.filter_segment(sessions.session_table_build(t.actions, t.users), task.params)


# --- tasks -----------------------------------------------------------------------

def decode_task_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    return task_ops.decode_task_params(Tables(spark, tables_dir).tasks)


def validate_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return task_ops.validate_tasks(Tables(spark, tables_dir).tasks)


# --- one task's report -------------------------------------------------------------

def session_report(spark: SparkSession, tables_dir: str, task_id=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return report.session_report(t.actions, t.users, t.tasks, _task_id(t, task_id))


def session_count(spark: SparkSession, tables_dir: str, task_id=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return report.session_count(t.actions, t.users, t.tasks, _task_id(t, task_id))


def session_counters(spark: SparkSession, tables_dir: str, task_id=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return report.task_counters(t.actions, t.users, t.tasks, _task_id(t, task_id))


def session_ratios(spark: SparkSession, tables_dir: str, task_id=None) -> DataFrame:
    return stats.session_ratios(session_counters(spark, tables_dir, task_id))


def visit_length_histogram(spark: SparkSession, tables_dir: str, task_id=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return report.task_visit_length_histogram(t.actions, t.users, t.tasks, _task_id(t, task_id))


def step_length_histogram(spark: SparkSession, tables_dir: str, task_id=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return report.task_step_length_histogram(t.actions, t.users, t.tasks, _task_id(t, task_id))


def segment_sessions_export(spark: SparkSession, tables_dir: str, task_id=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return report.segment_sessions(t.actions, t.users, t.tasks, _task_id(t, task_id))


# --- every task's report -------------------------------------------------------------

def session_report_all_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return all_tasks.session_report_all_tasks(t.actions, t.users, t.tasks)


def catalog_session_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    database = catalog.new_database(spark, "catalog_report")
    actions, users = f"{database}.{schemas.ACTION_VIEW}", f"{database}.{schemas.USER_VIEW}"
    catalog.save_action_table(act.ingest_actions(t.actions), actions)
    catalog.save_table(t.users, users)
    return catalog_reports.session_report_all_tasks(spark, actions, users, t.tasks)


def session_report_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return all_tasks.session_report_by_day(t.actions, t.users, t.tasks)


def task_session_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return all_tasks.task_session_membership(t.actions, t.users, t.tasks)


def bucket_counts_all_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return all_tasks.bucket_counts_all_tasks(t.actions, t.users, t.tasks)


def approx_session_count_all_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return all_tasks.approx_session_count_all_tasks(t.actions, t.users, t.tasks)


def segment_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return overlap.segment_overlap(t.actions, t.users, t.tasks)


# --- data quality ------------------------------------------------------------------

def multi_user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.multi_user_sessions(Tables(spark, tables_dir).actions)


def unmatched_session_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.unmatched_session_users(sessions.session_rollup(t.actions), t.users)


def duplicate_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_user_profiles(Tables(spark, tables_dir).users)


def repeated_action_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_action_rows(Tables(spark, tables_dir).actions)


def late_action_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_action_rows(Tables(spark, tables_dir).actions)


def approx_distinct_sessions_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_distinct_sessions_by_date(Tables(spark, tables_dir).actions)


# --- packed records ------------------------------------------------------------------

def packed_records_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.packed_records_import(Tables(spark, tables_dir).packed_sessions)


def packed_records_patch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return records.packed_records_patch(t.packed_sessions, t.record_patches)


def packed_records_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.packed_records_export(session_table_build(spark, tables_dir))


def top_categories(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return categories.top_categories(Tables(spark, tables_dir).actions, k)


def top_categories_by_task(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    t = Tables(spark, tables_dir)
    plan = all_tasks.AllTasksPlan(t.actions, t.users, t.tasks)
    return categories.top_categories_by_task(plan.selected_rows(), plan.tasks, plan.actions_in_span(), k)


def page_flow_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return flows.page_flow_conversion(t.actions, t.tasks.unionByName(t.page_flow_tasks))


# --- purchases and visitors --------------------------------------------------------------

def search_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.search_attribution(Tables(spark, tables_dir).actions)


def category_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.category_funnel(Tables(spark, tables_dir).actions)


def bought_together(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return purchases.bought_together(Tables(spark, tables_dir).actions, k)


def city_top_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    t = Tables(spark, tables_dir)
    return purchases.city_top_products(t.actions, t.users, k)


def linked_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.linked_accounts(Tables(spark, tables_dir).actions)


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience.user_retention(Tables(spark, tables_dir).actions)


def session_sample(spark: SparkSession, tables_dir: str, one_in: int = 100) -> DataFrame:
    return audience.session_sample(Tables(spark, tables_dir).actions, one_in)


# --- traffic ----------------------------------------------------------------------------

def peak_action_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.peak_action_rates(Tables(spark, tables_dir).actions)


def concurrent_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.concurrent_sessions(Tables(spark, tables_dir).actions)


def common_page_paths(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return traffic.common_page_paths(Tables(spark, tables_dir).actions, k)


# --- streaming --------------------------------------------------------------------------

def stream_actions_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streaming.stream_actions_ingest(spark, tables_dir)


def stream_session_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streaming.stream_session_rollup(spark, tables_dir)


def stream_session_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streaming.stream_session_report(spark, tables_dir)
