"""The session report of one analysis task, as one lazy plan.

scan (date predicate pushed to Parquet) -> session rollup (partial, then
final aggregate on ``session_id``) -> join to profiles -> segment filter
(constant predicates) -> partial counters -> one row of ratios.

Counting needs no keywords or categories of a session, only whether one of
them is wanted. So counters keep a flag per filter, and drop sessions without
a match before the join.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens import schemas
from sessionlens.operators.actions import filter_date_range
from sessionlens.operators.segments import SegmentParams, filter_segment, in_list_predicate
from sessionlens.operators.sessions import (
    empty_sets, finish_session, join_session_user, session_actions, session_partial_aggs, session_rollup,
)
from sessionlens.operators.stats import (
    session_counters, session_ratios, step_length_histogram, visit_length_histogram,
)
from sessionlens.operators.tasks import DecodedTask, load_task


def resolve_task(tasks: DataFrame, task) -> DecodedTask:
    """A decoded task, given either its id (looked up and validated) or an already decoded task."""
    return task if isinstance(task, DecodedTask) else load_task(tasks, task)


def task_sessions(actions: DataFrame, users: DataFrame, task: DecodedTask) -> DataFrame:
    """The enriched session rows a task selects.

    Actions are cut to the task's load-date range before sessions are formed,
    so a session crossing the range edge is truncated; the owner's k profile
    rows give k rows; the task's filters then select whole sessions.
    """
    in_range = filter_date_range(actions, task.start_date, task.end_date)
    return filter_segment(join_session_user(session_rollup(in_range), users), task.params)


def matching_sessions(actions: DataFrame, params: SegmentParams) -> DataFrame:
    """The rollup of the sessions with a wanted keyword and a wanted category; their own sets stay empty."""
    wanted = {"keyword_matches": in_list_predicate("keyword", params.keywords),
              "category_matches": in_list_predicate("click_category_id", params.category_ids)}
    flags = {name: F.bool_or(match) for name, match in wanted.items() if match is not None}
    sessions = session_actions(actions).groupBy("session_id").agg(
        *session_partial_aggs(keywords=False, categories=False), *[flag.alias(name) for name, flag in flags.items()])
    for name in flags:
        sessions = sessions.where(name)
    return finish_session(empty_sets(sessions))


def segment_sessions(actions: DataFrame, users: DataFrame, tasks: DataFrame, task_id) -> DataFrame:
    """The session rows one task selects, tagged with its ``task_id``, for drill-down."""
    task = resolve_task(tasks, task_id)
    rows = task_sessions(actions, users, task)
    return rows.select(F.lit(task.task_id).cast("bigint").alias("task_id"), *schemas.ENRICHED_SESSION_COLUMNS)


def task_counters(actions: DataFrame, users: DataFrame, tasks: DataFrame, task_id) -> DataFrame:
    """One row: the task id, its session count and its fifteen bucket counts."""
    task = resolve_task(tasks, task_id)
    in_range = filter_date_range(actions, task.start_date, task.end_date)
    matching = join_session_user(matching_sessions(in_range, task.params), users)
    selected = filter_segment(matching, replace(task.params, keywords=None, category_ids=None))
    return session_counters(selected, task.task_id)


def session_count(actions: DataFrame, users: DataFrame, tasks: DataFrame, task_id) -> DataFrame:
    """One row: the task id and the number of session rows it selects."""
    return task_counters(actions, users, tasks, task_id).select("task_id", "session_count")


def session_report(actions: DataFrame, users: DataFrame, tasks: DataFrame, task_id) -> DataFrame:
    """One row: task id, session count and the fifteen bucket ratios of the task's sessions.

    Raises ``TaskError`` for a missing, unknown or invalid task.
    """
    return session_ratios(task_counters(actions, users, tasks, task_id))


def task_visit_length_histogram(actions: DataFrame, users: DataFrame, tasks: DataFrame, task_id) -> DataFrame:
    """The task's sessions per duration bucket, nine rows."""
    return visit_length_histogram(task_counters(actions, users, tasks, task_id).drop("task_id"))


def task_step_length_histogram(actions: DataFrame, users: DataFrame, tasks: DataFrame, task_id) -> DataFrame:
    """The task's sessions per step bucket, six rows."""
    return step_length_histogram(task_counters(actions, users, tasks, task_id).drop("task_id"))
