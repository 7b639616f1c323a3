"""Reports for every valid task in one run.

Each task cuts actions to its own load-date range, so one action can belong
to differently truncated sessions in different tasks.  Rather than roll the
log up once per task, the plan:

1. aggregates actions per (session, load date) into mergeable partials
   (owner key, last time, step count, keyword and category sets); the
   shuffle carries map-side combined rows, never raw actions;
2. gathers each session's daily partials into one row (a second, much
   smaller shuffle on ``session_id``);
3. joins each candidate owner of the session (its daily owners, nearly
   always a single user) to that user's profile rows;
4. pairs every such row with the distinct load-date ranges of the tasks that
   touch the session, by an equi-join on the first of its load dates in the
   range, and merges the in-range partials with array functions.  Tasks with
   the same range share this work;
5. keeps the rows whose candidate is the truncated session's owner, joins the
   tasks by their range, applies their filters and counts per task.

The joins carry no hints: Spark broadcasts ranges and tasks while they are
small and shuffles them otherwise, so the plan is the same for any number of
tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.functions.buckets import count_columns, half_up_ratio, ratio_columns
from sessionlens.functions.parsing import parse_date, seconds_between
from sessionlens.operators.actions import load_date_in_range
from sessionlens.operators.segments import segment_predicate_columns
from sessionlens.operators.sessions import empty_sets, profile_side, session_actions, session_partial_aggs
from sessionlens.operators.stats import (
    COUNTER_COLUMNS, bucket_counts_long, counter_aggs, counters_by_task, session_ratios,
)
from sessionlens.operators.tasks import range_days, valid_tasks

TASK_PARAM_COLUMNS = ["start_date", "end_date", "start_age", "end_age", "professionals", "cities", "sexes",
                      "keywords", "category_ids"]

# Stands for the days of an empty log.
EPOCH = dt.date(1970, 1, 1)

_DAY_FIELDS = ["load_date", "owner", "end_time", "step_length", "search_keywords", "click_category_ids"]


def session_days(actions: DataFrame, keywords: bool = True, categories: bool = True) -> DataFrame:
    """Mergeable partials per (session, valid load date).

    Rows whose load date does not parse never belong to any task.  Keyword
    or category sets that no task filters on are not collected (they are
    the costly part of the aggregate) and come out empty.
    """
    rows = session_actions(actions, parse_date("date").alias("load_date")).where(F.col("load_date").isNotNull())
    return daily_partials(rows, keywords, categories)


def daily_partials(rows: DataFrame, keywords: bool, categories: bool) -> DataFrame:
    """``session_days`` of rows that are typed already (see ``session_actions``) and have a load date."""
    days = rows.groupBy("session_id", "load_date").agg(*session_partial_aggs(keywords, categories))
    return empty_sets(days).select("session_id", "load_date", *_DAY_FIELDS[1:])


def sessions_with_days(days: DataFrame) -> DataFrame:
    """One row per session: its daily partials, its whole-session values and its candidate owners.

    The whole-session values serve every task whose range covers all of the
    session's load dates, which is most pairs; only sessions crossing a
    task's range edge are re-merged from their daily partials. A session of
    one load date can't cross one, so it carries no partials (``days`` is empty).
    """
    gathered = days.groupBy("session_id").agg(
        F.collect_list(F.struct(*_DAY_FIELDS)).alias("days"),
        F.min("load_date").alias("first_date"),
        F.max("load_date").alias("last_date"),
        F.min("owner").alias("all_owner"),
        F.max("end_time").alias("all_end_time"),
        F.sum("step_length").alias("all_step_length"))
    several = F.when(F.col("first_date") < F.col("last_date"), F.col("days")).otherwise(F.slice("days", 1, 0))
    return gathered.select(
        "session_id", several.alias("days"), "first_date", "last_date", "all_owner", "all_end_time", "all_step_length",
        F.array_sort(F.array_distinct(F.flatten(F.transform("days", lambda d: d["search_keywords"]))))
        .alias("all_search_keywords"),
        F.array_sort(F.array_distinct(F.flatten(F.transform("days", lambda d: d["click_category_ids"]))))
        .alias("all_click_category_ids"),
        F.array_distinct(F.transform("days", lambda d: d["owner"]["user_id"])).alias("candidates"))


def candidate_profiles(days: DataFrame, users: DataFrame, narrow: bool = False) -> DataFrame:
    """Each session's candidate owners joined to their profile rows (k rows for k profiles).

    By default the session rows meet the profiles directly: when the profile
    table is under the broadcast threshold Spark broadcasts it and nothing
    moves.  With ``narrow`` only a (session, candidate) map meets the
    profiles, and the profile columns come back to the session rows on
    ``session_id``, on which those rows are already partitioned; use it when
    the profile table is too large to broadcast, so that the wide session
    rows are never shuffled by user id.
    """
    sessions = sessions_with_days(days)
    profiles = profile_side(users).withColumnRenamed("user_id", "candidate")
    if not narrow:
        return sessions.select("*", F.explode("candidates").alias("candidate")).drop("candidates").join(
            profiles, "candidate", "inner")
    pairs = sessions.select("session_id", F.explode("candidates").alias("candidate"))
    return sessions.drop("candidates").join(pairs.join(profiles, "candidate", "inner"), "session_id", "inner")


def _pair_with_ranges(candidates: DataFrame, ranges: DataFrame) -> DataFrame:
    """Pair session rows with the task ranges that hold at least one of the session's load dates, once each."""
    dates = candidates.withColumn("_dates", F.when(F.col("first_date") == F.col("last_date"), F.array("first_date"))
                                  .otherwise(F.array_sort(F.transform("days", lambda d: d["load_date"]))))
    entries = F.transform("_dates", lambda d, i: F.struct(
        d.alias("entry_day"), F.when(i > 0, F.get("_dates", i - 1)).alias("day_before")))
    first_in_range = F.col("day_before").isNull() | (F.col("day_before") < F.col("start_date"))
    return (dates.select("*", F.inline(entries)).drop("_dates")
            .join(ranges, (F.col("entry_day") == F.col("range_day")) & first_in_range))


def _merged_session(rows: DataFrame) -> DataFrame:
    """Per (range, candidate row): the session truncated to the range, kept where the candidate is its owner.

    A session whose load dates all lie in the range keeps its whole-session
    values; only one that crosses a range edge has its in-range daily
    partials merged.
    """
    inside = (F.col("first_date") >= F.col("start_date")) & (F.col("last_date") <= F.col("end_date"))
    kept = F.filter("days", lambda d: d["load_date"].between(F.col("start_date"), F.col("end_date")))

    def pick(whole: str, merged: Column) -> Column:
        return F.when(inside, F.col(whole)).otherwise(merged).alias(whole.removeprefix("all_"))

    def union(field: str) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.transform(kept, lambda d: d[field]))))

    merged = rows.select(
        "start_date", "end_date", "session_id", "candidate",
        pick("all_owner", F.array_min(F.transform(kept, lambda d: d["owner"]))),
        pick("all_end_time", F.array_max(F.transform(kept, lambda d: d["end_time"]))),
        pick("all_step_length", F.aggregate(kept, F.lit(0).cast("bigint"), lambda acc, d: acc + d["step_length"])),
        pick("all_search_keywords", union("search_keywords")),
        pick("all_click_category_ids", union("click_category_ids")),
        "age", "professional", "city", "sex")
    return merged.where(F.col("candidate") == F.col("owner.user_id"))


def _selected(sessions: DataFrame, tasks: DataFrame) -> DataFrame:
    """The truncated sessions each task's filters keep, tagged with the task."""
    tasks = tasks.select("task_id", "start_date", "end_date", *[F.col(c).alias(f"t_{c}") for c in TASK_PARAM_COLUMNS[2:]])
    start = F.col("owner.ts")
    return (sessions.join(tasks, ["start_date", "end_date"]).where(segment_predicate_columns("t_")).select(
        "task_id", "session_id", F.col("owner.user_id").alias("user_id"), "search_keywords", "click_category_ids",
        start.alias("start_time"), "end_time", seconds_between(start, F.col("end_time")).alias("visit_length"),
        "step_length", "age", "professional", "city", "sex"))


class AllTasksPlan:
    """Shared pieces of the all-task reports over one action log, profile and task table."""

    def __init__(self, actions: DataFrame | None, users: DataFrame, tasks: DataFrame,
                 days: DataFrame | None = None, narrow_profile_join: bool = False):
        """``days`` may be given instead of ``actions``: per (session, load date) partials as ``session_days`` makes.

        ``narrow_profile_join`` selects the join of ``candidate_profiles`` meant
        for profile tables too large to broadcast.
        """
        self.narrow_profile_join = narrow_profile_join
        self.given_days = days
        self.tasks = valid_tasks(tasks).select("task_id", *TASK_PARAM_COLUMNS)
        ordered = F.col("start_date") <= F.col("end_date")
        stats = self.tasks.agg(
            F.min(F.when(ordered, F.col("start_date"))).alias("lo"),
            F.max(F.when(ordered, F.col("end_date"))).alias("hi"),
            F.count_if(F.col("keywords").isNotNull()).alias("with_keywords"),
            F.count_if(F.col("category_ids").isNotNull()).alias("with_categories")).first()
        self.needs_keywords = stats["with_keywords"] > 0
        self.needs_categories = stats["with_categories"] > 0
        self.span = (stats["lo"], stats["hi"]) if stats["lo"] is not None else None
        self.actions = actions
        self.users = users

    def actions_in_span(self) -> DataFrame:
        """Actions filed on a day that some task's range may hold."""
        return self.actions.where(load_date_in_range(*self.span) if self.span else F.lit(False))

    def days(self) -> DataFrame:
        if self.given_days is not None:
            return self.given_days
        return session_days(self.actions_in_span(), keywords=self.needs_keywords, categories=self.needs_categories)

    def load_dates(self) -> DataFrame:
        """The log's load dates, as the column ``load_date``; reads no other column of the log."""
        return (self.given_days if self.given_days is not None
                else self.actions_in_span().select(parse_date("date").alias("load_date")))

    def ranges(self) -> DataFrame:
        """The tasks' ranges by day, cut to the days of the log."""
        first, last = self.load_dates().agg(F.min("load_date"), F.max("load_date")).first()
        if first is None:
            first = last = EPOCH
        return range_days(self.tasks, first, last)

    def selected_rows(self) -> DataFrame:
        """Every (task, session row) a valid task selects, with the truncated session's columns."""
        candidates = candidate_profiles(self.days(), self.users, self.narrow_profile_join)
        return _selected(_merged_session(_pair_with_ranges(candidates, self.ranges())), self.tasks)

    def counters(self) -> DataFrame:
        """Counters per valid task; tasks selecting nothing get zeros."""
        counts = counters_by_task(self.selected_rows())
        joined = self.tasks.select("task_id").join(counts, "task_id", "left")
        return joined.select("task_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                          for c in COUNTER_COLUMNS])


def session_report_all_tasks(actions: DataFrame, users: DataFrame, tasks: DataFrame) -> DataFrame:
    """The session report row of every valid task; a task selecting nothing has count 0 and null ratios."""
    return session_ratios(AllTasksPlan(actions, users, tasks).counters())


def task_session_membership(actions: DataFrame, users: DataFrame, tasks: DataFrame) -> DataFrame:
    """For every valid task, the session rows it selects with their truncated lengths."""
    rows = AllTasksPlan(actions, users, tasks).selected_rows()
    return rows.select("task_id", "session_id", "user_id", "visit_length", "step_length")


def bucket_counts_all_tasks(actions: DataFrame, users: DataFrame, tasks: DataFrame) -> DataFrame:
    """Fifteen long-form rows per valid task: dimension, bucket and session count (zeros kept)."""
    return bucket_counts_long(AllTasksPlan(actions, users, tasks).counters())


def approx_session_count_all_tasks(actions: DataFrame, users: DataFrame, tasks: DataFrame) -> DataFrame:
    """Each valid task's session count for dashboards.

    The all-task plan is already a single pass with map-side combined
    shuffles, so the estimate is the exact count (error 0).
    """
    counts = AllTasksPlan(actions, users, tasks).counters()
    return counts.select("task_id", F.col("session_count").cast("double").alias("approx_session_count"))


def session_report_by_day(actions: DataFrame, users: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per valid task and per calendar day on which its selected sessions start: count and ratios.

    Each selected session row (as counted by the task's report) falls on the
    day its truncated session starts; sessions without a parsed time form a
    row with a null day.  The day rows of a task sum to its session count.
    """
    rows = AllTasksPlan(actions, users, tasks).selected_rows()
    counts = rows.withColumn("day", F.to_date("start_time")).groupBy("task_id", "day").agg(*counter_aggs())
    return counts.select(
        "task_id", "day", F.col("session_count").cast("bigint").alias("session_count"),
        *[half_up_ratio(c, "session_count").alias(r) for c, r in zip(count_columns(), ratio_columns())])


REPORT_COLUMNS = ["task_id", "session_count"] + ratio_columns()
