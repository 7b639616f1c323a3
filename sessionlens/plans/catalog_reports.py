"""Task reports over the typed action table of the catalog.

The table is partitioned by load date, and only the dates that some task's
range covers are read: they are named in the scan's partition filter. From
there on the plan is that of the reports over the raw log.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens import schemas
from sessionlens.operators.stats import session_ratios
from sessionlens.plans.all_tasks import AllTasksPlan, daily_partials
from sessionlens.sources.catalog import open_actions, open_table


class TypedTasksPlan(AllTasksPlan):
    """The all-task plan over typed actions (see ``ingest_actions``)."""

    def load_dates(self) -> DataFrame:
        """The distinct load dates of the table."""
        return self.actions.select(F.col("date").alias("load_date")).where("load_date IS NOT NULL").distinct()

    @cached_property
    def day_ranges(self) -> DataFrame:
        return super().ranges()

    def ranges(self) -> DataFrame:
        return self.day_ranges

    def actions_in_span(self) -> DataFrame:
        """Actions of the load dates that a task covers; one value per date comes to the driver."""
        covered = self.load_dates().join(self.ranges().select(F.col("range_day").alias("load_date")), "load_date", "left_semi")
        return self.actions.where(F.col("date").isin([r.load_date for r in covered.collect()]))

    def days(self) -> DataFrame:
        rows = self.actions_in_span().where("session_id IS NOT NULL AND user_id IS NOT NULL").select(
            "session_id", "user_id", F.col("action_time").alias("ts"), F.col("search_keyword").alias("keyword"),
            "click_category_id", F.col("date").alias("load_date"))
        return daily_partials(rows, self.needs_keywords, self.needs_categories)


def session_report_all_tasks(spark: SparkSession, actions: str, users: str, tasks: DataFrame) -> DataFrame:
    """The session report row of every valid task, from typed actions and profiles given by table name or path."""
    plan = TypedTasksPlan(open_actions(spark, actions), open_table(spark, users, schemas.USER_SCHEMA), tasks)
    return session_ratios(plan.counters())
