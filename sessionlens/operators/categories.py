"""Category activity: how often each category is clicked, ordered and paid for.

Clicks come from ``click_category_id``; orders and payments from the items
of the order and pay id lists (parsed as in ``clean_actions``, repeats
counted).  Every action row counts, exact repeats included.  The counts are
one grouped aggregate over the exploded ids, combined map-side, and the
top-k report keeps the k leading categories without sorting the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.functions.parsing import parse_date, parse_id_list

KINDS = ["click", "order", "pay"]


def _category_events() -> Column:
    """The (category_id, kind) events of one action row: its click and its order and pay ids."""
    return F.concat(
        F.when(F.col("click_category_id").isNotNull(),
               F.array(F.struct(F.col("click_category_id").alias("category_id"), F.lit("click").alias("kind"))))
        .otherwise(F.array().cast("array<struct<category_id:bigint,kind:string>>")),
        F.transform(F.coalesce(parse_id_list("order_category_ids"), F.array().cast("array<bigint>")),
                    lambda c: F.struct(c.alias("category_id"), F.lit("order").alias("kind"))),
        F.transform(F.coalesce(parse_id_list("pay_category_ids"), F.array().cast("array<bigint>")),
                    lambda c: F.struct(c.alias("category_id"), F.lit("pay").alias("kind"))),
    )


def _kind_counts() -> list:
    return [F.count_if(F.col("kind") == F.lit(k)).alias(f"{k}_count") for k in KINDS]


def category_activity(actions: DataFrame) -> DataFrame:
    """Per category id: click, order and pay counts."""
    return actions.select(F.inline(_category_events())).groupBy("category_id").agg(*_kind_counts())


def _ranking() -> list:
    return [F.col("click_count").desc(), F.col("order_count").desc(), F.col("pay_count").desc(),
            F.col("category_id")]


def top_categories(actions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` leading categories by clicks, then orders, then payments (ties to the smaller id), ranked 1..k."""
    order = _ranking()
    top = category_activity(actions).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "category_id", "click_count", "order_count", "pay_count")


def session_day_categories(actions: DataFrame) -> DataFrame:
    """Click, order and pay counts per (session, valid load date, category), combined map-side."""
    rows = actions.where(F.col("session_id").isNotNull() & F.col("user_id").isNotNull()).select(
        "session_id", parse_date("date").alias("load_date"), F.inline(_category_events()))
    return (rows.where(F.col("load_date").isNotNull())
            .groupBy("session_id", "load_date", "category_id").agg(*_kind_counts()))


def top_categories_by_task(selected: DataFrame, task_ranges: DataFrame, actions: DataFrame, k: int = 10) -> DataFrame:
    """Per task, the ``k`` leading categories among the sessions the task selects.

    ``selected`` holds (task_id, session_id) pairs; each selected session
    counts once, however many profile rows its owner has.  Only actions
    filed inside the task's load-date range count, as for the truncated
    sessions.  Ranking as in ``top_categories``, ranks 1..k per task.
    """
    # A session moves once with all its tasks, not once for each.
    sessions = (selected.select("task_id", "session_id").join(task_ranges.select("task_id", "start_date", "end_date"), "task_id")
                .groupBy("session_id").agg(F.collect_set(F.struct("start_date", "end_date", "task_id")).alias("tasks")))
    in_range = F.filter("tasks", lambda t: F.col("load_date").between(t["start_date"], t["end_date"]))
    counted = (sessions.join(session_day_categories(actions), "session_id")
               .select(F.inline(in_range), "category_id", *[f"{kind}_count" for kind in KINDS])
               .groupBy("task_id", "category_id")
               .agg(*[F.sum(f"{kind}_count").cast("bigint").alias(f"{kind}_count") for kind in KINDS]))
    ranked = counted.withColumn("rank", F.row_number().over(Window.partitionBy("task_id").orderBy(*_ranking())))
    return ranked.where(F.col("rank") <= k).select(
        "task_id", "rank", "category_id", "click_count", "order_count", "pay_count")
