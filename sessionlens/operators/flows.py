"""Page-flow conversion: how often sessions jump page to page along a target flow.

A task may name a target flow of pages (``targetPageFlow``, element 0, ids
comma-separated).  Within the task's load-date range, each session's actions
with a parsed time are ordered by (time, page); a *jump* is two consecutive
actions.  For the flow p1, p2, ..., pn the report has one row per adjacent
pair: the jumps p(i) -> p(i+1), the base they convert from (visits to p1 for
the first pair, the previous pair's jumps after that) and the conversion rate
rounded half-up to two places.

Ranges cut a session only between its load dates, of which it has few.  So the
jumps of each stretch of a session's load dates are counted once, and every range
adds up the stretches that it leaves: rows are never copied per task or range.

Ordering a session is a window, and one session can be very large, so the
window runs per session and hour of the action: each hour's consecutive
pairs come from ``lead``, and the last action of an hour is linked to the
first action of the session's next hour through a second window over the
per-hour summaries (one row per session hour).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlens.functions.buckets import half_up_ratio
from sessionlens.functions.parsing import INTEGER_PATTERN, nonempty, parse_action_time, parse_date, split_list
from sessionlens.operators.actions import load_date_in_range
from sessionlens.operators.tasks import range_days, valid_tasks

FLOW_KEY = "targetPageFlow"

_FLOW_SCHEMA = T.ArrayType(T.StructType([T.StructField(FLOW_KEY, T.ArrayType(T.StringType()))]))

RANGE = ["start_date", "end_date"]
PAIR = ["from_page", "to_page"]
# The first and last load date of a stretch, and the session's load dates before and after it.
STRETCH = ["before", "low", "high", "after"]


def task_flows(tasks: DataFrame) -> DataFrame:
    """Valid tasks with a target flow of at least two integer page ids: task id, range and flow.

    Spaces around ids and stray commas are ignored.
    """
    listed = F.from_json(F.concat(F.lit("["), "task_param", F.lit("]")), _FLOW_SCHEMA)
    first = nonempty(F.get(F.get(listed, F.lit(0))[FLOW_KEY], 0))
    items = F.filter(F.transform(split_list(first), lambda x: F.trim(x)), lambda x: x != "")
    flows = tasks.select("task_id", items.alias("items")).where(
        F.col("items").isNotNull() & F.forall("items", lambda x: x.rlike(INTEGER_PATTERN) & x.try_cast("bigint").isNotNull()))
    flows = flows.select("task_id", F.transform("items", lambda x: x.cast("bigint")).alias("flow")).where(F.size("flow") >= 2)
    return valid_tasks(tasks).select("task_id", *RANGE).join(flows, "task_id")


def flow_steps(flows: DataFrame) -> DataFrame:
    """One row per adjacent pair of a flow: task id, range, 1-based step, from page and to page."""
    pairs = F.transform(F.sequence(F.lit(1), F.size("flow") - 1),
                        lambda i: F.struct(i.alias("step"), F.col("flow")[i - 1].alias("from_page"),
                                           F.col("flow")[i].alias("to_page")))
    return flows.select("task_id", *RANGE, F.inline(pairs))


def session_stretches(rows: DataFrame) -> DataFrame:
    """All stretches of consecutive load dates of each session; ``before`` is ``low`` and ``after`` is ``high`` where none is."""
    dates = rows.groupBy("session_id").agg(F.array_sort(F.collect_set("load_date")).alias("dates"))
    lows = dates.select("*", F.posexplode("dates").alias("i", "low"))
    return lows.select("*", F.posexplode(F.expr("slice(dates, i + 1, size(dates))")).alias("j", "high")).select(
        "session_id", F.expr("if(i > 0, get(dates, i - 1), low)").alias("before"), "low", "high",
        F.coalesce(F.get("dates", F.col("i") + F.col("j") + 1), "high").alias("after"))


def stretch_ranges(stretches: DataFrame, ranges: DataFrame) -> DataFrame:
    """The ranges that leave exactly this stretch of a session with these load dates; ``ranges`` has one row per day."""
    return stretches.select(*STRETCH).distinct().join(ranges.withColumnRenamed("load_date", "low"), "low").where(
        "(before = low OR before < start_date) AND high <= end_date AND (after = high OR after > end_date)")


def _jumps(rows: DataFrame, group: list[str], pairs: DataFrame) -> DataFrame:
    """How often the second page of each of ``pairs`` follows the first within the sessions of each ``group``."""
    timed = rows.where(F.col("ts").isNotNull()).withColumn("hour", F.unix_date(F.to_date("ts")) * 24 + F.hour("ts"))
    session = [*group, "session_id"]
    w = Window.partitionBy(*session, "hour").orderBy("ts", "page_id")
    marked = (timed.withColumn("next_page", F.lead("page_id").over(w))
              .withColumn("is_first", F.lag("page_id").over(w).isNull()))
    within = marked.where(F.col("next_page").isNotNull()).select(
        *group, F.col("page_id").alias("from_page"), F.col("next_page").alias("to_page"))
    # The first and last page of each session hour; the last one leads to the first of the next hour.
    edges = marked.groupBy(*session, "hour").agg(
        F.max(F.when(F.col("is_first"), F.col("page_id"))).alias("first"),
        F.max(F.when(F.col("next_page").isNull(), F.col("page_id"))).alias("last"))
    across = (edges.withColumn("to_page", F.lead("first").over(Window.partitionBy(*session).orderBy("hour")))
              .where("to_page IS NOT NULL").select(*group, F.col("last").alias("from_page"), "to_page"))
    return within.unionByName(across).join(pairs, PAIR, "left_semi").groupBy(*group, *PAIR).agg(F.count("*").alias("n"))


def page_flow_conversion(actions: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per task with a target flow and per adjacent pair of it: jumps, base and conversion rate."""
    flows = task_flows(tasks)
    steps = flow_steps(flows)
    first, last = flows.where("start_date <= end_date").agg(F.min("start_date"), F.max("end_date")).first()
    in_span = actions.where(load_date_in_range(first, last) if first else F.lit(False))
    rows = in_span.where("session_id IS NOT NULL AND user_id IS NOT NULL AND page_id IS NOT NULL").select(
        "session_id", "page_id", parse_date("date").alias("load_date"), parse_action_time("action_time").alias("ts"))
    days = in_span.select(parse_date("date").alias("day")).agg(F.min("day"), F.max("day")).first()
    ranges = range_days(flows, *(days if days[0] else (last, first))).withColumnRenamed("range_day", "load_date")

    stretches = session_stretches(rows)
    left = stretch_ranges(stretches, ranges)
    parts = rows.join(stretches.join(left.select(*STRETCH).distinct(), STRETCH), "session_id").where("load_date BETWEEN low AND high")
    jumps = (_jumps(parts, STRETCH, steps.select(*PAIR).distinct()).join(left, STRETCH)
             .groupBy(*RANGE, *PAIR).agg(F.sum("n").alias("jump_count")))
    visits = (rows.groupBy("load_date", F.col("page_id").alias("from_page")).agg(F.count("*").alias("n"))
              .join(ranges, "load_date").groupBy(*RANGE, "from_page").agg(F.sum("n").alias("visits")))

    counted = (steps.join(jumps, [*RANGE, *PAIR], "left").join(visits, [*RANGE, "from_page"], "left")
               .select("task_id", "step", *PAIR, F.coalesce("jump_count", F.lit(0)).alias("jump_count"),
                       F.coalesce("visits", F.lit(0)).alias("visits")))
    w = Window.partitionBy("task_id").orderBy("step")
    based = counted.withColumn("base_count", F.when(F.col("step") == 1, F.col("visits"))
                               .otherwise(F.lag("jump_count").over(w)))
    return based.select("task_id", "step", *PAIR,
                        F.col("base_count").cast("bigint"), F.col("jump_count").cast("bigint"),
                        half_up_ratio("jump_count", "base_count").alias("conversion_rate"))
