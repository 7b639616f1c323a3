"""Decoding analysis tasks' JSON parameters into typed filter columns.

``task_param`` is a JSON object whose used keys hold arrays; only element 0
is read, as text, and lists sit comma-separated inside it.  Decoding is a
projection over the task table, so a whole table of tasks decodes in one
pass; a single task is looked up by key and its row collected (one row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlens.functions.parsing import INTEGER_PATTERN, nonempty, parse_date, split_list
from sessionlens.operators.segments import SegmentParams

# Parameter keys the report reads, as they appear in task_param (case-sensitive).
USED_KEYS = ["startDate", "endDate", "startAge", "endAge", "professionals", "cities", "sex", "keywords",
             "categoryIds"]


def _objects(value_type: T.DataType) -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField(k, value_type) for k in USED_KEYS]))

# Rejection reasons, in the order they are tested.
REASONS = ["malformed_json", "not_array", "missing_date", "bad_date", "bad_age", "bad_category"]

DECODED_COLUMNS = ["task_id", "valid", "start_date", "end_date", "start_age", "end_age", "professionals",
                   "cities", "sexes", "keywords", "category_ids"]


class TaskError(ValueError):
    """An analysis task that is missing, unknown or invalid."""


def _is_int(c: Column, type_name: str) -> Column:
    return c.rlike(INTEGER_PATTERN) & c.try_cast(type_name).isNotNull()


def _decode_with_reason(tasks: DataFrame) -> DataFrame:
    text = F.col("task_param")
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    # In brackets, one object is an array of one element; text after the object breaks or lengthens it.
    listed = F.concat(F.lit("["), text, F.lit("]"))
    df = tasks.select("task_id", text.alias("_text"), trimmed.alias("_trimmed"),
                      F.from_json(listed, _objects(T.StringType())).alias("_any"),
                      F.from_json(listed, _objects(T.ArrayType(T.StringType()))).alias("_lists"))

    is_object = (F.col("_text").isNotNull() & F.col("_trimmed").startswith("{") & F.col("_trimmed").endswith("}")
                 & (F.coalesce(F.size("_any"), F.lit(0)) == 1))
    raw = {k: F.get("_any", F.lit(0))[k] for k in USED_KEYS}
    arrays = {k: F.get("_lists", F.lit(0))[k] for k in USED_KEYS}  # null where the value is no array
    not_array = F.lit(False)
    for k in USED_KEYS:
        not_array = not_array | (raw[k].isNotNull() & arrays[k].isNull())
    first = {k: nonempty(F.get(arrays[k], 0)) for k in USED_KEYS}

    start_date, end_date = parse_date(first["startDate"]), parse_date(first["endDate"])
    missing_date = first["startDate"].isNull() | first["endDate"].isNull()
    bad_date = start_date.isNull() | end_date.isNull()
    bad_age = ((first["startAge"].isNotNull() & ~_is_int(first["startAge"], "int"))
               | (first["endAge"].isNotNull() & ~_is_int(first["endAge"], "int")))
    categories = split_list(first["categoryIds"])
    bad_category = F.coalesce(F.exists(categories, lambda x: ~_is_int(x, "bigint")), F.lit(False))

    reason = (F.when(~is_object, F.lit("malformed_json"))
              .when(not_array, F.lit("not_array"))
              .when(missing_date, F.lit("missing_date"))
              .when(bad_date, F.lit("bad_date"))
              .when(bad_age, F.lit("bad_age"))
              .when(bad_category, F.lit("bad_category")))

    def kept(c: Column) -> Column:
        return F.when(F.col("reason").isNull(), c)

    typed = df.select(
        "task_id", reason.alias("reason"),
        start_date.alias("start_date"), end_date.alias("end_date"),
        first["startAge"].try_cast("int").alias("start_age"),
        first["endAge"].try_cast("int").alias("end_age"),
        split_list(first["professionals"]).alias("professionals"),
        split_list(first["cities"]).alias("cities"),
        split_list(first["sex"]).alias("sexes"),
        split_list(first["keywords"]).alias("keywords"),
        F.transform(categories, lambda x: x.try_cast("bigint")).alias("category_ids"),
    )
    return typed.select(
        "task_id", "reason", F.col("reason").isNull().alias("valid"),
        *[kept(F.col(c)).alias(c) for c in DECODED_COLUMNS[2:]],
    )


def decode_task_params(tasks: DataFrame) -> DataFrame:
    """One row per task: ``valid`` and the typed filter columns (all null for an invalid task).

    Absent parameters are null.  A task is invalid when its JSON is not an
    object, a used key holds a non-array, a date is missing or not an exact
    ``yyyy-MM-dd`` day, an age is not an integer or a category is not an
    integer.
    """
    return _decode_with_reason(tasks).select(*DECODED_COLUMNS)


def validate_tasks(tasks: DataFrame) -> DataFrame:
    """Every invalid task with the first reason it is rejected."""
    return _decode_with_reason(tasks).where(~F.col("valid")).select("task_id", "reason")


def valid_tasks(tasks: DataFrame) -> DataFrame:
    """The decoded rows of the valid tasks."""
    return decode_task_params(tasks).where(F.col("valid"))


def range_days(tasks: DataFrame, first, last) -> DataFrame:
    """One row per distinct task range and day in it, from ``first`` to ``last``, the days the log has.

    Cutting the ranges to the log keeps one that ends in the year 9999 small.
    """
    days = F.sequence(F.greatest("start_date", F.lit(first)), F.least("end_date", F.lit(last)))
    return (tasks.where((F.col("start_date") <= F.col("end_date")) & (F.col("start_date") <= F.lit(last))
                        & (F.col("end_date") >= F.lit(first)))
            .select("start_date", "end_date").distinct().select("*", F.explode(days).alias("range_day")))


def load_task(tasks: DataFrame, task_id) -> "DecodedTask":
    """Look one task up by id and decode it; raise ``TaskError`` if it is missing, unknown or invalid."""
    if task_id is None:
        raise TaskError("a task id is required")
    try:
        key = int(task_id)
    except (TypeError, ValueError):
        raise TaskError(f"task id {task_id!r} is not an integer") from None
    rows = _decode_with_reason(tasks.where(F.col("task_id") == F.lit(key))).collect()
    if not rows:
        raise TaskError(f"unknown task id {key}")
    if len(rows) > 1:
        raise TaskError(f"task id {key} is stored {len(rows)} times")
    row = rows[0]
    if not row["valid"]:
        raise TaskError(f"task {key} is invalid: {row['reason']}")
    return _decoded(row)


def _decoded(row) -> "DecodedTask":
    return DecodedTask(task_id=int(row["task_id"]), start_date=row["start_date"], end_date=row["end_date"],
                       params=SegmentParams.from_row(row))


def load_first_valid_task(tasks: DataFrame) -> "DecodedTask":
    """Decode the valid task with the smallest id, in one lookup; raise ``TaskError`` when none is valid."""
    rows = valid_tasks(tasks).orderBy("task_id").limit(1).collect()
    if not rows:
        raise TaskError("the task table holds no valid task")
    return _decoded(rows[0])


class DecodedTask:
    """A valid task: its id, date range and segment filters."""

    def __init__(self, task_id: int, start_date, end_date, params: SegmentParams):
        self.task_id = task_id
        self.start_date = start_date
        self.end_date = end_date
        self.params = params

    def __repr__(self) -> str:
        return f"DecodedTask({self.task_id}, {self.start_date}..{self.end_date}, {self.params})"
