"""Declared schemas of the stored tables and of the tables the library derives."""

from pyspark.sql import types as T

# Raw action log: one row per search, click, order, pay or page view.
ACTION_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("action_time", T.StringType()),
    T.StructField("search_keyword", T.StringType()),
    T.StructField("click_category_id", T.LongType()),
    T.StructField("click_product_id", T.LongType()),
    T.StructField("order_category_ids", T.StringType()),
    T.StructField("order_product_ids", T.StringType()),
    T.StructField("pay_category_ids", T.StringType()),
    T.StructField("pay_product_ids", T.StringType()),
])

ACTION_COLUMNS = [f.name for f in ACTION_SCHEMA.fields]

# The four comma-separated id lists of order and pay actions.
ID_LIST_COLUMNS = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]

# User dimension; a user id may have several rows (versions or repeats).
USER_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("professional", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("sex", T.StringType()),
])

USER_COLUMNS = [f.name for f in USER_SCHEMA.fields]

# Analysis requests; task_param is a JSON object of arrays.
TASK_SCHEMA = T.StructType([
    T.StructField("task_id", T.LongType()),
    T.StructField("task_name", T.StringType()),
    T.StructField("create_time", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("finish_time", T.StringType()),
    T.StructField("task_type", T.StringType()),
    T.StructField("task_status", T.StringType()),
    T.StructField("task_param", T.StringType()),
])

TASK_COLUMNS = [f.name for f in TASK_SCHEMA.fields]

# Legacy export of sessions as pipe-joined key=value records.
PACKED_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("packed", T.StringType()),
    T.StructField("exported_at", T.TimestampNTZType()),
])

# Field patches against the legacy records.
PATCH_SCHEMA = T.StructType([
    T.StructField("patch_id", T.LongType()),
    T.StructField("record_id", T.LongType()),
    T.StructField("field", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("patched_at", T.TimestampNTZType()),
])

# Typed action table produced by cleaning the raw log.
CLEAN_ACTION_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("action_time", T.TimestampNTZType()),
    T.StructField("search_keyword", T.StringType()),
    T.StructField("click_category_id", T.LongType()),
    T.StructField("click_product_id", T.LongType()),
] + [T.StructField(c, T.ArrayType(T.LongType())) for c in ID_LIST_COLUMNS])

CLEAN_ACTION_COLUMNS = [f.name for f in CLEAN_ACTION_SCHEMA.fields]

# One row per session.
SESSION_COLUMNS = [
    "session_id", "user_id", "search_keywords", "click_category_ids",
    "start_time", "end_time", "visit_length", "step_length",
]

# Demographic columns attached from the owner's profile row.
PROFILE_COLUMNS = ["age", "professional", "city", "sex"]

ENRICHED_SESSION_COLUMNS = SESSION_COLUMNS + PROFILE_COLUMNS

# Names under which the action log and the user profiles are exposed to SQL.
ACTION_VIEW = "user_visit_action"
USER_VIEW = "user_info"
