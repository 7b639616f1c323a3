"""Builders for small made-up tables used by the tests."""

from __future__ import annotations

from sessionlens import schemas


def actions_df(spark, rows):
    """Action rows from dicts; missing columns are null."""
    cols = schemas.ACTION_COLUMNS
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, schemas.ACTION_SCHEMA)


def users_df(spark, rows):
    """Profile rows from (user_id, age, professional, city, sex) tuples."""
    data = [(u, f"user{u}", f"name{u}", a, p, c, s) for u, a, p, c, s in rows]
    return spark.createDataFrame(data, schemas.USER_SCHEMA)


def tasks_df(spark, params):
    """Task rows from (task_id, task_param) pairs."""
    data = [(t, f"task{t}", "2026-01-01 00:00:00", None, None, "session", "new", p) for t, p in params]
    return spark.createDataFrame(data, schemas.TASK_SCHEMA)


def act(session, user, time, date=None, keyword=None, category=None, **extra):
    """One made-up action; the load date defaults to the date part of the time."""
    row = {"session_id": session, "user_id": user, "action_time": time,
           "date": date if date is not None else (time.split(" ")[0] if time else None),
           "search_keyword": keyword, "click_category_id": category}
    row.update(extra)
    return row
