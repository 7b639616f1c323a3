"""Comparing a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["visit_actions", "user_profiles", "analysis_tasks", "page_flow_tasks", "packed_sessions", "record_patches"]


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return v


def compare(df, sql: str, tables_dir: str, max_show: int = 5):
    """Return None when equal as multisets of rows (same column names), else a description."""
    spark_cols = df.columns
    spark_rows = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    cols, rows = duckdb_rows(sql, tables_dir)
    if [c.lower() for c in cols] != [c.lower() for c in spark_cols]:
        return f"columns differ: spark {spark_cols} vs sql {cols}"
    sql_rows = Counter(tuple(_norm(x) for x in r) for r in rows)
    if spark_rows == sql_rows:
        return None
    only_spark = list((spark_rows - sql_rows).elements())[:max_show]
    only_sql = list((sql_rows - spark_rows).elements())[:max_show]
    return (f"rows differ: spark {sum(spark_rows.values())} vs sql {sum(sql_rows.values())}\n"
            f"  only in spark: {only_spark}\n  only in sql: {only_sql}")
