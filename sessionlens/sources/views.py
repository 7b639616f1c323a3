"""Exposing the action log and user profiles to SQL under their catalog names."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens import schemas


def register_views(actions: DataFrame, users: DataFrame,
                   action_view: str = schemas.ACTION_VIEW, user_view: str = schemas.USER_VIEW) -> None:
    """Register the action log and the user profiles as temporary views."""
    actions.select(*schemas.ACTION_COLUMNS).createOrReplaceTempView(action_view)
    users.select(*schemas.USER_COLUMNS).createOrReplaceTempView(user_view)


def query_views(spark: SparkSession, sql: str, args: dict[str, Any] | None = None) -> DataFrame:
    """Run parameterised SQL (named ``:markers``) over the registered views."""
    return spark.sql(sql, args=args or {})


def view_row_counts(spark: SparkSession,
                    view_names: tuple[str, ...] = (schemas.ACTION_VIEW, schemas.USER_VIEW)) -> DataFrame:
    """One row per view: its name and the number of rows a full SQL scan returns."""
    parts = [query_views(spark, f"SELECT :name AS view_name, count(*) AS row_count FROM IDENTIFIER(:name)",
                         {"name": v}) for v in view_names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("view_name").cast("string"), F.col("row_count").cast("bigint"))
