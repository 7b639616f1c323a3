"""Tables of the session's catalog: typed actions by load date, and whatever else is read by name."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sessionlens import schemas
from sessionlens.sources.checkpoints import run_folder


def new_database(spark: SparkSession, name: str) -> str:
    """An empty catalog database of a new name, stored in a folder of its own below the shared checkpoint folder."""
    database = f"{name}_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE `{database}` LOCATION '{run_folder(spark, name)}'")
    return database


def save_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
    """Store ``df`` as a new catalog table; one of that name must not exist."""
    df.write.format("parquet").partitionBy(*partition_by or []).saveAsTable(name)


def save_action_table(actions: DataFrame, name: str) -> None:
    """Store typed actions as a new catalog table partitioned by load date.

    Rows are gathered by date first, so that a date has few files; Spark
    spreads a large date over several tasks.
    """
    save_table(actions.hint("rebalance", "date"), name, ["date"])


def open_table(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The columns of ``schema`` from a catalog table, or from a Parquet folder if ``table`` is a path (holds a slash)."""
    df = spark.read.schema(schema).parquet(table) if "/" in table else spark.table(table)
    return df.select(*schema.names)


def open_actions(spark: SparkSession, table: str) -> DataFrame:
    """Typed actions by table name or path."""
    return open_table(spark, table, schemas.CLEAN_ACTION_SCHEMA)
