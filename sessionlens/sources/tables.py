"""Reading the stored tables with their declared schemas.

Every reader passes an explicit schema, so nothing is inferred and a
projection or filter on the returned DataFrame reaches the Parquet scan
(column pruning, pushed filters, row-group skipping).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sessionlens import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read Parquet at ``path`` with an explicit schema (no inference)."""
    return spark.read.schema(schema).parquet(path)


def scan_actions(spark: SparkSession, path: str) -> DataFrame:
    """The raw action log exactly as stored: twelve columns, text untouched."""
    return read_table(spark, path, schemas.ACTION_SCHEMA)


def scan_users(spark: SparkSession, path: str) -> DataFrame:
    """The whole user profile dimension as stored, repeated rows kept."""
    return read_table(spark, path, schemas.USER_SCHEMA)


def scan_tasks(spark: SparkSession, path: str) -> DataFrame:
    """The analysis task table as stored."""
    return read_table(spark, path, schemas.TASK_SCHEMA)


def scan_packed_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Legacy packed session records."""
    return read_table(spark, path, schemas.PACKED_SCHEMA)


def scan_record_patches(spark: SparkSession, path: str) -> DataFrame:
    """Field patches against the packed session records."""
    return read_table(spark, path, schemas.PATCH_SCHEMA)


@dataclass(frozen=True)
class Tables:
    """The project's tables in one folder, each read lazily with its schema."""

    spark: SparkSession
    tables_dir: str

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)

    @property
    def actions(self) -> DataFrame:
        return scan_actions(self.spark, self.path("visit_actions"))

    @property
    def users(self) -> DataFrame:
        return scan_users(self.spark, self.path("user_profiles"))

    @property
    def tasks(self) -> DataFrame:
        return scan_tasks(self.spark, self.path("analysis_tasks"))

    @property
    def page_flow_tasks(self) -> DataFrame:
        """Requests for page flows, in the form of analysis tasks and under ids of their own."""
        return scan_tasks(self.spark, self.path("page_flow_tasks"))

    @property
    def packed_sessions(self) -> DataFrame:
        return scan_packed_sessions(self.spark, self.path("packed_sessions"))

    @property
    def record_patches(self) -> DataFrame:
        return scan_record_patches(self.spark, self.path("record_patches"))
