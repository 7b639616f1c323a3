"""Relational task store and result tables, through Spark's JDBC source.

The caller supplies the JDBC URL, the driver class and the credentials in
``properties``; nothing is read from files in the repository.  Reads push the
task-id predicate into the database and split full reads into task-id
ranges; writes run on the executors, one transaction per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens import schemas
from sessionlens.functions.buckets import ratio_columns

TASK_TABLE = "task"
STATS_TABLE = "session_aggr_stat"

# Column order of the session statistics table.
STATS_COLUMNS = ["task_id", "session_count"] + ratio_columns()


def read_task(spark: SparkSession, url: str, task_id: int, properties: dict[str, str],
              table: str = TASK_TABLE) -> DataFrame:
    """The rows of the task table whose ``task_id`` equals ``task_id``.

    The equality filter is pushed into the database's WHERE clause.
    """
    df = spark.read.jdbc(url, table, properties=properties)
    return df.where(F.col("task_id") == F.lit(int(task_id))).select(*schemas.TASK_COLUMNS)


def task_id_bounds(spark: SparkSession, url: str, properties: dict[str, str],
                   table: str = TASK_TABLE) -> tuple[int, int] | None:
    """Smallest and largest ``task_id``, computed inside the database."""
    q = f"(SELECT MIN(task_id) AS lo, MAX(task_id) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_all_tasks(spark: SparkSession, url: str, properties: dict[str, str], num_partitions: int = 4,
                   table: str = TASK_TABLE) -> DataFrame:
    """The whole task table, read by ``num_partitions`` parallel range queries on ``task_id``.

    The ranges cover every id: Spark's first and last ranges are open-ended,
    so rows outside the sampled bounds are still read exactly once.
    """
    bounds = task_id_bounds(spark, url, properties, table)
    if bounds is None:
        return spark.read.jdbc(url, table, properties=properties).select(*schemas.TASK_COLUMNS)
    lo, hi = bounds
    df = spark.read.jdbc(url, table, column="task_id", lowerBound=lo, upperBound=hi + 1,
                         numPartitions=max(1, min(num_partitions, hi - lo + 1)), properties=properties)
    return df.select(*schemas.TASK_COLUMNS)


def append_stats(stats: DataFrame, url: str, properties: dict[str, str], table: str = STATS_TABLE) -> None:
    """Append report rows to the statistics table in its seventeen-column order.

    This is an insert, not an upsert: appending the same rows twice stores
    them twice.
    """
    stats.select(*STATS_COLUMNS).write.mode("append").jdbc(url, table, properties=properties)


def sessions_as_text_lists(sessions: DataFrame) -> DataFrame:
    """The session table with its two array columns stored as comma-joined text ('' when empty)."""
    return sessions.select(
        "session_id", "user_id",
        F.array_join("search_keywords", ",").alias("search_keywords"),
        F.array_join(F.transform("click_category_ids", lambda x: x.cast("string")), ",").alias("click_category_ids"),
        "start_time", "end_time", "visit_length", "step_length", *schemas.PROFILE_COLUMNS)


def bulk_write_sessions(sessions: DataFrame, url: str, table: str, properties: dict[str, str],
                        batch_size: int = 10000, num_partitions: int | None = None,
                        mode: str = "append") -> None:
    """Export the enriched session table in batched inserts.

    Each partition is written in JDBC batches of ``batch_size`` statements
    inside one transaction (``READ_COMMITTED``); a failing statement fails the
    task and the job instead of being ignored.  ``num_partitions`` caps the
    number of concurrent database connections.
    """
    out = sessions_as_text_lists(sessions)
    if num_partitions is not None:
        out = out.coalesce(num_partitions)
    (out.write.mode(mode)
        .option("batchsize", str(batch_size))
        .option("isolationLevel", "READ_COMMITTED")
        .jdbc(url, table, properties=properties))
