"""File sinks: partitioned Parquet tables that a rerun replaces instead of appending to."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def write_replacing_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_cols``; only the partitions present in ``df`` are replaced.

    Dynamic partition overwrite makes a reload of one date (or one task)
    idempotent and leaves the other partitions alone.
    """
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols)
       .parquet(path))


def write_replacing(df: DataFrame, path: str, partition_cols: list[str] | None = None) -> None:
    """Write ``df`` to ``path``, replacing whatever an earlier run wrote there."""
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    w.parquet(path)


def partition_path(base: str, column: str, value) -> str:
    """Folder of one Hive-style partition ``column=value`` under ``base``."""
    return os.path.join(base, f"{column}={value}")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any store that Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory()


def complete_partitions(spark: SparkSession, base: str, column: str) -> list[str]:
    """Values of the folders ``column=value`` under ``base`` that were each written as a table and finished."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(base).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path(base)):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(path(base))]
    return [n.split("=", 1)[1] for n in names
            if n.startswith(f"{column}=") and fs.exists(path(os.path.join(base, n, "_SUCCESS")))]
