"""Intermediate tables and files in the folder that all executors share."""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of ``name`` below ``spark.checkpoint.dir``.

    Where that setting is missing, as in tests, the folder lies in the
    warehouse, which is shared too. Nothing here removes the folder: results
    are read from it lazily.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir() \
        or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_runs")
    return os.path.join(root, "llm", name, uuid.uuid4().hex)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and reread, so that a lost executor never repeats the work before it."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_output(folder: str, name: str):
    """A new binary file in a shared folder, written by one task; closes with ``with``."""
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path)
    return fs.open_output_stream(f"{path}/{name}")


def open_input(folder: str, name: str):
    """A file of a shared folder for reading anywhere in it, mapped into memory where the folder allows it."""
    fs, path = FileSystem.from_uri(folder)
    local = isinstance(fs, LocalFileSystem)
    return pa.memory_map(f"{path}/{name}") if local else fs.open_input_file(f"{path}/{name}")
