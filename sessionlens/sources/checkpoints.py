"""Where checkpoints and stream state live: the cluster's shared ``spark.checkpoint.dir``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, registered with the SparkContext.

    Raises when the session names none: a machine-local temporary folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "sessionlens", name, uuid.uuid4().hex)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and reread.

    For a result that a plan uses several times, and that is far smaller than
    what it is made from. A lost executor repeats none of the work before it.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
