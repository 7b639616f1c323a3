"""Shared fixtures: one local SparkSession and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(name: str) -> str:
    """A folder of the test data: ``sf0.001``, ``sf0.01``, ``sf0.1`` or the ``odd`` copy beside them."""
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, name)
    if name == "odd" and not os.path.isdir(path):
        path = os.path.join(os.path.dirname(os.path.abspath(root.rstrip("/"))), "odd")
    return path


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]")
               .appName("sessionlens-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder for one test's output."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def tables_001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def tables_01():
    return data_dir("sf0.01")
