"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("placestat-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    s = builder.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="placestat-ckpt-"))
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(s.conf.get("spark.checkpoint.dir"))
    yield s


@pytest.fixture(scope="session")
def small():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def medium():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_dir(), "odd")
