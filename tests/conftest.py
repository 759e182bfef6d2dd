"""Shared fixtures for the Spark session and input table directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from tests.rows import write_tables

pytest.register_assert_rewrite("tests.compare")

settings.register_profile(
    "spark", max_examples=8, deadline=None, derandomize=True, database=None
)
settings.load_profile("spark")

# Reduce Spark's per-job overhead, which dominates test runtime.
TEST_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:+UseTransparentHugePages",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    work_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=TEST_SPARK_CONF)
        .config("spark.sql.warehouse.dir", str(work_dir / "warehouse"))
        # Use a time zone with daylight saving to verify that results do not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(work_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture
def spark_setting(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(small_tables, tmp_path_factory) -> str:
    """The small tables with nulls, duplicates, malformed text and key skew (one visitor has over a third of the log)."""
    return write_edge_case_tables(small_tables, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
