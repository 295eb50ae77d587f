"""Shared Spark session and warehouse fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from shelfcast.session import get_session
from tests.support.warehouses import make_edge_case_tables, write_warehouse

# Every example launches Spark jobs, so use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session that rejects Cartesian products, in a time zone with midnight DST gaps."""
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.stage.maxConsecutiveAttempts": "10",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure: Callable[[str, object], None]) -> None:
    """Disable auto-broadcast joins and partition coalescing to mimic large-table plans."""
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="session")
def small_warehouse() -> str:
    """Return the path to a warehouse with about 10,000 sales lines."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_warehouse() -> str:
    """Return the path to a warehouse with about 100,000 sales lines, enough to evaluate a model."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_warehouse(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a small warehouse with nulls, duplicates, ties, extreme dates and malformed files."""
    return write_warehouse(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_warehouse(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a warehouse in which every table is empty."""
    return write_warehouse(tmp_path_factory.mktemp("empty"), {})
