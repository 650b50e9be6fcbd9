"""Shared fixtures: the Spark session and the extract directories used as job input."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import xxhash64

from tests.awkward import generate_edge_case_tables
from tests.support import write_extracts
from tidewharf.operators import history
from tidewharf.session import default_settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Spark session in a time zone far from UTC, to expose any session time zone dependency."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample extracts with about four thousand bookings."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Sample extracts with about forty thousand bookings."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Small extracts with many nulls, ties, duplicates, hot keys and extreme values."""
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Extracts with no rows."""
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def source_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty extracts."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def colliding_hashes(monkeypatch: pytest.MonkeyPatch) -> None:
    """Shrink the surrogate key hash space to force collisions."""
    monkeypatch.setattr(
        history, "_preferred_key", lambda key_columns: xxhash64(*key_columns) % 20
    )


@pytest.fixture
def nothing_is_small(spark):
    """Disable automatic broadcast joins to simulate query plans for large tables."""
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def small_partitions_count_as_skewed(spark):
    """Lower the AQE thresholds so that skew join handling triggers on the sample data."""
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with default_settings(spark, settings):
        yield
