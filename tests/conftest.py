"""Shared Spark session and input table fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from marketweave.session import session_builder, settings
from tests.awkward import build_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a local Spark session in UTC+05:45 to expose any use of local hours or dates.

    Failed tasks are retried once to mimic task retries on a cluster.
    """
    session = (
        session_builder("marketweave-tests")
        .master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_sample() -> str:
    """Return the path to sample tables with a few thousand events."""
    return _get_sample_path("sf0.001")


@pytest.fixture(scope="session")
def medium_sample() -> str:
    """Return the path to sample tables large enough to evaluate models and estimates."""
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write small edge-case tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Write empty tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path) -> str:
    """Return the path to an output directory that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture
def as_if_large(spark, monkeypatch) -> Iterator[None]:
    """Force large-input code paths on small data: multiple partitions and no auto-broadcast joins."""
    monkeypatch.setattr("marketweave.session.MIN_ROWS_PER_TASK", 4)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
