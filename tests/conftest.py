"""Shared fixtures for the Spark session and source table directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelflift.session import build_session
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.tables import write_sources


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("local[*]", {"spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _sample_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def make_sources(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., str]:
    """Return a factory that writes rows, keyed by table name, to a new source directory. Other tables are empty."""
    return lambda **tables: write_sources(tmp_path_factory.mktemp("sources"), tables)


@pytest.fixture(scope="session")
def odd_dir(make_sources: Callable[..., str]) -> str:
    return make_sources(**generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(make_sources: Callable[..., str]) -> str:
    return make_sources()


@pytest.fixture
def warehouse_dir(tmp_path: Path) -> str:
    return str(tmp_path / "warehouse")
