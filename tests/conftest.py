"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from flightloom import schemas
from flightloom.operators import latest
from flightloom.session import get_session
from flightloom.storage.warehouse import Warehouse
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local SparkSession in a time zone with daylight saving. Results must not depend on the time zone."""
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.stage.maxConsecutiveAttempts": "20",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the sample dataset (about 34,000 raw flights)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case tables with frequent nulls, duplicates, ties and boundary values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing an empty version of every input table."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in schemas.TABLES}
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Return an empty warehouse whose path requires URI escaping."""
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def ranked_ids(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Record the flight IDs of rows that are flagged as candidate duplicates and therefore shuffled and sorted."""
    flight_ids = []
    original_first_per_key = latest.first_per_key

    def spy_first_per_key(df, key, order):
        flight_ids.extend(
            sorted(flight_id for (flight_id,) in df.select("flight_id").collect())
        )
        return original_first_per_key(df, key, order)

    monkeypatch.setattr(latest, "first_per_key", spy_first_per_key)
    return flight_ids
