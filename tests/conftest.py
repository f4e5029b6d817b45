"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from girolake.session import create_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = create_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def regular() -> str:
    """Return the path to production-like extracts."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    """Return the path to extracts ten times the size of ``regular``, for estimates and models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def hostile(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write adversarial extracts with many nulls, ties, duplicate keys and broken foreign keys."""
    return made_up.write_extracts(
        tmp_path_factory.mktemp("hostile"), **made_up.generate_adversarial_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write extracts with no rows."""
    return made_up.write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["regular", "hostile", "empty"])
def extracts(request: pytest.FixtureRequest) -> str:
    """Parametrise a test over the ``regular``, ``hostile`` and ``empty`` datasets."""
    return request.getfixturevalue(request.param)
