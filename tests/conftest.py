from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_rows
from tests.support import write_extracts
from yardstar.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a daylight saving time zone, which must not affect results. Tasks may retry once."""
    options = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def at_scale(spark: SparkSession) -> SparkSession:
    """Create a session with auto-broadcast disabled, so all inputs use salted joins and sliced windows."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["spark", "at_scale"])
def any_size(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def extracts(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes rows, keyed by table name, to a new extract directory."""
    return lambda **rows_by_table: write_extracts(
        tmp_path_factory.mktemp("extracts"), **rows_by_table
    )


@pytest.fixture(scope="session")
def awkward(extracts: Callable[..., str]) -> str:
    return extracts(**generate_edge_case_rows(seed=1))


@pytest.fixture(scope="session")
def empty(extracts: Callable[..., str]) -> str:
    return extracts()


@pytest.fixture
def root(tmp_path: Path) -> str:
    return str(tmp_path / "warehouse")
