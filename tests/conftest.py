"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stargrove.runtime.session import get_session
from tests import awkward_tables
from tests.helpers import write_tables

TURKISH_LOCALE_JVM_OPTS = "-Duser.language=tr -Duser.country=TR"
# The tests run many short queries, which do not benefit from the JVM's optimising compiler.
FAST_JIT_JVM_OPTS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session with a non-UTC time zone and Turkish locale; neither may affect results."""
    session = get_session(
        "stargrove tests",
        {
            "spark.master": "local[*]",
            "spark.default.parallelism": "4",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{TURKISH_LOCALE_JVM_OPTS} {FAST_JIT_JVM_OPTS}",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.make_all_tables()
    )


@pytest.fixture(scope="session")
def learnable(tmp_path_factory: pytest.TempPathFactory) -> str:
    lines = [*awkward_tables.LINES, *awkward_tables.make_learnable_lines(600)]
    return write_tables(
        tmp_path_factory.mktemp("learnable"),
        reviews=awkward_tables.make_learnable_reviews(900),
        review_lines=[(5 * index, "a.json", line) for index, line in enumerate(lines)],
        **awkward_tables.make_fixed_tables(),
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **awkward_tables.make_fixed_tables()
    )


@pytest.fixture
def tables(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes a data directory from rows keyed by table name."""
    defaults = awkward_tables.make_fixed_tables()
    return lambda **overrides: write_tables(
        tmp_path_factory.mktemp("tables"), **defaults | overrides
    )


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")
