"""Shared fixtures."""

from __future__ import annotations

import io
import json
from collections.abc import Callable, Iterator

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import DataFrame, SparkSession

from tests.awkward import generate_edge_case_tables
from tests.support import sample_tables, write_tables
from tidegate.logs import LOGGER, log_to
from tidegate.operators.frames import create_literal_df
from tidegate.session import build_session

# Each example is a full batch of values and triggers a Spark job, so limit the count and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session that retries tasks once. Its time zone observes DST, which must not affect any result."""
    options = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*,2]", options)
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty(
        "derby.system.home", str(tmp_path_factory.mktemp("derby"))
    )
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a directory of sample tables that resemble production data."""
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables in which nearly every row is an edge case."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_literal_df(spark, rows, schema)


@pytest.fixture
def events() -> Iterator[Callable[[str], list[dict]]]:
    """Capture the run events logged during the test and yield a function that filters them by name."""
    stream = io.StringIO()
    handler = log_to(stream, as_json=True)

    def get_events(name: str) -> list[dict]:
        return [
            record
            for record in map(json.loads, stream.getvalue().splitlines())
            if record["event"] == name
        ]

    yield get_events
    LOGGER.removeHandler(handler)
