"""Fixtures shared by all tests."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from hypothesis import HealthCheck, settings

from flaresight.queries.catalog import all_queries
from flaresight.session import build_session
from tests.builders import write_tables
from tests.odd_tables import build_edge_case_tables

settings.register_profile(
    "repeatable",
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session with a large UTC offset, to expose time zone dependencies."""
    session = build_session(
        "flaresight-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Path to the supplied dataset at a scale factor large enough to exercise every query."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Path to the supplied dataset at a scale factor large enough to evaluate model accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def output(tmp_path):
    """Output path that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic large inputs."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Path to a dataset with edge-case rows and hot keys."""
    return write_tables(tmp_path_factory.mktemp("odd"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Path to a dataset of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request):
    """Parametrize a test over the supplied and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark):
    """Map each (query ``name``, ``folder`` fixture) the module tests to an Arrow table future.

    Queries over small tables spend most of their time waiting, so they run concurrently.
    """

    def run_query(query_name: str, input_dir: str):
        return all_queries()[query_name](spark, input_dir).toArrow()

    tests = [item for item in request.session.items if item.module is request.module]
    cases = [
        (test.callspec.params["name"], test.callspec.params["folder"]) for test in tests
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (query_name, fixture_name): pool.submit(
                run_query, query_name, request.getfixturevalue(fixture_name)
            )
            for query_name, fixture_name in cases
        }
