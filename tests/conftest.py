"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from scorebook.session import create_spark_session
from scorebook.sources.inputs import Inputs
from scorebook.sources.tables import Warehouse
from tests.support.awkward import generate_edge_case_tables
from tests.support.frames import write_tables


@pytest.fixture(scope="session")
def spark():
    session = create_spark_session(cores=8)
    session.sparkContext.setLogLevel("OFF")
    return session


def get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_dir():
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        {spec: [] for spec in generate_edge_case_tables()},
    )


@pytest.fixture
def awkward(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable auto-broadcast joins and partition coalescing so that small tables behave like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
