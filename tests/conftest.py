"""Shared Spark session and data directory fixtures."""

import os

import pytest

from gleanery.runtime.session import create_local_session
from tests import odd_tables


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR on which models are judged",
    )


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(cores=8, memory="6g")
    session.conf.set("spark.sql.shuffle.partitions", 4)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_spark(spark):
    """Simulate large inputs by disabling automatic broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 4)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 2
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sample_dir(data_root, request):
    return f"{data_root}/{request.config.getoption('--sample')}"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_all_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    empty_tables = {table: [] for table in odd_tables.generate_all_rows()}
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), empty_tables)
