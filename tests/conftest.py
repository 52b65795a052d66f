"""Shared fixtures for the Spark session and sample tables."""

import os

import pytest

from lendframe.session import build_session


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="the folder under TEST_DATA_DIR that jobs are run on",
    )


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request):
    return get_sample_dir(request.config.getoption("--tables"))


@pytest.fixture(scope="session")
def training_dir():
    """Return a sample data directory with enough labelled loans for meaningful holdout accuracy."""
    return get_sample_dir("sf0.01")


@pytest.fixture
def without_broadcast(spark):
    """Disable automatic broadcast joins so that joins shuffle, as they would on large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
