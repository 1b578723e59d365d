"""Shared fixtures for the local Spark session and test data folders."""

import os
from pathlib import Path

import pytest

from offermill.session import build_session
from tests.support import LARGE_DATA_CONF, session_settings
from tests.unruly import write_empty_data_dir, write_edge_case_data_dir


def data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "offermill-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def small_dir():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def unruly_dir(tmp_path_factory):
    return write_edge_case_data_dir(tmp_path_factory.mktemp("unruly"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_data_dir(tmp_path_factory.mktemp("empty"))
