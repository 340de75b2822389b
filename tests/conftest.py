"""Shared fixtures: one local Spark session and the folder of landed test tables."""

from __future__ import annotations

import os

import pytest

from harmonia.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="harmonia-tests", shuffle_partitions=4,
                            extra_conf={"spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
