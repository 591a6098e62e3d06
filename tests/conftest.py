"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding the sf0.001, sf0.01 and sf0.1 tables.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from contrail.session import build_session

TABLES = ["raw_departures", "raw_weather", "airport_directory", "departure_payloads",
          "weather_payloads"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="contrail-test-ckpt-")
    session = build_session("local[4]", app_name="contrail-tests", shuffle_partitions=4,
                            extra_conf={"spark.checkpoint.dir": ckpt})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_root(data_root) -> str:
    return os.path.join(data_root, "odd")
