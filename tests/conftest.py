"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from walletscope.session import get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session("local[4]", shuffle_partitions=8)
    session.conf.set("spark.walletscope.output.dir", tmp_path_factory.mktemp("outputs").as_posix())
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
