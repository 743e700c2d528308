"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from trendwatch.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="trendwatch-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    # Tests run on one machine, so a local checkpoint folder is fine here.
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trendwatch-ckpt-"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="trendwatch-test-")
