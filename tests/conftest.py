"""Shared fixtures: one local session for the whole test run, and the test-data folders."""

from __future__ import annotations

import os

import pytest

from marketscope.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(app="marketscope-tests", cores="4", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def oracle_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")
