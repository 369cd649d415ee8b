"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from ferrule.session import local_session


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="ferrule-test-ckpt-")
    session = local_session(cores=4, shuffle_partitions=4, app="ferrule-tests", checkpoint_dir=folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="ferrule-test-")
