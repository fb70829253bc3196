"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from genehood.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, app="genehood-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="genehood-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def workdir(tmp_path) -> str:
    return str(tmp_path)
