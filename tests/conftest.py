"""Shared fixtures: one local Spark session and the corpus folders named by TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from cornice.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session("cornice-tests", cores=4, shuffle_partitions=4)
    if not s.conf.get("spark.checkpoint.dir", None) and s.sparkContext.getCheckpointDir() is None:
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cornice-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
