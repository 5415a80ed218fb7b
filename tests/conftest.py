from __future__ import annotations

import os
import tempfile

import pytest

from timepay.session import build_session


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "timepay-tests", master="local[8]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="timepay-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    path = data_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables")
    return path
