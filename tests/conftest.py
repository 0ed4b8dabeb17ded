"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from wavekit.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="wavekit-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    s = build_session(
        "local[4]",
        "wavekit-tests",
        spark__sql__shuffle__partitions="8",
        spark__sql__warehouse__dir=os.path.join(scratch, "warehouse"),
        spark__checkpoint__dir=os.path.join(scratch, "checkpoints"),
        spark__wavekit__outputDir=os.path.join(scratch, "output"),
        spark__driver__memory="4g",
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_root(), "sf0.01")
