"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding the generated tables (sf0.001, sf0.01, sf0.1 and the
small ``odd`` copy with nulls and repeats) comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tessera.session import build_session


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tessera-test-")
    session = build_session("local[4]", "tessera-tests", shuffle_partitions=8, extra={
        "spark.checkpoint.dir": os.path.join(scratch, "ckpt"),
        "spark.tessera.outputDir": os.path.join(scratch, "out"),
        "spark.driver.memory": "4g",
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
