"""Shared fixtures: one local Spark session and the test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` tables comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from agentlens.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01 and sf0.1 tables")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="agentlens-test-")
    session = build_session("local[4]", app_name="agentlens-tests", shuffle_partitions=4,
                            conf={"spark.checkpoint.dir": f"{scratch}/checkpoint",
                                  "spark.local.dir": f"{scratch}/local",
                                  "spark.driver.memory": "6g"})
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoint")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def dataset_dirs() -> list[str]:
    """The small scale factors plus the dirty copy of the tables when it is present."""
    root = data_root()
    names = ["sf0.001", "sf0.01"]
    if os.path.isdir(os.path.join(root, "odd")):
        names.append("odd")
    return [os.path.join(root, n) for n in names]
