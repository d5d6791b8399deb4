"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; a sibling ``odd`` folder (nulls, repeated rows and keys) is used
when present.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tradelens.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tradelens-tests-")
    s = build_session("local[4]", "tradelens-tests", shuffle_partitions=4,
                      extra={"spark.checkpoint.dir": scratch, "spark.driver.memory": "4g"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


def data_dirs() -> list[str]:
    root = os.environ.get("TEST_DATA_DIR", "")
    dirs = [os.path.join(root, "sf0.001")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(root, "odd")):
        odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        dirs.append(odd)
    return dirs
