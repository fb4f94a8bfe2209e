"""Shared fixtures: one local session for the whole test run and the data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from fulltime.params import RUN_TIME_CONF
from fulltime.session import build_session, use_checkpoint_dir_if_unset

# The landed test tables are a snapshot; matches after this moment are unplayed.
SNAPSHOT_TIME = "2026-07-15 00:00:00"


def data_dir(name: str) -> str:
    """Folder ``name`` (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "fulltime-tests",
        master="local[*]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false",
              "spark.driver.memory": "6g"},
    )
    use_checkpoint_dir_if_unset(session, tempfile.mkdtemp(prefix="fulltime-ckpt-"))
    session.conf.set(RUN_TIME_CONF, SNAPSHOT_TIME)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder for tables a test writes."""
    return tempfile.mkdtemp(prefix="fulltime-test-")
