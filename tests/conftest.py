"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from paidtrail.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (no default on purpose)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="paidtrail-test-")
    conf = {"spark.sql.shuffle.partitions": "8", "spark.paidtrail.tables.dir": f"{scratch}/tables"}
    session = build_session("paidtrail-tests", master="local[*]", conf=conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="paidtrail-case-")
