"""Shared fixtures: one local session for the whole run, and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from corpusflow.session import local_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="corpusflow-tests-")
    session = local_session("4", app="corpusflow-tests", extra={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": work,
        "spark.driver.memory": "4g",
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf_big(data_root) -> str:
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


def rows(df, *order):
    """Collected rows as dicts, sorted by the given columns."""
    out = [r.asDict(recursive=True) for r in df.collect()]
    return sorted(out, key=lambda r: tuple(str(r[c]) for c in order)) if order else out
