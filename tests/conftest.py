"""Shared fixtures: one local Spark session, the sample-data folders and an SQL engine."""

from __future__ import annotations

import os
import tempfile

import pytest

from priorsight.session import build_session
from tests.compare import sql_engine


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="priorsight-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def duck_small(sf_small):
    return sql_engine(sf_small)


@pytest.fixture(scope="session")
def duck_mid(sf_mid):
    return sql_engine(sf_mid)
