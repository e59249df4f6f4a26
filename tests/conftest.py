"""Shared Spark session for the tests: local, UTC, small shuffles, and a
fresh storage folder per test run."""

from __future__ import annotations

import os
import sys
import uuid

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in [ROOT, os.environ.get("PYTHONPATH", "")] if p)
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from fareline.session import NAMESPACE_CONF, build_session

    # Stored tables go below the session's shared folder (a temporary one
    # when none is set), in a namespace of their own for this test run.
    session = build_session("local[8]", app_name="fareline-tests", shuffle_partitions=8,
                            conf={NAMESPACE_CONF: f"tests-{uuid.uuid4().hex}", "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    from oracle import data_dir

    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="session")
def duck_sf(sf_dir):
    from oracle import duck

    return duck(sf_dir)
