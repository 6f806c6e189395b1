"""Fixtures for a local Spark session, the sample tables and hand-written edge-case tables."""

from __future__ import annotations

import os

import pytest

from holdfast.session import build_session
from holdfast.sources.warehouse import Warehouse
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def large_data_settings():
    """Return settings that force large-data plans: no auto-broadcast or partition coalescing."""
    return {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


@pytest.fixture
def as_on_a_cluster(spark, large_data_settings):
    for key, value in large_data_settings.items():
        spark.conf.set(key, value)
    yield
    for key in large_data_settings:
        spark.conf.unset(key)


class Stopped(Exception):
    """Raised to simulate the application being killed."""


@pytest.fixture
def stop_before_writing(monkeypatch):
    """Return a helper that runs a job and simulates a crash before it appends to a given table."""

    def run_until_write(table, job):
        def raise_stopped(*_):
            raise Stopped

        with monkeypatch.context() as patch, pytest.raises(Exception) as exc_info:
            patch.setattr(table, "append", raise_stopped)
            job()
        assert exc_info.type is Stopped or "Stopped" in str(exc_info.value)

    return run_until_write
