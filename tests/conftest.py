"""Shared fixtures: one local Spark session and DuckDB views over the exports.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` exports comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

EXPORTS = ("shoppers", "order_headers", "order_lines", "landing_files", "order_updates",
           "club_purchases")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def work_dir():
    return tempfile.mkdtemp(prefix="basketry-tests-")


@pytest.fixture(scope="session")
def spark(work_dir):
    session = (SparkSession.builder.master("local[8]")
               .appName("basketry-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", os.path.join(work_dir, "warehouse"))
               .config("spark.checkpoint.dir", os.path.join(work_dir, "checkpoints"))
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture
def checkpointed_plans(spark, monkeypatch):
    """The plans, as they ran, of all tables that are checkpointed during a test."""
    plans = []
    frame = type(spark.range(1))
    checkpoint = frame.checkpoint

    def recorded(self, *args, **kwargs):
        stored = checkpoint(self, *args, **kwargs)
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return stored

    monkeypatch.setattr(frame, "checkpoint", recorded)
    return plans
