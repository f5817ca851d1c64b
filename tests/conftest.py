"""Shared Spark session for the tests: local, small shuffles, UTC, no UI.

The input folders come from ``TEST_DATA_DIR`` (holding ``sf0.001``,
``sf0.01``, ``sf0.1`` and ``odd``). Written output goes to a fresh scratch
folder named as the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
TESTS = os.path.dirname(os.path.abspath(__file__))
for path in (ROOT, TESTS):
    if path not in sys.path:
        sys.path.insert(0, path)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="starmart-tests-")
    # Python workers import the package and test helpers from these folders.
    os.environ["PYTHONPATH"] = os.pathsep.join(
        p for p in [ROOT, TESTS, os.environ.get("PYTHONPATH", "")] if p
    )
    session = (
        SparkSession.builder.master("local[8]")
        .appName("starmart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark):
    """A fresh folder below the session's shared folder."""
    base = spark.conf.get("spark.checkpoint.dir")
    os.makedirs(base, exist_ok=True)
    return tempfile.mkdtemp(prefix="case-", dir=base)
