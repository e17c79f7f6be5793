"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets and
the ``odd`` set (nulls, repeated rows, repeated keys) comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
# Spark's Python workers import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

CRASH_TABLES = ["units_use", "primary_person_use", "charges_use", "damages_use", "endorse_use", "restrict_use", "crash_use"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[*]")
        .appName("crashlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="crashlens-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def duck_views():
    """Factory: a DuckDB connection with the crash tables of one data set as views."""
    import duckdb

    cache = {}

    def connect(folder: str):
        if folder not in cache:
            con = duckdb.connect()
            for t in CRASH_TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
            cache[folder] = con
        return cache[folder]

    return connect
