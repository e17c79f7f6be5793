"""Test tables by folder, and rows of Spark and DuckDB in comparable form."""

from __future__ import annotations

import os

import pytest


def data_dir(name: str) -> str:
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(base, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


def normalise(value):
    """Comparable form of a cell from Spark or DuckDB."""
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def spark_rows(df):
    return [tuple(normalise(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str):
    return [tuple(normalise(v) for v in row) for row in con.execute(sql).fetchall()]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)
