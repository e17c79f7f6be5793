"""Lazy catalog of the six crash tables.

A catalog maps logical table names to paths. Opening a table only resolves
its metadata (file listing, Parquet footer or CSV header line); no data is
scanned until a query that uses the table runs. Every table is conformed to
its declared schema by column *name*: required columns are checked and known
columns are cast to their declared types, which is free when the stored type
already matches.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens import schemas
from crashlens.sources.csv import read_csv_table


class MissingColumnError(ValueError):
    """A required input column is absent; the message names table and column."""


def detect_format(path: str) -> str:
    """Storage format of a table path, from its extension (Parquet by default)."""
    lowered = path.rstrip("/").lower()
    for ext, fmt in ((".csv", "csv"), (".json", "json"), (".parquet", "parquet")):
        if lowered.endswith(ext):
            return fmt
    return "parquet"


def missing_columns(df: DataFrame, table: str) -> list[str]:
    """Required columns of ``table`` that ``df`` lacks (exact, case-sensitive names)."""
    present = set(df.columns)
    return [c for c in schemas.required_columns(table) if c not in present]


def require_columns(df: DataFrame, table: str) -> None:
    """Raise :class:`MissingColumnError` when ``df`` lacks a required column."""
    missing = missing_columns(df, table)
    if missing:
        raise MissingColumnError(
            f"table {table} is missing required column(s): {', '.join(missing)}"
        )


def conform(df: DataFrame, table: str) -> DataFrame:
    """Check required columns and cast known columns to their declared types.

    Column order and undeclared extra columns are kept. The casts are plain
    projections inside whole-stage codegen; Catalyst drops those that are
    no-ops.
    """
    require_columns(df, table)
    known = {f.name for f in schemas.declared_schema(table).fields}
    current = dict(df.dtypes)
    projected = []
    for name in df.columns:
        want = schemas.declared_type(name) if name in known else None
        if want is not None and current[name] != want.simpleString():
            projected.append(F.col(name).cast(want).alias(name))
        else:
            projected.append(F.col(name))
    return df.select(*projected)


def open_stored(spark: SparkSession, table: str, path: str, fmt: str | None = None) -> DataFrame:
    """Open one crash table lazily with the column names and types it is stored with.

    Parquet keeps its own types (read from the footer); CSV has none, so its
    header-named text columns are cast to the declared types; JSON is scanned
    once for the keys it has, and read with their declared types, so that a
    missing column is noticed.
    """
    fmt = fmt or detect_format(path)
    if fmt == "csv":
        return read_csv_table(spark, path, table)
    if fmt == "json":
        present = set(spark.read.option("primitivesAsString", "true").json(path).columns)
        fields = [field for field in schemas.declared_schema(table) if field.name in present]
        return spark.read.schema(T.StructType(fields)).json(path)
    if fmt == "parquet":
        return spark.read.parquet(path)
    raise ValueError(f"unsupported input format {fmt!r} for table {table}")


def open_table(spark: SparkSession, table: str, path: str, fmt: str | None = None) -> DataFrame:
    """Open one crash table lazily and conform it to its declared schema."""
    return conform(open_stored(spark, table, path, fmt), table)


class CrashTables:
    """The six crash tables, each opened on first use.

    ``paths`` maps table names (``units_use`` ...) or configuration keys
    (``Units``, ``Primary_Person`` ...) to files or folders. A name missing
    from the mapping is an error when the catalog is built.
    """

    def __init__(self, spark: SparkSession, paths: Mapping[str, str], fmt: str | None = None):
        self.spark = spark
        self.fmt = fmt
        resolved: dict[str, str] = {}
        for name, path in paths.items():
            table = schemas.CONFIG_KEYS.get(name, name)
            if table not in schemas.REQUIRED_COLUMNS:
                raise KeyError(f"unknown crash table name {name!r}")
            resolved[table] = path
        absent = [t for t in schemas.REQUIRED_COLUMNS if t not in resolved]
        if absent:
            keys = {v: k for k, v in schemas.CONFIG_KEYS.items()}
            raise KeyError(
                "configuration names no path for table(s): "
                + ", ".join(f"{keys[t]} ({t})" for t in absent)
            )
        self.paths = resolved
        self._opened: dict[str, DataFrame] = {}
        self._stored: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, fmt: str = "parquet") -> CrashTables:
        """Catalog of a folder holding ``<table>.<fmt>`` for each of the six tables."""
        return cls(
            spark,
            {t: os.path.join(folder, f"{t}.{fmt}") for t in schemas.REQUIRED_COLUMNS},
            fmt,
        )

    def table(self, name: str) -> DataFrame:
        """The table ``name`` (table name or configuration key), opened on first use."""
        table = schemas.CONFIG_KEYS.get(name, name)
        if table not in self.paths:
            raise KeyError(f"unknown crash table name {name!r}")
        if table not in self._opened:
            self._opened[table] = conform(self.stored(table), table)
        return self._opened[table]

    def stored(self, name: str) -> DataFrame:
        """The table as stored, before the declared-schema check and casts."""
        table = schemas.CONFIG_KEYS.get(name, name)
        if table not in self.paths:
            raise KeyError(f"unknown crash table name {name!r}")
        if table not in self._stored:
            self._stored[table] = open_stored(self.spark, table, self.paths[table], self.fmt)
        return self._stored[table]

    def stored_tables(self) -> dict[str, DataFrame]:
        """All six tables as stored, for the input schema check."""
        return {t: self.stored(t) for t in schemas.REQUIRED_COLUMNS}

    def is_open(self, name: str) -> bool:
        return schemas.CONFIG_KEYS.get(name, name) in self._opened

    @property
    def units(self) -> DataFrame:
        return self.table(schemas.UNITS)

    @property
    def persons(self) -> DataFrame:
        return self.table(schemas.PERSONS)

    @property
    def charges(self) -> DataFrame:
        return self.table(schemas.CHARGES)

    @property
    def damages(self) -> DataFrame:
        return self.table(schemas.DAMAGES)

    @property
    def endorsements(self) -> DataFrame:
        return self.table(schemas.ENDORSEMENTS)

    @property
    def restrictions(self) -> DataFrame:
        return self.table(schemas.RESTRICTIONS)


def catalog_summary(tables: CrashTables, names: list[str] | None = None) -> DataFrame:
    """One row per configuration name: the table it opens, its rows and columns.

    Row counts are global aggregates (partial counts per task, one final row),
    so nothing but six numbers reaches a single task.
    """
    keys = {v: k for k, v in schemas.CONFIG_KEYS.items()}
    names = names or [keys[t] for t in schemas.REQUIRED_COLUMNS]
    parts = []
    for name in names:
        table = schemas.CONFIG_KEYS.get(name, name)
        df = tables.table(name)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("name"),
                F.lit(table).alias("table"),
                F.col("rows"),
                F.lit(len(df.columns)).cast("int").alias("columns"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
