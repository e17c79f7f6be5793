"""One spelling for each label in the crash tables."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Columns of free labels beside those whose names end in ``_ID``.
FREE_LABELS = ["CHARGE", "DAMAGED_PROPERTY"]


def label_columns(rows: DataFrame) -> list[str]:
    """The text columns that hold labels."""
    return [f.name for f in rows.schema if isinstance(f.dataType, T.StringType) and (f.name.endswith("_ID") or f.name in FREE_LABELS)]


def replaced_spellings(rows: DataFrame) -> DataFrame:
    """``column``, ``value``, ``standard`` and ``rows`` of each label that has a more frequent spelling.

    Labels of one column are the same if they are equal once upper-cased and stripped of
    all but letters and digits; those without any stay as they are. The standard is
    the spelling with the most rows, the first in order among equals.
    """
    labels = F.array(*[F.struct(F.lit(name).alias("column"), F.col(name).alias("value")) for name in label_columns(rows)])
    counts = rows.select(F.inline(labels)).where("value is not null").groupBy("column", "value").agg(F.count("*").alias("rows"))
    counts = counts.withColumn("same", F.regexp_replace(F.upper("value"), r"[^\p{L}\p{Nd}]+", "")).where("same != ''")
    most = Window.partitionBy("column", "same").orderBy(F.desc("rows"), "value")
    return counts.withColumn("standard", F.first("value").over(most)).where("value != standard").select("column", "value", "standard", "rows")


def with_standard_labels(rows: DataFrame, spellings: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with the labels of each column in ``spellings`` (``value`` and ``standard``) replaced; all else stays."""
    columns = rows.columns
    for name, known in spellings.items():
        known = known.select(F.col("value").alias("_value"), F.col("standard").alias("_standard"))
        rows = rows.join(known, F.col(name) == F.col("_value"), "left")
        rows = rows.withColumn(name, F.coalesce("_standard", name)).select(*columns)
    return rows


def clean_labels(tables: dict[str, DataFrame], target: str, scratch: str) -> DataFrame:
    """Writes each table with standard labels as ``<table>.parquet`` to the new folder ``target``.

    Returns every spelling that was replaced: ``table``, ``column``, ``value``, ``standard``
    and ``rows``. The list is kept in the new folder ``scratch`` by table and column, so
    that each column's own part has a known size: Spark sends small ones to all
    tasks and shuffles the rows for a large one. Cleaning again replaces nothing.
    """
    found = reduce(DataFrame.unionAll, [replaced_spellings(rows).select(F.lit(name).alias("table"), "*") for name, rows in tables.items()])
    found.repartition("table", "column").write.partitionBy("table", "column").parquet(scratch)
    spark = found.sparkSession
    listed = spark.read.schema(found.schema).parquet(scratch).select(*found.columns)
    # One row for each column of a table, at most.
    changed = {tuple(row) for row in listed.select("table", "column").distinct().collect()}
    for name, rows in tables.items():
        own = {
            column: spark.read.schema("value string, standard string").parquet(os.path.join(scratch, f"table={name}", f"column={column}"))
            for column in label_columns(rows)
            if (name, column) in changed
        }
        with_standard_labels(rows, own).write.parquet(os.path.join(target, f"{name}.parquet"))
    return listed
