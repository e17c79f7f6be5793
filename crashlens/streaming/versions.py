"""Tables that are replaced as a whole while others read them.

Each version is a folder of its own. It is entered in a list of versions once it
is complete, and readers take the last one listed. Older versions stay until
someone removes them. A table has one writer at a time.
"""

from __future__ import annotations

import os
import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Version(NamedTuple):
    """``through`` is the last batch of a stream that the version holds for good, if its writer said so."""

    number: int
    name: str | None
    through: int | None = None


def newest(spark: SparkSession, path: str) -> Version:
    """The newest complete version; number 0 without a name before the first."""
    try:
        listed = spark.read.schema("number long, name string, through long").parquet(os.path.join(path, "versions"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return Version(0, None)
    last = listed.agg(F.max(F.struct("number", "name", "through")).alias("last")).first()["last"]
    return Version(*last) if last else Version(0, None)


def enter(spark: SparkSession, path: str, name: str, through: int | None = None) -> None:
    """Makes the folder ``name`` in ``path``, which must be complete, the newest version."""
    entry = spark.range(1).select(
        F.lit(newest(spark, path).number + 1).cast("long").alias("number"), F.lit(name).alias("name"), F.lit(through).cast("long").alias("through")
    )
    entry.write.mode("append").parquet(os.path.join(path, "versions"))


def publish(frame: DataFrame, path: str, through: int | None = None) -> None:
    """Makes ``frame`` the newest version of the table ``path``."""
    name = f"version-{uuid.uuid4().hex}"
    frame.write.parquet(os.path.join(path, name))
    enter(frame.sparkSession, path, name, through)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the table ``path``."""
    name = newest(spark, path).name
    if name is None:
        raise FileNotFoundError(f"no version of {path} is complete yet")
    return spark.read.parquet(os.path.join(path, name))
