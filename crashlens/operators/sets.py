"""Set operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` that do not occur in ``right``; NULL equals NULL.

    Columns are matched by position. Both sides are grouped together: each task
    first reduces its rows to distinct ones, so a row repeated very often, or one
    side's, is shuffled once a task, and no join is needed.
    """
    columns = left.columns
    both = left.withColumn("_excluded", F.lit(False)).unionAll(right.toDF(*columns).withColumn("_excluded", F.lit(True)))
    return both.groupBy(*columns).agg(F.bool_or("_excluded").alias("_excluded")).where("not _excluded").select(*columns)
