"""Deterministic rankings: top-k, rank ranges, full ranking and top-per-group.

Every ranking breaks ties by its key ascending with NULL last, so results do
not depend on partitioning or task timing.

* ``top_k`` / ``rank_range`` / ``top_one`` plan as ``TakeOrderedAndProject``:
  each task keeps at most ``hi`` rows and one task merges them, so nothing
  larger than ``k`` rows per task is ever gathered.
* ``with_rank`` numbers a whole table without a single-partition window: a
  row's rank is the number of rows of earlier tasks plus its place in its own.
* ``top_per_group`` is an aggregation (``min`` of a struct), so it has
  partial, map-side combining and no window over an unbounded group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.session import stored


def ranking_order(measure: str, keys: Sequence[str]) -> list[Column]:
    """Measure descending (NULL last), then keys ascending (NULL last)."""
    return [F.desc_nulls_last(measure), *[F.asc_nulls_last(k) for k in keys]]


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def top_k(df: DataFrame, measure: str, key: str | Sequence[str], k: int) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties by key ascending, NULL last."""
    return df.orderBy(*ranking_order(measure, _keys(key))).limit(k)


def top_one(df: DataFrame, measure: str, key: str | Sequence[str]) -> DataFrame:
    """At most one row: the key with the largest measure."""
    return top_k(df, measure, key, 1)


def rank_range(
    df: DataFrame, measure: str, key: str | Sequence[str], lo: int, hi: int, rank_col: str | None = None
) -> DataFrame:
    """Rows ranked ``lo`` to ``hi`` (1-based, inclusive) in ranking order.

    With ``rank_col`` the rank is added as a column; it is numbered over at
    most ``hi`` rows, so the window stays bounded.
    """
    if lo < 1 or hi < lo:
        raise ValueError(f"invalid rank range {lo}..{hi}")
    keys = _keys(key)
    order = ranking_order(measure, keys)
    if rank_col is None:
        return df.orderBy(*order).offset(lo - 1).limit(hi - lo + 1)
    head = df.orderBy(*order).limit(hi)
    ranked = head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.where(F.col(rank_col) >= lo).orderBy(rank_col)


def with_rank(df: DataFrame, measure: str, key: str | Sequence[str], rank_col: str = "rank") -> DataFrame:
    """Every row with its 1-based position in ranking order, computed in parallel.

    The table is sorted once, over all tasks, and stored with each row's task and
    place in it. A row's rank is that place plus the rows of earlier tasks, whose
    number comes from the stored table too: a second sort could cut it elsewhere.
    The key must identify rows uniquely for the order to be total. The result is in no particular order.
    """
    order = ranking_order(measure, _keys(key))
    placed = stored(df.orderBy(*order).select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place")))
    placed = placed.select("row", F.shiftright("place", 33).alias("task"), F.col("place").bitwiseAND(F.lit((1 << 33) - 1)).alias("place"))
    earlier = Window.partitionBy(F.lit(0)).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task of the sort.
    before = placed.groupBy("task").agg(F.count("*").alias("rows")).select("task", F.sum("rows").over(earlier).alias("before"))
    rank = F.coalesce("before", F.lit(0)) + F.col("place") + 1
    return placed.join(F.broadcast(before), "task").select(*[F.col(f"row.`{name}`") for name in df.columns], rank.alias(rank_col))


def top_per_group(
    df: DataFrame, group: str, value: str, measure: str, keep_measure: bool = True
) -> DataFrame:
    """Per ``group``, the ``value`` with the largest ``measure``; ties by value ascending.

    Implemented as ``min(struct(-measure, value))`` per group, an ordinary
    aggregate with map-side partial combining: a group holding a third of
    all rows costs no more than any other. ``value`` must not be NULL.
    """
    best = F.min(F.struct((-F.col(measure)).alias("neg"), F.col(value).alias("v"))).alias("_best")
    out = df.groupBy(group).agg(best)
    cols = [F.col(group), F.col("_best.v").alias(value)]
    if keep_measure:
        cols.append((-F.col("_best.neg")).alias(measure))
    return out.select(*cols)
