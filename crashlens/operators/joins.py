"""Join operators that stay fast when one crash holds a large share of the rows.

Most crash analyses join tables on ``CRASH_ID`` alone, which pairs every row
of one table with every row of the other inside a crash. Two strategies keep
this linear in the input instead of quadratic in the largest crash:

* **Count, then multiply.** When only counts of pairs are needed, each side
  is first aggregated to ``(CRASH_ID, attribute) -> rows`` (with map-side
  partial aggregation, so a hot crash collapses inside every task), the
  small aggregates are joined, and the product of the two counts is summed.
  See :func:`pair_weights`.
* **Salted pair join.** When the pairs themselves are the result,
  :func:`pair_join` is a plain join for ordinary crashes. The rows of a crash
  with very many pairs are dealt over a grid of buckets, so that no task
  emits more than a budget of its pairs.

Broadcasts are forced only for tables with a size bound that does not grow
with the data: the top-k list of ``keep_frequent_values`` (at most ``k``
rows) and the hot keys of ``pair_join`` (fewer than ``HOT_KEYS``). Tables with
rows for each crash are merged instead: from a few columns of a large file
Spark expects so little data that it would send millions of crashes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pairs that one bucket of a split key should emit at most.
PAIR_BUDGET = 2_000_000
#: A key is split only if it has more than this part of all pairs, so that fewer keys than this can be.
HOT_KEYS = 100_000


def keep_frequent_values(df: DataFrame, column: str, top_values: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` is one of ``top_values[column]``.

    ``top_values`` must be a top-k result (at most k rows), which makes the
    broadcast safe. NULL in the list matches nothing.
    """
    return df.join(F.broadcast(top_values.select(column)), column, "left_semi")


def pair_weights(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_weight: str = "_lw",
    right_weight: str = "_rw",
    out: str = "pairs",
) -> DataFrame:
    """Join two pre-aggregated sides and multiply their row counts.

    Both sides hold one row per (join key, attribute) with a row count; the
    result has one row per matching combination with ``out`` = product of
    the counts, i.e. the number of raw-row pairs it stands for.
    """
    joined = left.join(right.hint("merge"), list(on), "inner")
    return joined.withColumn(out, F.col(left_weight) * F.col(right_weight)).drop(left_weight, right_weight)


def hot_keys(left: DataFrame, right: DataFrame, key: str, pair_budget: int) -> DataFrame:
    """Keys with more pairs than ``pair_budget``, and into how many parts each side's rows are to be dealt.

    Any two parts of a key have about ``pair_budget`` pairs at most. Only the key
    columns are read.
    """
    counts = left.groupBy(key).agg(F.count(F.lit(1)).cast("double").alias("_ln")).join(
        right.groupBy(key).agg(F.count(F.lit(1)).cast("double").alias("_rn")).hint("merge"), key
    )
    pairs = F.col("_ln") * F.col("_rn")
    least = F.greatest(F.lit(float(pair_budget)), counts.agg(F.sum(pairs) / HOT_KEYS).scalar())
    # Up to the square root of the budget the rows of the right side stay together.
    together = F.least(F.col("_rn"), F.sqrt(F.lit(float(pair_budget))))
    return counts.where(pairs > least).select(
        key,
        F.ceil(F.col("_ln") * together / pair_budget).cast("int").alias("_left_parts"),
        F.ceil(F.col("_rn") / together).cast("int").alias("_right_parts"),
    )


def pair_join(left: DataFrame, right: DataFrame, key: str, pair_budget: int = PAIR_BUDGET) -> DataFrame:
    """Inner equi-join on ``key`` emitting every pair of rows, repeats multiplying.

    ``left`` and ``right`` must share only ``key``. The output has ``key``
    once, then the other columns of ``left`` and of ``right``: exactly the
    rows of ``left.join(right, key)``, in no particular order.

    The rows of keys with more than ``pair_budget`` pairs are numbered and dealt
    into parts; each part of one side meets each part of the other in a bucket
    of its own. The inputs should come from files or stored tables, whose rows
    keep their numbers when a task is repeated.
    """
    shared = (set(left.columns) & set(right.columns)) - {key}
    if shared:
        raise ValueError(f"pair_join sides share columns besides {key}: {shared}")
    hot = F.broadcast(hot_keys(left, right, key, pair_budget))

    ordinary = left.join(hot.select(key), key, "left_anti").join(right.hint("merge"), key)
    n_tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each row of a hot key with its part, once for each part of the other side."""
        part = F.pmod("_number", f"{own}_parts").cast("int").alias(own)
        copies = F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1)).alias(other)
        # A fixed number of partitions: few rows stand for many pairs, and would else be put into one task.
        numbered = side.withColumn("_number", F.monotonically_increasing_id()).join(hot, key)
        return numbered.select(*side.columns, part, copies).repartition(n_tasks, key, "_left", "_right")

    split = dealt(left, "_left", "_right").join(dealt(right, "_right", "_left").hint("merge"), [key, "_left", "_right"])
    return ordinary.unionByName(split.drop("_left", "_right"))
