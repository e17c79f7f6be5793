"""Ranks of all rows of a table by a distributed radix sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.session import stored


def radix_ranked(rows: DataFrame, keys: list[str], rank_col: str = "rank", digit_bits: int = 12, chunk_rows: int = 1 << 20) -> DataFrame:
    """``rows`` with their ranks from 1 on in ascending order of ``keys``.

    The keys are columns of type long without nulls, compared as unsigned numbers. From
    the last digit of the last key to the first of the first, each pass moves all rows to
    the places that a stable counting sort gives them: how many rows have a smaller
    digit, plus how many in earlier chunks have the same, plus the row's number among
    those of its own chunk. Digits that are the same in all rows need no pass. Rows
    with equal keys get ranks of their own, in no particular order.
    """
    names = rows.columns
    rows = stored(rows.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place")))
    varying = [F.expr(f"bit_or(row.`{key}`) ^ bit_and(row.`{key}`)") for key in keys]
    count, *varying = rows.agg(F.count("*"), *varying).first()
    chunk = F.pmod(F.xxhash64("place"), F.lit(max(1, -(-count // chunk_rows))))
    mask = (1 << digit_bits) - 1
    passes = [
        F.shiftrightunsigned(f"row.{key}", low).bitwiseAND(F.lit(mask))
        for key, bits in reversed(list(zip(keys, varying)))
        for low in range(0, 64, digit_bits)
        if (bits or 0) >> low & mask
    ]
    for digit in passes or [F.lit(0)]:
        # Chunks are of bounded size, however many rows share a digit.
        inside = F.row_number().over(Window.partitionBy("chunk", "digit").orderBy("place"))
        rows = stored(rows.select("row", "place", chunk.alias("chunk"), digit.alias("digit")).withColumn("inside", inside))
        sizes = rows.groupBy("digit", "chunk").agg(F.count("*").alias("n"))
        earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
        # One row for each value of a digit, all in one task.
        smaller = sizes.groupBy("digit").agg(F.sum("n").alias("n")).select(
            "digit", F.sum("n").over(earlier.partitionBy(F.lit(0)).orderBy("digit")).alias("smaller")
        )
        before = F.sum("n").over(earlier.partitionBy("digit").orderBy("chunk"))
        starts = sizes.select("digit", "chunk", before.alias("before")).join(smaller, "digit")
        place = F.coalesce("smaller", F.lit(0)) + F.coalesce("before", F.lit(0)) + F.col("inside") - 1
        rows = rows.join(starts, ["digit", "chunk"]).select("row", place.alias("place"))
        chunk = F.floor(F.col("place") / chunk_rows)
    return rows.select(*[F.col(f"row.`{name}`") for name in names], (F.col("place") + 1).alias(rank_col))
