"""Casualties and blood alcohol by place and time, with all subtotals, and how sure a ranking of makes is."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions import expressions as E
from crashlens.plans.crash_records import CRASH, NO_DATE, PERSON_KEY, UNIT_KEY, current_records
from crashlens.plans.licences import normalised_code
from crashlens.plans.risk import SEVERE


def known_code(column: str) -> Column:
    """The code trimmed and upper-cased, ``UNKNOWN`` for NULL, so that NULL is free to stand for all codes."""
    return F.coalesce(normalised_code(column), F.lit("UNKNOWN"))


def placed_crashes(crashes: DataFrame) -> DataFrame:
    """``CRASH_ID``, ``county`` and ``month`` of the crashes with a date."""
    dated = current_records(crashes).where(f"CRASH_DATE is not null and CRASH_DATE != date'{NO_DATE}'")
    return dated.select(CRASH, known_code("CNTY_ID").alias("county"), F.trunc("CRASH_DATE", "month").alias("month"))


def casualty_cube(crashes: DataFrame, units: DataFrame, persons: DataFrame) -> DataFrame:
    """Persons killed and severely injured by county, month and body style of their vehicle, with all subtotals.

    NULL in ``county``, ``month`` or ``body_style`` stands for all of them; what isn't known is
    ``UNKNOWN``. ``severe`` includes the killed. Repeated and amended rows of a person count once, and
    crashes without a date don't count. The subtotals are made from the sums, so that
    no table is read or shuffled once for each of them.
    """
    hurt = persons.where(F.col("PRSN_INJRY_SEV_ID").isin(SEVERE)).groupBy(*PERSON_KEY).agg(
        F.max(F.col("PRSN_INJRY_SEV_ID") == "KILLED").cast("long").alias("killed")
    )
    by_unit = hurt.groupBy(*UNIT_KEY).agg(F.sum("killed").alias("killed"), F.count("*").alias("severe"))
    styles = units.groupBy(*UNIT_KEY).agg(F.max(normalised_code("VEH_BODY_STYL_ID")).alias("body_style"))
    sums = [F.sum(name).alias(name) for name in ("killed", "severe")]
    by_style = by_unit.join(styles, UNIT_KEY, "left").fillna("UNKNOWN", ["body_style"]).groupBy(CRASH, "body_style").agg(*sums)
    cells = by_style.join(placed_crashes(crashes), CRASH).groupBy("county", "month", "body_style").agg(*sums)
    return cells.cube("county", "month", "body_style").agg(*sums)


#: A blood alcohol result as typed; anything else is no result.
BAC_TEXT = r"^\s*[0-9]{0,2}\.?[0-9]{1,6}\s*$"


def alcohol_percentiles(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Median and 95th percentile of the blood alcohol of tested persons by county and month.

    NULL in ``month`` stands for all months, in ``county`` for all counties as well. ``tested`` counts
    the persons. The percentiles are exact: there are few different results, so persons
    are counted by result, and the counts serve a month as well as the whole state.
    """
    result = F.when(F.col("PRSN_BAC_TEST_RSLT").rlike(BAC_TEXT), F.trim("PRSN_BAC_TEST_RSLT").try_cast("double"))
    tested = persons.select(*PERSON_KEY, result.alias("bac")).where("bac is not null").groupBy(*PERSON_KEY).agg(F.max("bac").alias("bac"))
    by_crash = tested.groupBy(CRASH, "bac").agg(F.count("*").alias("n"))
    counts = by_crash.join(placed_crashes(crashes), CRASH).groupBy("county", "month", "bac").agg(F.sum("n").alias("n"))
    median, p95 = (F.percentile("bac", share, F.col("n")) for share in (0.5, 0.95))
    return counts.rollup("county", "month").agg(F.sum("n").alias("tested"), median.alias("median"), p95.alias("p95"))


#: The probabilities of at most 0, 1, 2, ... events where one is expected.
POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])

#: Makes whose sums a task holds before it passes them on.
MAKES_AT_ONCE = 1 << 13


def resampling_weights(crash_ids: np.ndarray, samples: int) -> np.ndarray:
    """How often each crash is drawn in each sample, a row for each crash: Poisson numbers that depend on its id alone.

    Column 0 is 1 throughout: the crashes as they are.
    """
    mixed = crash_ids.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.arange(1, samples + 2, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
    weights = np.searchsorted(POISSON, (mixed >> np.uint64(11)) * 2.0**-53, side="right")
    weights[:, 0] = 1
    return weights


def make_intervals(units: DataFrame, samples: int = 200) -> DataFrame:
    """Makes by injuries plus deaths, with 95 % intervals of the sum and of the rank.

    The intervals come from ``samples`` bootstrap samples of whole crashes, all drawn in one
    pass: each crash counts a random number of times, one on average. Columns:
    ``make``, ``casualties``, ``casualties_low``, ``casualties_high``, ``rank``, ``rank_low`` and
    ``rank_high``. Ties go to the make that comes first in the alphabet. A missing count is zero; makes
    without casualties, and units without a make, are left out.
    """
    make = known_code("VEH_MAKE_ID")
    by_crash = units.where(~make.isin("NA", "UNKNOWN", "")).groupBy(CRASH, make.alias("make")).agg(
        F.sum(E.add_counts_as_zero("TOT_INJRY_CNT", "DEATH_CNT")).alias("n")
    )

    def resampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}

        def passed_on() -> pa.RecordBatch:
            columns = [pa.array(list(sums), pa.string()), pa.array(list(sums.values()), pa.list_(pa.int64()))]
            return pa.RecordBatch.from_arrays(columns, ["make", "sums"])

        for batch in batches:
            makes = batch.column("make").dictionary_encode()
            codes = makes.indices.to_numpy()
            order = np.argsort(codes, kind="stable")
            drawn = resampling_weights(batch.column(CRASH).to_numpy()[order], samples) * batch.column("n").to_numpy()[order, None]
            firsts = np.flatnonzero(np.diff(codes[order], prepend=-1))
            for name, row in zip(makes.dictionary.to_pylist(), np.add.reduceat(drawn, firsts) if len(firsts) else []):
                sums[name] = sums[name] + row if name in sums else row
            if len(sums) > MAKES_AT_ONCE:
                yield passed_on()
                sums.clear()
        yield passed_on()

    parts = by_crash.where("n > 0").mapInArrow(resampled, "make string, sums array<long>")
    totals = parts.select("make", F.posexplode("sums").alias("sample", "n")).groupBy("make", "sample").agg(F.sum("n").alias("n"))
    # A sample has one row for each make.
    ranks = totals.withColumn("rank", F.row_number().over(Window.partitionBy("sample").orderBy(F.desc("n"), "make")))

    def bounds(column: str, name: str) -> list[Column]:
        drawn = f"CASE WHEN sample > 0 THEN {column} END"
        ends = (("low", 0.025), ("high", 0.975))
        own = F.max(F.when(F.col("sample") == 0, F.col(column))).alias(name)
        return [own, *[F.expr(f"percentile_disc({share}D) WITHIN GROUP (ORDER BY {drawn})").cast("long").alias(f"{name}_{end}") for end, share in ends]]

    return ranks.groupBy("make").agg(*bounds("n", "casualties"), *bounds("rank", "rank"))
