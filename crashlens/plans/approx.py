"""Approximate distinct crash counts for very large inputs.

HyperLogLog sketches are kept per task and merged, so counting distinct
crashes per group needs no set of crash ids. The sketches count small groups
exactly and estimate large ones with a standard error of about 0.7 %.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.plans import analyses, corrected

#: Binary logarithm of the number of buckets of a sketch.
SKETCH_SIZE = 14

# Exact counterparts of the estimates, for checking them (DuckDB dialect).
EXACT_INSURED_HEAVY_DAMAGE_CRASHES_SQL = """
SELECT count(DISTINCT u.CRASH_ID)::DOUBLE AS crashes
FROM units_use u
WHERE u.FIN_RESP_TYPE_ID = 'PROOF OF LIABILITY INSURANCE'
  AND ((u.VEH_DMAG_SCL_1_ID > 'DAMAGED 4' AND u.VEH_DMAG_SCL_1_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE'))
    OR (u.VEH_DMAG_SCL_2_ID > 'DAMAGED 4' AND u.VEH_DMAG_SCL_2_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE')))
  AND EXISTS (SELECT 1 FROM damages_use d WHERE d.CRASH_ID = u.CRASH_ID AND d.DAMAGED_PROPERTY = 'NONE')
"""

EXACT_ALCOHOL_ZIP_CRASHES_SQL = """
SELECT p.DRVR_ZIP, count(DISTINCT p.CRASH_ID)::DOUBLE AS crashes
FROM primary_person_use p JOIN units_use u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE p.PRSN_TYPE_ID IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE') AND p.DRVR_ZIP IS NOT NULL
  AND (coalesce(contains(u.CONTRIB_FACTR_1_ID, 'ALCOHOL'), false)
    OR coalesce(contains(u.CONTRIB_FACTR_2_ID, 'ALCOHOL'), false)
    OR coalesce(contains(u.CONTRIB_FACTR_P1_ID, 'ALCOHOL'), false))
GROUP BY p.DRVR_ZIP
"""


def approx_insured_heavy_damage_crashes(damages: DataFrame, units: DataFrame) -> DataFrame:
    """Number of distinct crashes among analysis 9's qualifying pairings (column ``crashes``).

    A crash qualifies when it has a ``NONE`` damage note and an insured,
    heavily damaged unit row. Each side is reduced to its crash ids with
    map-side combining before they meet; as the ids are then distinct, they
    are simply counted.
    """
    notes = damages.where(F.col("DAMAGED_PROPERTY") == "NONE").select("CRASH_ID").distinct()
    crashes = analyses.insured_heavy_damage_units(units).select("CRASH_ID").distinct()
    rows = crashes.join(notes, "CRASH_ID", "left_semi")
    return rows.agg(F.count("CRASH_ID").cast("double").alias("crashes"))


def approx_alcohol_zip_crashes(
    units: DataFrame,
    persons: DataFrame,
    sketch_size: int = SKETCH_SIZE,
    driver_types: Sequence[str] = corrected.DRIVERS,
) -> DataFrame:
    """Per driver ZIP, estimated distinct alcohol-related crashes of the unit's own driver."""
    pairs = corrected.alcohol_crashes_by_zip(units, persons, driver_types)
    return pairs.groupBy("DRVR_ZIP").agg(distinct_estimate("CRASH_ID", sketch_size).cast("double").alias("crashes"))


def distinct_estimate(column: str, sketch_size: int = SKETCH_SIZE) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, sketch_size))
