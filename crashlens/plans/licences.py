"""Driver licence endorsements and restrictions, and exact alcohol counts per ZIP.

Endorsement and restriction codes are recorded per unit (``CRASH_ID,
UNIT_NBR``): they describe the licence of that unit's driver. A unit may have
several codes, and the same code may be recorded twice; placeholder codes
(``NONE``, ``UNKNOWN``, ``NA``) and NULL mean that nothing is recorded.
Codes are compared after trimming and upper-casing, so ``'NONE '`` and
``'none'`` are placeholders too.

Every count here is a count of distinct units (or crashes). Each side is
reduced to distinct unit keys before the sides meet, with map-side partial
aggregation, so a unit or crash with many repeated rows collapses inside
every task and no crash-wide pairing is formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.plans import corrected

CRASH = "CRASH_ID"
UNIT_KEY = ["CRASH_ID", "UNIT_NBR"]

# Codes that mean "no endorsement / restriction recorded" (after trim and upper-case).
NO_CODE = ("NONE", "UNKNOWN", "NA")


def normalised_code(column: str) -> Column:
    """The code trimmed and upper-cased; NULL stays NULL."""
    return F.upper(F.trim(F.col(column)))


def recorded_codes(df: DataFrame, column: str) -> DataFrame:
    """Distinct ``(CRASH_ID, UNIT_NBR, code)`` for real codes (no placeholder, no NULL key)."""
    code = normalised_code(column)
    return (
        df.where(code.isNotNull() & ~code.isin(*NO_CODE) & F.col("UNIT_NBR").isNotNull())
        .select(*UNIT_KEY, code.alias(column))
        .distinct()
    )


def _units_per_code(codes: DataFrame, units: DataFrame, column: str) -> DataFrame:
    """Distinct qualifying units per code, largest first, ties by code."""
    counts = codes.join(units, UNIT_KEY, "left_semi").groupBy(column).agg(F.count(F.lit(1)).alias("units"))
    return counts.orderBy(F.desc("units"), F.asc(column))


def hit_and_run_units(units: DataFrame) -> DataFrame:
    """Distinct unit keys flagged hit-and-run."""
    return units.where(F.col("VEH_HNR_FL") == "Y").select(*UNIT_KEY).distinct()


def speeding_units(charges: DataFrame) -> DataFrame:
    """Distinct unit keys with a charge mentioning speed in any letter case."""
    speeding = F.upper(F.col("CHARGE")).contains("SPEED")
    return charges.where(speeding & F.col("UNIT_NBR").isNotNull()).select(*UNIT_KEY).distinct()


def endorsement_hit_and_run(endorsements: DataFrame, units: DataFrame) -> DataFrame:
    """Per licence endorsement, the hit-and-run units whose driver holds it.

    Columns ``DRVR_LIC_ENDORS_ID, units``; one row per real endorsement code
    held by at least one hit-and-run unit. Shows, for example, how many
    drivers who left the scene carried hazardous materials.
    """
    codes = recorded_codes(endorsements, "DRVR_LIC_ENDORS_ID")
    return _units_per_code(codes, hit_and_run_units(units), "DRVR_LIC_ENDORS_ID")


def restricted_licence_speeding(restrictions: DataFrame, charges: DataFrame) -> DataFrame:
    """Per licence restriction, the units charged with speeding whose driver's licence carries it.

    Columns ``DRVR_LIC_RESTRIC_ID, units``; one row per real restriction code
    with at least one speeding unit. A charge counts as speeding when its
    text contains ``SPEED`` in any letter case (``Speeding``, ``SPEED IN
    SCHOOL ZONE`` ...).
    """
    codes = recorded_codes(restrictions, "DRVR_LIC_RESTRIC_ID")
    return _units_per_code(codes, speeding_units(charges), "DRVR_LIC_RESTRIC_ID")


def alcohol_zip_crash_counts(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Every driver ZIP with its number of distinct alcohol-related crashes.

    A crash counts for a ZIP when one of its units names alcohol among its
    contributing factors and that unit's own driver lives in the ZIP (the
    rule of the corrected top-five ZIP analysis, without the cut to five).
    Columns ``DRVR_ZIP, crashes``, largest first, ties by ZIP.
    """
    pairs = corrected.alcohol_crashes_by_zip(units, persons).distinct()
    counts = pairs.groupBy("DRVR_ZIP").agg(F.count(F.lit(1)).alias("crashes"))
    return counts.orderBy(F.desc("crashes"), F.asc("DRVR_ZIP"))
