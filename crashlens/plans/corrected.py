"""Corrected mode: the ten analyses answering their questions as worded.

Default mode joins on ``CRASH_ID`` alone and counts pairings; these
variants count the things the questions ask about instead:

* a *unit* is a distinct ``(CRASH_ID, UNIT_NBR)``; a *person* a distinct
  ``(CRASH_ID, UNIT_NBR, PRSN_NBR)``; repeated or amended rows count once;
* a unit's *own driver* is a person row of the same unit whose
  ``PRSN_TYPE_ID`` is one of ``driver_types`` (a parameter);
* placeholders (``NA``, ``Unknown``, ``Other`` ...) are not states, and a
  missing injury count is zero.

Distinct counts are written as de-duplication followed by counting, and
joins are on unit keys, so no crash-wide pairing is ever formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens import schemas
from crashlens.functions import expressions as E
from crashlens.operators import joins, ranking
from crashlens.plans import analyses

CRASH = "CRASH_ID"
UNIT_KEY = ["CRASH_ID", "UNIT_NBR"]
PERSON_KEY = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]
DRIVERS = tuple(schemas.DRIVER_TYPES)


def own_drivers(persons: DataFrame, driver_types: Sequence[str] = DRIVERS) -> DataFrame:
    """Person rows that are the driver of their own unit."""
    return persons.where(E.is_driver("PRSN_TYPE_ID", driver_types))


# 1 -------------------------------------------------------------------------


def male_fatalities_corrected(persons: DataFrame) -> DataFrame:
    """Crashes with more than two killed males: ``CRASH_ID, killed_males``."""
    killed = persons.where((F.col("PRSN_GNDR_ID") == "MALE") & (F.col("PRSN_INJRY_SEV_ID") == "KILLED"))
    per_crash = killed.select(*PERSON_KEY).distinct().groupBy(CRASH).agg(
        F.count(F.lit(1)).alias("killed_males")
    )
    return per_crash.where(F.col("killed_males") > 2)


def male_fatalities_corrected_answer(persons: DataFrame) -> DataFrame:
    """Number of crashes with more than two killed males (column ``crashes``)."""
    return male_fatalities_corrected(persons).agg(F.count(F.lit(1)).alias("crashes"))


# 2 -------------------------------------------------------------------------


def two_wheelers_corrected(units: DataFrame) -> DataFrame:
    """Number of distinct units with a body style containing ``MOTORCYCLE``."""
    moto = units.where(E.contains_text("VEH_BODY_STYL_ID", "MOTORCYCLE")).select(*UNIT_KEY).distinct()
    return moto.agg(F.count(F.lit(1)).alias("two_wheeler_units"))


# 3 -------------------------------------------------------------------------


def _units_per_make(units: DataFrame, unit_keys: DataFrame) -> DataFrame:
    """Distinct units of ``unit_keys`` per make of their rows (not ``NA``, not NULL).

    Unit rows are de-duplicated before the semi-join, so repeated rows of one
    unit collapse inside each task instead of meeting in one join task.
    """
    makes = units.where(F.col("VEH_MAKE_ID") != "NA").select(*UNIT_KEY, "VEH_MAKE_ID").distinct()
    return makes.join(unit_keys, UNIT_KEY, "left_semi").groupBy("VEH_MAKE_ID").agg(
        F.count(F.lit(1)).alias("count")
    )


def fatal_no_airbag_makes_corrected(
    units: DataFrame, persons: DataFrame, k: int = 5, driver_types: Sequence[str] = DRIVERS
) -> DataFrame:
    """Top ``k`` makes of units whose own driver was killed with the airbag not deployed."""
    fatal = own_drivers(persons, driver_types).where(
        (F.col("PRSN_INJRY_SEV_ID") == "KILLED") & (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED")
    )
    counts = _units_per_make(units, fatal.select(*UNIT_KEY).distinct())
    return ranking.top_k(counts, "count", "VEH_MAKE_ID", k)


# 4 -------------------------------------------------------------------------


def licensed_hit_and_run_corrected(
    units: DataFrame, persons: DataFrame, driver_types: Sequence[str] = DRIVERS
) -> DataFrame:
    """Number of distinct hit-and-run units whose own driver is licensed (column ``units``)."""
    hnr = units.where(F.col("VEH_HNR_FL") == "Y").select(*UNIT_KEY).distinct()
    licensed = own_drivers(persons, driver_types).where(E.is_licensed()).select(*UNIT_KEY).distinct()
    return hnr.join(licensed, UNIT_KEY, "left_semi").agg(F.count(F.lit(1)).alias("units"))


# 5 -------------------------------------------------------------------------


def non_female_states_corrected(persons: DataFrame) -> DataFrame:
    """Per licence state, distinct crashes that involve no female person, largest first.

    One scan of ``persons``: rows are reduced to distinct ``(crash, state)``
    with a female flag (map-side combined, so a crash keeps at most one row
    per state), and a window over each crash's few reduced rows tells
    whether any person of the crash is female.
    """
    state = F.col("DRVR_LIC_STATE_ID")
    valid = state.isNotNull() & ~state.isin(schemas.STATE_PLACEHOLDERS)
    female = F.coalesce(F.col("PRSN_GNDR_ID") == "FEMALE", F.lit(False))
    per_state = (
        persons.where(valid | female)
        .select(CRASH, F.when(valid, state).alias("DRVR_LIC_STATE_ID"), female.alias("_female"))
        .groupBy(CRASH, "DRVR_LIC_STATE_ID")
        .agg(F.max("_female").alias("_female"))
    )
    any_female = F.max("_female").over(Window.partitionBy(CRASH))
    kept = per_state.withColumn("_crash_female", any_female).where(
        ~F.col("_crash_female") & F.col("DRVR_LIC_STATE_ID").isNotNull()
    )
    counts = kept.groupBy("DRVR_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("crashes"))
    return counts.orderBy(*ranking.ranking_order("crashes", ["DRVR_LIC_STATE_ID"]))


def non_female_states_corrected_answer(persons: DataFrame) -> DataFrame:
    """The state with most crashes involving no female person; no row when none."""
    return ranking.top_one(
        non_female_states_corrected(persons), "crashes", "DRVR_LIC_STATE_ID"
    ).select("DRVR_LIC_STATE_ID")


# 6 -------------------------------------------------------------------------


def casualty_makes_corrected(units: DataFrame, lo: int = 3, hi: int = 5) -> DataFrame:
    """Makes ranked ``lo`` to ``hi`` by injuries plus deaths, a missing count being zero."""
    totals = analyses.casualty_totals(units, missing_as_zero=True)
    return ranking.rank_range(totals, "TOTAL_CASUALTIES_COUNT_AGG", "VEH_MAKE_ID", lo, hi)


# 7 -------------------------------------------------------------------------


def body_style_ethnicity_corrected(units: DataFrame, persons: DataFrame) -> DataFrame:
    """For each body style, the most frequent ethnicity among persons of that same unit."""
    u = analyses.reported_body_style(units).groupBy(*UNIT_KEY, "VEH_BODY_STYL_ID").agg(
        F.count(F.lit(1)).alias("_lw")
    )
    p = analyses.reported_ethnicity(persons).groupBy(*UNIT_KEY, "PRSN_ETHNICITY_ID").agg(
        F.count(F.lit(1)).alias("_rw")
    )
    counts = joins.pair_weights(u, p, UNIT_KEY).groupBy("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID").agg(
        F.sum("pairs").alias("count")
    )
    return ranking.top_per_group(counts, "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "count", keep_measure=False)


# 8 -------------------------------------------------------------------------

ALCOHOL_FACTORS = ["CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID"]


def alcohol_crashes_by_zip(
    units: DataFrame, persons: DataFrame, driver_types: Sequence[str] = DRIVERS
) -> DataFrame:
    """(``DRVR_ZIP``, ``CRASH_ID``) of alcohol-related units and their own drivers.

    Both sides are de-duplicated per unit before they meet, so the semi-join
    sees at most one row per (unit, ZIP). A crash can still appear once per
    unit; callers count distinct crashes.
    """
    alcohol_units = units.where(E.any_contains(ALCOHOL_FACTORS, "ALCOHOL")).select(*UNIT_KEY).distinct()
    drivers = own_drivers(persons, driver_types).where(F.col("DRVR_ZIP").isNotNull()).select(
        *UNIT_KEY, "DRVR_ZIP"
    ).distinct()
    return drivers.join(alcohol_units, UNIT_KEY, "left_semi").select("DRVR_ZIP", CRASH)


def alcohol_zip_codes_corrected(
    units: DataFrame, persons: DataFrame, k: int = 5, driver_types: Sequence[str] = DRIVERS
) -> DataFrame:
    """Top ``k`` driver ZIP codes by distinct alcohol-related crashes of the unit's own driver."""
    counts = alcohol_crashes_by_zip(units, persons, driver_types).distinct().groupBy("DRVR_ZIP").agg(
        F.count(F.lit(1)).alias("count")
    )
    return ranking.top_k(counts, "count", "DRVR_ZIP", k)


# 9 -------------------------------------------------------------------------


def insured_heavy_damage_corrected(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Distinct insured crashes with a numeric damage level above four and no damaged property.

    A crash with no damage note qualifies; one with any non-NULL note other
    than ``NONE`` does not.
    """
    insured = units.where(
        (F.col("FIN_RESP_TYPE_ID") == schemas.LIABILITY_INSURANCE) & E.heavy_damage_level()
    ).select(CRASH).distinct()
    damaged = damages.where(
        F.col("DAMAGED_PROPERTY").isNotNull() & (F.col("DAMAGED_PROPERTY") != "NONE")
    ).select(CRASH).distinct()
    return insured.join(damaged, CRASH, "left_anti")


def insured_heavy_damage_corrected_answer(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Number of rows of :func:`insured_heavy_damage_corrected` (column ``crashes``)."""
    return insured_heavy_damage_corrected(units, damages).agg(F.count(F.lit(1)).alias("crashes"))


# 10 ------------------------------------------------------------------------


def top_charged_plate_states(charges: DataFrame, units: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` non-numeric, non-NULL plate states with most charges on their units.

    Charges join their unit on ``(CRASH_ID, UNIT_NBR)``; repeated rows
    multiply, computed as per-unit counts multiplied together.
    """
    c = charges.where(F.col("UNIT_NBR").isNotNull()).groupBy(*UNIT_KEY).agg(F.count(F.lit(1)).alias("_lw"))
    u = units.where(
        F.col("VEH_LIC_STATE_ID").isNotNull() & E.is_non_numeric_code("VEH_LIC_STATE_ID")
    ).groupBy(*UNIT_KEY, "VEH_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("_rw"))
    counts = joins.pair_weights(c, u, UNIT_KEY).groupBy("VEH_LIC_STATE_ID").agg(
        F.sum("pairs").alias("charges")
    )
    return ranking.top_k(counts, "charges", "VEH_LIC_STATE_ID", k)


def speeding_makes_corrected(
    charges: DataFrame,
    persons: DataFrame,
    units: DataFrame,
    k: int = 5,
    n_colors: int = 10,
    n_states: int = 25,
    driver_types: Sequence[str] = DRIVERS,
) -> DataFrame:
    """Top ``k`` makes of distinct units charged with speeding.

    A unit qualifies when a charge on it contains ``SPEED``, its own driver
    is licensed, and one of its rows has both a top colour (by unit rows) and
    a top-charged plate state.
    """
    colors = analyses.top_vehicle_colors(units, n_colors)
    states = top_charged_plate_states(charges, units, n_states)
    # One pass over units: flag each row against both top lists (at most
    # n_colors and n_states rows, so broadcast), reduce to distinct
    # (unit, make) rows, and let a window over each unit's few rows say
    # whether any row of the unit is listed.
    flagged = (
        units.select(*UNIT_KEY, "VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID")
        .join(F.broadcast(colors.select("VEH_COLOR_ID", F.lit(True).alias("_color"))), "VEH_COLOR_ID", "left")
        .join(F.broadcast(states.select("VEH_LIC_STATE_ID", F.lit(True).alias("_state"))), "VEH_LIC_STATE_ID", "left")
        .select(*UNIT_KEY, "VEH_MAKE_ID", F.coalesce(F.col("_color") & F.col("_state"), F.lit(False)).alias("_listed"))
        .groupBy(*UNIT_KEY, "VEH_MAKE_ID")
        .agg(F.max("_listed").alias("_listed"))
    )
    unit_listed = F.max("_listed").over(Window.partitionBy(*UNIT_KEY))
    makes = flagged.withColumn("_unit_listed", unit_listed).where(
        F.col("_unit_listed") & (F.col("VEH_MAKE_ID") != "NA")
    ).select(*UNIT_KEY, "VEH_MAKE_ID")
    speeding = charges.where(E.contains_text("CHARGE", "SPEED") & F.col("UNIT_NBR").isNotNull()).select(
        *UNIT_KEY
    ).distinct()
    licensed = own_drivers(persons, driver_types).where(E.is_licensed()).select(*UNIT_KEY).distinct()
    qualifying = makes.join(speeding, UNIT_KEY, "left_semi").join(licensed, UNIT_KEY, "left_semi")
    counts = qualifying.groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("count"))
    return ranking.top_k(counts, "count", "VEH_MAKE_ID", k)
