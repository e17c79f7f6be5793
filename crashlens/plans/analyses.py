"""The ten crash analyses in default mode.

Each function takes DataFrames and returns a lazy DataFrame; nothing runs
until the result is written or collected. The semantics are deliberately
fixed by the batch report's definitions, quirks included: joins between tables are on
``CRASH_ID`` alone, so every unit of a crash is paired with every person (and
charge) of that crash, and counts are counts of such pairings. Ranked
results break ties by key ascending, NULL last.

Where only the number of pairings matters, the pairings are never built:
each side is aggregated per crash first and the counts are multiplied
(:func:`crashlens.operators.joins.pair_weights`). Where the pairings are the
result (analyses 4 and 9), :func:`crashlens.operators.joins.pair_join`
builds them with salting for crashes that would overload one task.

The functions ``*_counts`` return the counts behind a ranking, uncut. Each
crash adds to them by itself, so the counts of two sets of whole crashes add up
to those of both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens import schemas
from crashlens.functions import expressions as E
from crashlens.operators import joins, ranking
from crashlens.operators.aggregates import sum_by

CRASH = "CRASH_ID"


def _per_crash(df: DataFrame, *attrs: str, weight: str) -> DataFrame:
    """Row count per crash and attributes (map-side combined)."""
    return df.groupBy(CRASH, *attrs).agg(F.count(F.lit(1)).alias(weight))


# 1 -------------------------------------------------------------------------


def male_fatalities(persons: DataFrame) -> DataFrame:
    """Person rows of males whose own death count exceeds two (all columns).

    The test is per person row: ``PRSN_GNDR_ID = 'MALE'`` and
    ``DEATH_CNT > 2``; rows are not grouped by crash.
    """
    return persons.where((F.col("PRSN_GNDR_ID") == "MALE") & (F.col("DEATH_CNT") > 2)).select(
        *schemas.PERSONS_COLUMNS
    )


def male_fatalities_answer(persons: DataFrame) -> DataFrame:
    """Number of rows of :func:`male_fatalities` (column ``count``)."""
    return male_fatalities(persons).agg(F.count(F.lit(1)).alias("count"))


# 2 -------------------------------------------------------------------------


def two_wheelers(units: DataFrame) -> DataFrame:
    """Unit rows whose body style contains ``MOTORCYCLE`` (case-sensitive), all columns."""
    return units.where(E.contains_text("VEH_BODY_STYL_ID", "MOTORCYCLE")).select(*schemas.UNITS_COLUMNS)


def two_wheelers_answer(units: DataFrame) -> DataFrame:
    """Number of rows of :func:`two_wheelers` (column ``count``)."""
    return two_wheelers(units).agg(F.count(F.lit(1)).alias("count"))


# 3 -------------------------------------------------------------------------


def fatal_no_airbag_counts(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Crash pairings of each make with a killed person whose airbag did not deploy.

    Every unit of the crash is credited, not only the unit of the person.
    Make ``NA`` (and NULL) is left out.
    """
    u = _per_crash(units.where(F.col("VEH_MAKE_ID") != "NA"), "VEH_MAKE_ID", weight="_lw")
    p = _per_crash(
        persons.where(
            (F.col("PRSN_INJRY_SEV_ID") == "KILLED") & (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED")
        ),
        weight="_rw",
    )
    return joins.pair_weights(u, p, [CRASH]).groupBy("VEH_MAKE_ID").agg(F.sum("pairs").alias("count"))


def fatal_no_airbag_makes(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` makes with the largest :func:`fatal_no_airbag_counts`."""
    return ranking.top_k(fatal_no_airbag_counts(units, persons), "count", "VEH_MAKE_ID", k)


# 4 -------------------------------------------------------------------------


def _hit_and_run_units(units: DataFrame) -> DataFrame:
    return units.where(F.col("VEH_HNR_FL") == "Y")


def _licensed_persons(persons: DataFrame) -> DataFrame:
    return persons.where(E.is_licensed("DRVR_LIC_TYPE_ID"))


def licensed_hit_and_run(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Every (hit-and-run unit, licensed person) pairing of a crash, duplicates kept.

    Columns ``CRASH_ID, VEH_HNR_FL, DRVR_LIC_TYPE_ID``.
    """
    return joins.pair_join(
        _hit_and_run_units(units).select(CRASH, "VEH_HNR_FL"),
        _licensed_persons(persons).select(CRASH, "DRVR_LIC_TYPE_ID"),
        CRASH,
    )


def licensed_hit_and_run_answer(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Number of rows of :func:`licensed_hit_and_run`, from per-crash counts only."""
    u = _per_crash(_hit_and_run_units(units), weight="_lw")
    p = _per_crash(_licensed_persons(persons), weight="_rw")
    return joins.pair_weights(u, p, [CRASH]).agg(
        F.coalesce(F.sum("pairs"), F.lit(0)).cast("long").alias("count")
    )


# 5 -------------------------------------------------------------------------


def non_female_counts(persons: DataFrame) -> DataFrame:
    """Non-female person rows per driver licence state.

    ``PRSN_GNDR_ID <> 'FEMALE'`` drops NULL gender; NULL state is a group and
    placeholders such as ``NA`` count as states.
    """
    return persons.where(F.col("PRSN_GNDR_ID") != "FEMALE").groupBy("DRVR_LIC_STATE_ID").agg(
        F.count(F.lit(1)).alias("count")
    )


def non_female_states(persons: DataFrame) -> DataFrame:
    """Every state of :func:`non_female_counts`, largest first."""
    return non_female_counts(persons).orderBy(*ranking.ranking_order("count", ["DRVR_LIC_STATE_ID"]))


def non_female_states_answer(persons: DataFrame) -> DataFrame:
    """The state of the first row of :func:`non_female_states`; no row when it is empty."""
    return ranking.top_one(non_female_counts(persons), "count", "DRVR_LIC_STATE_ID").select("DRVR_LIC_STATE_ID")


# 6 -------------------------------------------------------------------------


def casualty_totals(units: DataFrame, missing_as_zero: bool = False) -> DataFrame:
    """Per make (not ``NA``, not NULL): summed injuries plus deaths.

    By default a row adds ``TOT_INJRY_CNT + DEATH_CNT``, nothing when either
    is NULL, and a make whose rows are all NULL totals NULL.
    ``missing_as_zero`` counts a NULL count as zero instead.
    """
    add = E.add_counts_as_zero if missing_as_zero else E.add_counts
    kept = units.where(F.col("VEH_MAKE_ID") != "NA")
    return sum_by(kept, "VEH_MAKE_ID", add("TOT_INJRY_CNT", "DEATH_CNT"), "TOTAL_CASUALTIES_COUNT_AGG")


def casualty_makes(units: DataFrame, lo: int = 3, hi: int = 5) -> DataFrame:
    """Makes ranked ``lo`` to ``hi`` by summed injuries plus deaths (NULL totals last)."""
    return ranking.rank_range(casualty_totals(units), "TOTAL_CASUALTIES_COUNT_AGG", "VEH_MAKE_ID", lo, hi)


# 7 -------------------------------------------------------------------------


def reported_body_style(units: DataFrame) -> DataFrame:
    return units.where(F.col("VEH_BODY_STYL_ID").isNotNull() & ~F.col("VEH_BODY_STYL_ID").isin(schemas.BODY_STYLE_PLACEHOLDERS))


def reported_ethnicity(persons: DataFrame) -> DataFrame:
    return persons.where(
        F.col("PRSN_ETHNICITY_ID").isNotNull() & ~F.col("PRSN_ETHNICITY_ID").isin(schemas.ETHNICITY_PLACEHOLDERS)
    )


def body_style_ethnicity_counts(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Crash pairings of each body style and ethnicity, from per-crash counts."""
    u = _per_crash(reported_body_style(units), "VEH_BODY_STYL_ID", weight="_lw")
    p = _per_crash(reported_ethnicity(persons), "PRSN_ETHNICITY_ID", weight="_rw")
    return joins.pair_weights(u, p, [CRASH]).groupBy("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID").agg(
        F.sum("pairs").alias("count")
    )


def body_style_ethnicity(units: DataFrame, persons: DataFrame) -> DataFrame:
    """For each body style, the ethnicity most often paired with it in crashes.

    Ties break by ethnicity ascending. No count column.
    """
    counts = body_style_ethnicity_counts(units, persons)
    return ranking.top_per_group(counts, "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "count", keep_measure=False)


# 8 -------------------------------------------------------------------------


def alcohol_zip_counts(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Crash pairings of each driver ZIP code with a unit that names alcohol as a factor.

    A unit row counts when ``CONTRIB_FACTR_1_ID`` or ``CONTRIB_FACTR_2_ID``
    contains ``ALCOHOL``; a person row counts when its ZIP is not NULL.
    """
    u = _per_crash(
        units.where(E.either_contains("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "ALCOHOL")),
        weight="_lw",
    )
    p = _per_crash(persons.where(F.col("DRVR_ZIP").isNotNull()), "DRVR_ZIP", weight="_rw")
    return joins.pair_weights(u, p, [CRASH]).groupBy("DRVR_ZIP").agg(F.sum("pairs").alias("count"))


def alcohol_zip_codes(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` driver ZIP codes with the largest :func:`alcohol_zip_counts`."""
    return ranking.top_k(alcohol_zip_counts(units, persons), "count", "DRVR_ZIP", k)


# 9 -------------------------------------------------------------------------


def _no_property_damage(damages: DataFrame) -> DataFrame:
    return damages.where(F.col("DAMAGED_PROPERTY") == "NONE")


def insured_heavy_damage_units(units: DataFrame) -> DataFrame:
    """Unit rows with liability insurance and a damage label above ``DAMAGED 4`` (text order)."""
    return units.where((F.col("FIN_RESP_TYPE_ID") == schemas.LIABILITY_INSURANCE) & E.heavy_damage_label())


def insured_heavy_damage(damages: DataFrame, units: DataFrame) -> DataFrame:
    """Every (``NONE`` damage note, insured heavily damaged unit) pairing of a crash.

    Columns: ``CRASH_ID, DAMAGED_PROPERTY`` then the other unit columns in
    table order; duplicates kept.
    """
    d = _no_property_damage(damages).select(CRASH, "DAMAGED_PROPERTY")
    u = insured_heavy_damage_units(units).select(*schemas.UNITS_COLUMNS)
    return joins.pair_join(d, u, CRASH)


def insured_heavy_damage_answer(damages: DataFrame, units: DataFrame) -> DataFrame:
    """The ``CRASH_ID`` of every row of :func:`insured_heavy_damage`, duplicates kept."""
    d = _no_property_damage(damages).select(CRASH)
    u = insured_heavy_damage_units(units).select(CRASH)
    return joins.pair_join(d, u, CRASH)


# 10 ------------------------------------------------------------------------


def colors_and_states(units: DataFrame) -> DataFrame:
    """Number of unit rows for each colour and plate state; both top lists come from this one count."""
    return units.groupBy("VEH_COLOR_ID", "VEH_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("rows"))


def _most_frequent(counted: DataFrame, column: str, valid: Column, k: int) -> DataFrame:
    # A filter on the column would be pushed below the shared count and split it in two.
    counts = counted.groupBy(column).agg(F.sum(F.when(valid, F.col("rows"))).alias("count")).where("count is not null")
    return ranking.top_k(counts, "count", column, k)


def most_frequent_states(counted: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` non-numeric plate states with most rows in :func:`colors_and_states` (NULL counts as a value)."""
    return _most_frequent(counted, "VEH_LIC_STATE_ID", E.is_non_numeric_code("VEH_LIC_STATE_ID"), k)


def most_frequent_colors(counted: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` colours other than ``NA`` (and NULL) with most rows in :func:`colors_and_states`."""
    return _most_frequent(counted, "VEH_COLOR_ID", F.col("VEH_COLOR_ID") != "NA", k)


def top_plate_states(units: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` non-numeric plate states with most unit rows (NULL counts as a value)."""
    return most_frequent_states(colors_and_states(units), k)


def top_vehicle_colors(units: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` colours other than ``NA`` (and NULL) with most unit rows."""
    return most_frequent_colors(colors_and_states(units), k)


def speeding_counts(charges: DataFrame, persons: DataFrame, units: DataFrame, *attributes: str) -> DataFrame:
    """Triples (speeding charge, licensed person, unit) of a crash, counted by attributes of the unit.

    The triples are never built: per crash, the counts of qualifying charges,
    persons and units are multiplied.
    """
    u = _per_crash(units, *attributes, weight="_nu")
    c = _per_crash(charges.where(E.contains_text("CHARGE", "SPEED")), weight="_nc")
    p = _per_crash(_licensed_persons(persons), weight="_np")
    return u.join(c.hint("merge"), CRASH).join(p.hint("merge"), CRASH).groupBy(*attributes).agg(
        F.sum(F.col("_nu") * F.col("_nc") * F.col("_np")).alias("count")
    )


def speeding_makes(
    charges: DataFrame,
    persons: DataFrame,
    units: DataFrame,
    k: int = 5,
    n_colors: int = 10,
    n_states: int = 25,
) -> DataFrame:
    """The ``k`` makes with the largest :func:`speeding_counts`.

    Units are limited to the most frequent colours and non-numeric plate
    states (both ranked over all unit rows). Make ``NA`` and NULL count as
    makes here.
    """
    kept_units = joins.keep_frequent_values(
        joins.keep_frequent_values(units, "VEH_COLOR_ID", top_vehicle_colors(units, n_colors)),
        "VEH_LIC_STATE_ID",
        top_plate_states(units, n_states),
    )
    return ranking.top_k(speeding_counts(charges, persons, kept_units, "VEH_MAKE_ID"), "count", "VEH_MAKE_ID", k)
