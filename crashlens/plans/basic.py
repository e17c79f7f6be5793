"""Single-operator queries over the crash tables.

Each query exercises one building block of the analyses on real columns:
projection, derived columns, the filter family, joins, grouped counts and
sums, rankings and set difference. They double as small, readable examples
of how the analyses are assembled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import schemas
from crashlens.functions import expressions as E
from crashlens.operators import aggregates, joins, ranking, sets
from crashlens.plans import analyses

CRASH = "CRASH_ID"


def count_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each input table: ``table, rows``."""
    return aggregates.count_rows(tables)


def count_by_state_and_gender(persons: DataFrame) -> DataFrame:
    """Person rows per (licence state, gender), NULL being a group."""
    return aggregates.count_by(persons, "DRVR_LIC_STATE_ID", "PRSN_GNDR_ID")


def deaths_by_make(units: DataFrame) -> DataFrame:
    """Sum of ``DEATH_CNT`` per make over unit rows (NULL make a group, NULLs skipped)."""
    return aggregates.sum_by(units, "VEH_MAKE_ID", "DEATH_CNT", "deaths")


def crashes_without_damage_note(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Distinct crashes that have units but no damage note."""
    return sets.except_distinct(units.select(CRASH), damages.select(CRASH))


def speeding_charges(charges: DataFrame) -> DataFrame:
    """Charge rows whose text contains ``SPEED`` (case-sensitive)."""
    return charges.where(E.contains_text("CHARGE", "SPEED")).select(CRASH, "UNIT_NBR", "PRSN_NBR", "CHARGE")


def unit_casualties(units: DataFrame) -> DataFrame:
    """Injuries plus deaths of each unit row, NULL if either is NULL."""
    return units.select(CRASH, "UNIT_NBR", E.add_counts("TOT_INJRY_CNT", "DEATH_CNT").alias("casualties"))


def non_numeric_plate_states(units: DataFrame) -> DataFrame:
    """Plate-state values that are not integers (NULL included) with their unit row counts."""
    kept = units.where(E.is_non_numeric_code("VEH_LIC_STATE_ID"))
    return aggregates.count_by(kept, "VEH_LIC_STATE_ID")


def hit_and_run_flags(units: DataFrame) -> DataFrame:
    """Crash id and hit-and-run flag (renamed ``hit_and_run``) of every unit row."""
    return units.select(CRASH, F.col("VEH_HNR_FL").alias("hit_and_run"))


def casualties_by_position(units: DataFrame) -> DataFrame:
    """The sum of the unit columns at zero-based positions 35 and 36 of the declared order."""
    ordered = units.select(*schemas.UNITS_COLUMNS)
    a, b = ordered.columns[35], ordered.columns[36]
    return ordered.select(
        CRASH, "UNIT_NBR", "VEH_MAKE_ID", E.add_counts(a, b).alias("TOTAL_CASUALTIES_COUNT")
    )


def gender_equality_filters(persons: DataFrame) -> DataFrame:
    """Rows with gender equal to ``MALE`` (test ``eq``) and unequal to ``FEMALE`` (test ``ne``)."""
    cols = [CRASH, "UNIT_NBR", "PRSN_NBR", "PRSN_GNDR_ID"]
    eq = persons.where(F.col("PRSN_GNDR_ID") == "MALE").select(F.lit("eq").alias("test"), *cols)
    ne = persons.where(F.col("PRSN_GNDR_ID") != "FEMALE").select(F.lit("ne").alias("test"), *cols)
    return eq.unionByName(ne)


def threshold_filters(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Rows strictly above a threshold: ``DEATH_CNT > 2`` and damage label above ``DAMAGED 4``."""
    death = persons.where(F.col("DEATH_CNT") > 2).select(
        F.lit("death").alias("test"), CRASH, "UNIT_NBR", F.col("DEATH_CNT").cast("string").alias("value")
    )
    damage = units.where(F.col("VEH_DMAG_SCL_1_ID") > schemas.DAMAGE_THRESHOLD_LABEL).select(
        F.lit("damage").alias("test"), CRASH, "UNIT_NBR", F.col("VEH_DMAG_SCL_1_ID").alias("value")
    )
    return death.unionByName(damage)


def licensed_persons(persons: DataFrame) -> DataFrame:
    """Person rows with a valid licence type."""
    return persons.where(E.is_licensed()).select(CRASH, "UNIT_NBR", "PRSN_NBR", "DRVR_LIC_TYPE_ID")


def reported_body_styles(units: DataFrame) -> DataFrame:
    """Unit rows whose body style is reported (not NULL, not a placeholder)."""
    return analyses.reported_body_style(units).select(CRASH, "UNIT_NBR", "VEH_BODY_STYL_ID")


def persons_with_zip(persons: DataFrame) -> DataFrame:
    """Person rows that have a driver ZIP code."""
    return persons.dropna(subset=["DRVR_ZIP"]).select(CRASH, "UNIT_NBR", "PRSN_NBR", "DRVR_ZIP")


def insured_heavy_damage_condition(units: DataFrame) -> DataFrame:
    """Unit rows meeting the insured heavy-damage condition of analysis 9."""
    return analyses.insured_heavy_damage_units(units).select(
        CRASH, "UNIT_NBR", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID"
    )


def unit_person_pairs(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Every (unit row, person row) pairing of a crash, built with skew-safe salting."""
    pairs = joins.pair_join(
        units.select(CRASH, "UNIT_NBR", "VEH_MAKE_ID"),
        persons.select(CRASH, F.col("UNIT_NBR").alias("PRSN_UNIT_NBR"), "PRSN_NBR", "PRSN_INJRY_SEV_ID"),
        CRASH,
    )
    return pairs.select(CRASH, "UNIT_NBR", "PRSN_UNIT_NBR", "PRSN_NBR", "VEH_MAKE_ID", "PRSN_INJRY_SEV_ID")


def triples_per_crash(charges: DataFrame, persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per crash present in all three tables: charges x persons x units rows."""
    def per_crash(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(CRASH).agg(F.count(F.lit(1)).alias(name))

    joined = per_crash(charges, "_c").join(per_crash(persons, "_p"), CRASH).join(per_crash(units, "_u"), CRASH)
    return joined.select(CRASH, (F.col("_c") * F.col("_p") * F.col("_u")).alias("triples"))


def units_with_top_colors(units: DataFrame, k: int = 10) -> DataFrame:
    """Unit rows whose colour is among the ``k`` most frequent (``NA`` excluded)."""
    kept = joins.keep_frequent_values(units, "VEH_COLOR_ID", analyses.top_vehicle_colors(units, k))
    return kept.select(CRASH, "UNIT_NBR", "VEH_COLOR_ID")


def top_color_per_body_style(units: DataFrame) -> DataFrame:
    """Most frequent colour of each body style (NULL style a group), with its count."""
    counts = aggregates.count_by(units.where(F.col("VEH_COLOR_ID").isNotNull()), "VEH_BODY_STYL_ID", "VEH_COLOR_ID")
    return ranking.top_per_group(counts, "VEH_BODY_STYL_ID", "VEH_COLOR_ID", "count")


def ranked_casualty_makes(units: DataFrame) -> DataFrame:
    """Every make with its casualty total and rank 1..n."""
    ranked = ranking.with_rank(analyses.casualty_totals(units), "TOTAL_CASUALTIES_COUNT_AGG", "VEH_MAKE_ID")
    return ranked.withColumn("rank", F.col("rank").cast("int")).orderBy("rank")


def top_zip_codes(persons: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` driver ZIP codes with most person rows."""
    counts = aggregates.count_by(persons.where(F.col("DRVR_ZIP").isNotNull()), "DRVR_ZIP")
    return ranking.top_k(counts, "count", "DRVR_ZIP", k)


def top_plate_state(units: DataFrame) -> DataFrame:
    """The plate state (NULL a group) with most unit rows, and its count."""
    return ranking.top_one(aggregates.count_by(units, "VEH_LIC_STATE_ID"), "count", "VEH_LIC_STATE_ID")


def makes_ranked_3_to_5(units: DataFrame) -> DataFrame:
    """Makes ranked 3 to 5 by unit rows, with their rank."""
    counts = aggregates.count_by(units, "VEH_MAKE_ID")
    return ranking.rank_range(counts, "count", "VEH_MAKE_ID", 3, 5, rank_col="rank")
