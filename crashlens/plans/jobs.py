"""Folder-level entry points.

Each job takes a session and a folder holding the six crash tables as
``<table>.parquet`` (``units_use.parquet``, ``primary_person_use.parquet``,
...) and returns the lazy result DataFrame of one query. Use
:class:`crashlens.sources.catalog.CrashTables` directly for other layouts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from crashlens import schemas
from crashlens.plans import analyses, approx, basic, casualties, corrected, crash_records, labels, licences, offences, patterns, release, risk
from crashlens.session import scratch_folder, stored
from crashlens.sources.catalog import CrashTables, catalog_summary, open_table
from crashlens.sources.schema_check import check_input_schemas


def tables(spark: SparkSession, folder: str) -> CrashTables:
    """The tables of ``folder`` as it is now; files added later are seen by the next call."""
    return CrashTables.from_folder(spark, folder)


# The ten analyses, default mode ----------------------------------------------


def male_fatalities_job(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.male_fatalities(tables(spark, folder).persons)


def male_fatalities_answer_job(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.male_fatalities_answer(tables(spark, folder).persons)


def two_wheelers_job(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.two_wheelers(tables(spark, folder).units)


def two_wheelers_answer_job(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.two_wheelers_answer(tables(spark, folder).units)


def fatal_no_airbag_makes_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return analyses.fatal_no_airbag_makes(t.units, t.persons)


def licensed_hit_and_run_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return analyses.licensed_hit_and_run(t.units, t.persons)


def licensed_hit_and_run_answer_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return analyses.licensed_hit_and_run_answer(t.units, t.persons)


def non_female_states_job(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.non_female_states(tables(spark, folder).persons)


def non_female_states_answer_job(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.non_female_states_answer(tables(spark, folder).persons)


def casualty_makes_job(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.casualty_makes(tables(spark, folder).units)


def body_style_ethnicity_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return analyses.body_style_ethnicity(t.units, t.persons)


def alcohol_zip_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return analyses.alcohol_zip_codes(t.units, t.persons)


def insured_heavy_damage_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return analyses.insured_heavy_damage(t.damages, t.units)


def insured_heavy_damage_answer_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return analyses.insured_heavy_damage_answer(t.damages, t.units)


def speeding_makes_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return analyses.speeding_makes(t.charges, t.persons, t.units)


def top_plate_states_job(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.top_plate_states(tables(spark, folder).units)


def top_vehicle_colors_job(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.top_vehicle_colors(tables(spark, folder).units)


# Corrected mode --------------------------------------------------------------


def male_fatalities_corrected_job(spark: SparkSession, folder: str) -> DataFrame:
    return corrected.male_fatalities_corrected(tables(spark, folder).persons)


def male_fatalities_corrected_answer_job(spark: SparkSession, folder: str) -> DataFrame:
    return corrected.male_fatalities_corrected_answer(tables(spark, folder).persons)


def two_wheelers_corrected_job(spark: SparkSession, folder: str) -> DataFrame:
    return corrected.two_wheelers_corrected(tables(spark, folder).units)


def fatal_no_airbag_makes_corrected_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return corrected.fatal_no_airbag_makes_corrected(t.units, t.persons)


def licensed_hit_and_run_corrected_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return corrected.licensed_hit_and_run_corrected(t.units, t.persons)


def non_female_states_corrected_job(spark: SparkSession, folder: str) -> DataFrame:
    return corrected.non_female_states_corrected(tables(spark, folder).persons)


def non_female_states_corrected_answer_job(spark: SparkSession, folder: str) -> DataFrame:
    return corrected.non_female_states_corrected_answer(tables(spark, folder).persons)


def casualty_makes_corrected_job(spark: SparkSession, folder: str) -> DataFrame:
    return corrected.casualty_makes_corrected(tables(spark, folder).units)


def body_style_ethnicity_corrected_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return corrected.body_style_ethnicity_corrected(t.units, t.persons)


def alcohol_zip_codes_corrected_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return corrected.alcohol_zip_codes_corrected(t.units, t.persons)


def insured_heavy_damage_corrected_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return corrected.insured_heavy_damage_corrected(t.units, t.damages)


def insured_heavy_damage_corrected_answer_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return corrected.insured_heavy_damage_corrected_answer(t.units, t.damages)


def top_charged_plate_states_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return corrected.top_charged_plate_states(t.charges, t.units)


def speeding_makes_corrected_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return corrected.speeding_makes_corrected(t.charges, t.persons, t.units)


# Approximate counts ----------------------------------------------------------


def approx_insured_heavy_damage_crashes_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return approx.approx_insured_heavy_damage_crashes(t.damages, t.units)


def approx_alcohol_zip_crashes_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return approx.approx_alcohol_zip_crashes(t.units, t.persons)


# Building blocks -------------------------------------------------------------


def count_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return basic.count_rows({name: t.table(name) for name in schemas.REQUIRED_COLUMNS})


def count_by_job(spark: SparkSession, folder: str) -> DataFrame:
    return basic.count_by_state_and_gender(tables(spark, folder).persons)


def sum_by_job(spark: SparkSession, folder: str) -> DataFrame:
    return basic.deaths_by_make(tables(spark, folder).units)


def except_distinct_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return basic.crashes_without_damage_note(t.units, t.damages)


def text_contains_job(spark: SparkSession, folder: str) -> DataFrame:
    return basic.speeding_charges(tables(spark, folder).charges)


def add_measures_job(spark: SparkSession, folder: str) -> DataFrame:
    return basic.unit_casualties(tables(spark, folder).units)


def non_numeric_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    return basic.non_numeric_plate_states(tables(spark, folder).units)


def project_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    return basic.hit_and_run_flags(tables(spark, folder).units)


def derive_column_job(spark: SparkSession, folder: str) -> DataFrame:
    return basic.casualties_by_position(tables(spark, folder).units)


def filter_equality_job(spark: SparkSession, folder: str) -> DataFrame:
    return basic.gender_equality_filters(tables(spark, folder).persons)


def filter_threshold_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return basic.threshold_filters(t.persons, t.units)


def filter_in_job(spark: SparkSession, folder: str) -> DataFrame:
    return basic.licensed_persons(tables(spark, folder).persons)


def filter_not_in_job(spark: SparkSession, folder: str) -> DataFrame:
    return basic.reported_body_styles(tables(spark, folder).units)


def filter_nulls_job(spark: SparkSession, folder: str) -> DataFrame:
    return basic.persons_with_zip(tables(spark, folder).persons)


def filter_compound_job(spark: SparkSession, folder: str) -> DataFrame:
    return basic.insured_heavy_damage_condition(tables(spark, folder).units)


def join_inner_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return basic.unit_person_pairs(t.units, t.persons)


def join_three_way_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return basic.triples_per_crash(t.charges, t.persons, t.units)


def keep_frequent_values_job(spark: SparkSession, folder: str) -> DataFrame:
    return basic.units_with_top_colors(tables(spark, folder).units)


def top_per_group_job(spark: SparkSession, folder: str) -> DataFrame:
    return basic.top_color_per_body_style(tables(spark, folder).units)


def sort_descending_job(spark: SparkSession, folder: str) -> DataFrame:
    return basic.ranked_casualty_makes(tables(spark, folder).units)


def top_k_job(spark: SparkSession, folder: str) -> DataFrame:
    return basic.top_zip_codes(tables(spark, folder).persons)


def top_one_job(spark: SparkSession, folder: str) -> DataFrame:
    return basic.top_plate_state(tables(spark, folder).units)


def rank_range_job(spark: SparkSession, folder: str) -> DataFrame:
    return basic.makes_ranked_3_to_5(tables(spark, folder).units)


# Licences and exact per-ZIP counts --------------------------------------------


def endorsement_hit_and_run_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return licences.endorsement_hit_and_run(t.endorsements, t.units)


def restricted_licence_speeding_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return licences.restricted_licence_speeding(t.restrictions, t.charges)


def alcohol_zip_crash_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return licences.alcohol_zip_crash_counts(t.units, t.persons)


# Crash records and risks -----------------------------------------------------


def crashes(spark: SparkSession, folder: str) -> DataFrame:
    return open_table(spark, schemas.CRASHES, os.path.join(folder, f"{schemas.CRASHES}.parquet"))


def crash_trends_job(spark: SparkSession, folder: str) -> DataFrame:
    """The trends, stored by month in a fresh scratch folder."""
    t = tables(spark, folder)
    trends = crash_records.crash_trends(crashes(spark, folder), t.units, t.persons, t.charges)
    return crash_records.write_trends(trends, scratch_folder(spark, "trends"))


def crash_data_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all seven tables, with the orphaned rows in a fresh scratch folder."""
    t = tables(spark, folder)
    rows = {name: t.table(name) for name in schemas.REQUIRED_COLUMNS} | {schemas.CRASHES: crashes(spark, folder)}
    return crash_records.crash_data_audit(rows, scratch_folder(spark, "quarantine"), scratch_folder(spark, "audit"))


def factor_fatality_risk_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return risk.factor_fatality_risk(t.units, t.persons)


def injury_risk_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return risk.injury_risk_scores(t.persons, t.units)


def restraint_effect_job(spark: SparkSession, folder: str) -> DataFrame:
    return risk.restraint_effect(tables(spark, folder).persons)


def county_alarms_job(spark: SparkSession, folder: str) -> DataFrame:
    return crash_records.county_alarms(crashes(spark, folder))


def casualty_cube_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return casualties.casualty_cube(crashes(spark, folder), t.units, t.persons)


def alcohol_percentiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return casualties.alcohol_percentiles(crashes(spark, folder), tables(spark, folder).persons)


def make_intervals_job(spark: SparkSession, folder: str) -> DataFrame:
    return casualties.make_intervals(tables(spark, folder).units)


def condition_patterns_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return patterns.condition_patterns(t.persons, t.units)


# Cleaning, grouping and release ----------------------------------------------


def charge_categories_job(spark: SparkSession, folder: str) -> DataFrame:
    return offences.charge_categories(tables(spark, folder).charges)


def clean_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """The replaced spellings of all seven tables, with the cleaned tables in a fresh scratch folder."""
    t = tables(spark, folder)
    rows = {name: t.table(name) for name in schemas.REQUIRED_COLUMNS} | {schemas.CRASHES: crashes(spark, folder)}
    return labels.clean_labels(rows, scratch_folder(spark, "cleaned"), scratch_folder(spark, "spellings"))


def public_release_job(spark: SparkSession, folder: str) -> DataFrame:
    """The released persons, stored in a fresh scratch folder."""
    return stored(release.public_release(tables(spark, folder).persons))


# Sources ---------------------------------------------------------------------


def table_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Open the six tables by configuration name and report rows and columns of each."""
    return catalog_summary(tables(spark, folder))


def input_schema_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Declared columns of each table: present and of the declared type."""
    return check_input_schemas(spark, tables(spark, folder).stored_tables())
