"""Every query with reference SQL returns exactly what the SQL returns in DuckDB.

The SQL builds the brute-force result (plain many-to-many joins, distinct
counts), while the Spark plans aggregate per crash first and salt hot keys,
so agreement checks the rewrites. Queries whose result is a ranking are also
compared in order.
"""

from __future__ import annotations

import collections

import pytest

from comparisons import data_dir, duck_rows, sort_key, spark_rows
from crashlens.plans import jobs
from crashlens.plans.reference_sql import available, reference_sql

# Query name -> folder job; the key is the name of the reference SQL file.
JOBS = {name: getattr(jobs, f"{name}_job") for name in available()}

# Queries whose row order is part of the result.
ORDERED = {
    "fatal_no_airbag_makes", "non_female_states", "casualty_makes",
    "alcohol_zip_codes", "speeding_makes", "top_plate_states", "top_vehicle_colors",
    "fatal_no_airbag_makes_corrected", "non_female_states_corrected",
    "casualty_makes_corrected", "alcohol_zip_codes_corrected",
    "top_charged_plate_states", "speeding_makes_corrected",
    "sort_descending", "top_k", "top_one", "rank_range",
    "endorsement_hit_and_run", "restricted_licence_speeding", "alcohol_zip_crash_counts",
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, duck_views, name, dataset):
    folder = data_dir(dataset)
    got = spark_rows(JOBS[name](spark, folder))
    want = duck_rows(duck_views(folder), reference_sql(name))
    if name in ORDERED:
        assert got == want
    else:
        assert collections.Counter(got) == collections.Counter(want), (
            sorted(set(got) - set(want), key=sort_key)[:5],
            sorted(set(want) - set(got), key=sort_key)[:5],
        )
