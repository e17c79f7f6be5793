"""Approximate distinct crash counts stay within 5 % of the exact counts."""

from __future__ import annotations

import pytest

from comparisons import data_dir
from crashlens.plans import approx, jobs
from fixture import write_fixture


def within(estimate, exact, tolerance=0.05):
    return estimate == 0 if exact == 0 else abs(estimate - exact) <= tolerance * exact


@pytest.mark.parametrize("dataset", ["sf0.001", "odd", "sf0.1"])
def test_approx_insured_heavy_damage_crashes(spark, duck_views, dataset):
    folder = data_dir(dataset)
    (estimate,) = jobs.approx_insured_heavy_damage_crashes_job(spark, folder).collect()[0]
    (exact,) = duck_views(folder).execute(approx.EXACT_INSURED_HEAVY_DAMAGE_CRASHES_SQL).fetchone()
    assert within(estimate, exact)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd", "sf0.1"])
def test_approx_alcohol_zip_crashes(spark, duck_views, dataset):
    folder = data_dir(dataset)
    got = {r.DRVR_ZIP: r.crashes for r in jobs.approx_alcohol_zip_crashes_job(spark, folder).collect()}
    want = dict(duck_views(folder).execute(approx.EXACT_ALCOHOL_ZIP_CRASHES_SQL).fetchall())
    assert set(got) == set(want)
    assert all(within(got[z], want[z]) for z in want)


def test_approx_zero_when_nothing_qualifies(spark, tmp_path):
    folder = write_fixture(spark, str(tmp_path))
    from pyspark.sql import functions as F

    damages = spark.read.parquet(f"{folder}/damages_use.parquet").where(F.col("DAMAGED_PROPERTY") != "NONE")
    units = spark.read.parquet(f"{folder}/units_use.parquet")
    (estimate,) = approx.approx_insured_heavy_damage_crashes(damages, units).collect()[0]
    assert estimate == 0.0


def test_small_groups_stay_within_five_percent(spark):
    rows = spark.range(3000 * 20).selectExpr("id % 3000 as zip", "id as crash").where("crash < 3000 * (10 + zip % 11)")
    counts = rows.groupBy("zip").agg(approx.distinct_estimate("crash").alias("estimate")).collect()
    assert len(counts) == 3000 and all(within(r.estimate, 10 + r.zip % 11) for r in counts)
