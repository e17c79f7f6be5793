"""Crash versions, trends, audit and risks on small rows with results worked out by hand."""

from __future__ import annotations

import datetime
import random

from crashlens import schemas
from crashlens.plans import crash_records, risk
from crashlens.session import scratch_folder
from crashlens.streaming.current_crashes import publish_current_crashes, start_current_crashes_stream
from crashlens.streaming.versions import newest, publish, read_published

DAY = datetime.date
VERSIONS = [
    (1, DAY(2020, 5, 3), "Travis ", 0),
    (1, DAY(2020, 6, 1), None, 1),
    (1, DAY(2020, 6, 1), None, 1),  # delivered twice
    (2, DAY(2021, 6, 9), "BEXAR", None),
    (2, DAY(2021, 6, 8), "TRAVIS", 0),
    (3, None, "TRAVIS", 2),
    (3, DAY(2021, 6, 8), "TRAVIS", 1),
    (4, DAY(2020, 6, 30), " travis", 0),
    (5, DAY(2021, 6, 2), "TRAVIS", 0),
]
CURRENT = [(1, DAY(2020, 6, 1), None, 1), (2, DAY(2021, 6, 8), "TRAVIS", 0), (3, None, "TRAVIS", 2), (4, DAY(2020, 6, 30), " travis", 0), (5, DAY(2021, 6, 2), "TRAVIS", 0)]


def crashes(spark, rows=VERSIONS):
    return spark.createDataFrame(rows, schemas.declared_schema(schemas.CRASHES))


def table(spark, columns, rows):
    types = ", ".join(f"{name} {schemas.declared_type(name).simpleString()}" for name in columns.split())
    return spark.createDataFrame(rows, types)


def test_current_records(spark):
    assert sorted(map(tuple, crash_records.current_records(crashes(spark)).collect())) == CURRENT


def test_trends_compare_with_the_year_before(spark):
    units = table(
        spark, "CRASH_ID UNIT_NBR VEH_HNR_FL CONTRIB_FACTR_1_ID CONTRIB_FACTR_2_ID",
        [(4, 1, "Y", None, None), (4, 2, "Y", None, "ALCOHOL"), (5, 1, "N", "alcohol", None), (2, 1, None, "HAD ALCOHOL", None)],
    )
    persons = table(spark, "CRASH_ID UNIT_NBR PRSN_NBR PRSN_INJRY_SEV_ID", [(2, 1, 1, "KILLED"), (2, 1, 1, "KILLED"), (5, 1, 1, "KILLED"), (5, 1, 2, "Killed")])
    charges = table(spark, "CRASH_ID CHARGE", [(2, "SPEEDING"), (2, "SPEED"), (5, "speeding"), (5, None)])
    trends = crash_records.crash_trends(crashes(spark), units, persons, charges)
    stored = crash_records.write_trends(trends, scratch_folder(spark, "trends"))
    assert stored.dtypes == trends.dtypes
    june = DAY(2020, 6, 1), DAY(2021, 6, 1)
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(
        [(june[0], None, 1, 0, 0, 0, 0, None), (june[0], "TRAVIS", 1, 0, 1, 1, 0, None), (june[1], "TRAVIS", 2, 2, 0, 1, 1, 1)], key=str
    )


def test_audit_counts_and_sets_orphans_aside(spark):
    tables = {
        schemas.UNITS: table(spark, "CRASH_ID UNIT_NBR VIN VEH_MAKE_ID", [(1, 1, "A", None), (1, 1, None, "A"), (1, 1, None, "A"), (2, 1, "B", "B"), (2, 1, "B", "B")]),
        schemas.PERSONS: table(spark, "CRASH_ID UNIT_NBR PRSN_NBR", [(1, 1, 1), (1, 2, 1), (1, None, 1)]),
        schemas.CHARGES: table(spark, "CRASH_ID UNIT_NBR PRSN_NBR", [(1, 1, 1), (1, 1, 2), (1, 1, 2), (3, 1, None)]),
        schemas.DAMAGES: table(spark, "CRASH_ID DAMAGED_PROPERTY", [(1, None), (1, None), (9, "FENCE")]),
        schemas.ENDORSEMENTS: table(spark, "CRASH_ID UNIT_NBR", []),
        schemas.RESTRICTIONS: table(spark, "CRASH_ID UNIT_NBR", [(2, 1)]),
        schemas.CRASHES: crashes(spark),
    }
    quarantine = scratch_folder(spark, "quarantine")
    rows = crash_records.crash_data_audit(tables, quarantine, scratch_folder(spark, "audit")).collect()
    assert len(rows) == 17
    assert {(r.table, r.problem): r.rows for r in rows if r.rows} == {
        ("units_use", "repeated"): 2, ("units_use", "conflicting"): 3,
        ("charges_use", "repeated"): 1, ("damages_use", "repeated"): 1, ("crash_use", "repeated"): 1,
        ("primary_person_use", "no_unit"): 2, ("charges_use", "no_unit"): 1, ("charges_use", "no_person"): 3,
        ("damages_use", "no_crash"): 1, ("crash_use", "no_crash"): 4,
    }
    aside = spark.read.parquet(quarantine)
    assert aside.count() == 11
    assert aside.where("table = 'damages_use'").first()["row"] == '{"CRASH_ID":9,"DAMAGED_PROPERTY":"FENCE"}'


def test_risk_of_a_factor_and_of_two(spark):
    units = table(
        spark, "CRASH_ID CONTRIB_FACTR_1_ID CONTRIB_FACTR_2_ID CONTRIB_FACTR_P1_ID",
        [(1, "ice", None, "NONE"), (1, " DARK", "ICE", None), (2, "ICE", "NA", ""), (3, None, None, None), (4, "UNKNOWN", None, None)],
    )
    persons = table(spark, "CRASH_ID PRSN_INJRY_SEV_ID", [(1, "KILLED"), (1, "KILLED"), (3, "KILLED"), (2, None), (8, "KILLED")])
    rows = {(r.factor_1, r.factor_2): r for r in risk.factor_fatality_risk(units, persons).collect()}
    assert {key: (r.crashes, r.fatal_crashes, r.risk_ratio) for key, r in rows.items()} == {
        ("ICE", None): (2, 1, 1.0), ("DARK", None): (1, 1, 3.0), ("DARK", "ICE"): (1, 1, 3.0)
    }
    ice = rows["ICE", None]
    assert round(ice.ci_low, 4) == 0.1409 and round(ice.ci_high, 4) == 7.0993


def test_injury_scores_tell_held_out_persons_apart(spark):
    """Made-up persons of whom those without a belt are mostly killed."""
    rng = random.Random(1)
    people = []
    for crash in range(1500):
        belt = rng.random() < 0.7
        people.append((crash, 1, 1, "FRONT LEFT", "LAP BELT" if belt else "NONE", None, str(rng.randint(1, 99)), "KILLED" if rng.random() < (0.05 if belt else 0.8) else "NA"))
    columns = "CRASH_ID UNIT_NBR PRSN_NBR PRSN_OCCPNT_POS_ID PRSN_REST_ID PRSN_AIRBAG_ID PRSN_AGE PRSN_INJRY_SEV_ID"
    units = table(spark, "CRASH_ID UNIT_NBR VEH_BODY_STYL_ID", [(1, 1, "VAN")])
    rows = risk.injury_risk_scores(table(spark, columns, [*people, people[0]]), units).collect()
    assert len(rows) == 1500 and all(0 <= r.score <= 1 for r in rows)
    held_out = [r for r in rows if r.held_out]
    right = sum((r.score > 0.5) == (r.severe == 1) for r in held_out)
    assert len(held_out) > 200 and right > 0.85 * len(held_out)
    assert risk.injury_risk_scores(table(spark, columns, []), units).count() == 0


def test_stream_keeps_current_records_over_a_restart(spark):
    source, parts, checkpoint, target = (scratch_folder(spark, name) for name in ("source", "parts", "checkpoint", "target"))
    for rows in (VERSIONS[1:4] + VERSIONS[6:], VERSIONS[:3] + VERSIONS[4:6]):
        crashes(spark, rows).write.mode("append").parquet(source)
        start_current_crashes_stream(spark, source, parts, checkpoint).awaitTermination()
        result = publish_current_crashes(spark, parts, target)
    assert sorted(map(tuple, result.collect())) == CURRENT


def test_published_crashes_grow_by_new_parts_alone(spark):
    source, parts, checkpoint, target = (scratch_folder(spark, name) for name in ("source", "parts", "checkpoint", "target"))
    reached = []
    for row in VERSIONS:
        crashes(spark, [row]).write.mode("append").parquet(source)
        start_current_crashes_stream(spark, source, parts, checkpoint, table_path=target, publish_every=2).awaitTermination()
        reached.append(newest(spark, target).through)
    # Each second batch publishes and leaves its own part to the next version.
    assert reached == [None, 0, 0, 2, 2, 4, 4, 6, 6]
    assert sorted(map(tuple, publish_current_crashes(spark, parts, target).collect())) == CURRENT
    assert sorted(map(tuple, publish_current_crashes(spark, parts, target).collect())) == CURRENT


def test_readers_keep_the_version_they_opened(spark):
    path = scratch_folder(spark, "versions")
    publish(spark.range(3), path)
    before = read_published(spark, path)
    publish(spark.range(5), path)
    assert (before.count(), read_published(spark, path).count()) == (3, 5)
