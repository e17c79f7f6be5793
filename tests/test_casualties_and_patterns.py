"""Bootstrap intervals, condition patterns and late charges against plain versions, on rows made up for the tests."""

from __future__ import annotations

import collections
import datetime
import itertools
import random

import numpy as np
import pytest

from crashlens import schemas
from crashlens.plans import casualties, patterns
from crashlens.session import scratch_folder
from crashlens.streaming.late_charges import FILED, start_late_charges_stream
from fixture import person, unit


def frame(spark, table, rows):
    return spark.createDataFrame(rows, schemas.declared_schema(table))


def test_resampling_weights_are_poisson_numbers():
    weights = casualties.resampling_weights(np.arange(20_000), 50)
    assert (weights[:, 0] == 1).all()
    drawn = weights[:, 1:]
    assert abs(drawn.mean() - 1) < 0.01 and abs(drawn.var() - 1) < 0.01
    assert abs(np.corrcoef(drawn, rowvar=False) - np.eye(50)).max() < 0.05
    assert (casualties.resampling_weights(np.array([7, -3]), 50)[0] == weights[7]).all()


def test_make_intervals_match_a_plain_bootstrap(spark, monkeypatch):
    monkeypatch.setattr(casualties, "MAKES_AT_ONCE", 2)
    rng = random.Random(1)
    rows = [
        unit(CRASH_ID=rng.randrange(60), UNIT_NBR=i, VEH_MAKE_ID=rng.choice(["FORD", "ford ", "HONDA", "KIA", "NA", None, "BMW"]),
             TOT_INJRY_CNT=rng.choice([None, 0, 1, 2]), DEATH_CNT=rng.choice([None, 0, 0, 1]))
        for i in range(300)
    ] + [unit(CRASH_ID=1, UNIT_NBR=1, VEH_MAKE_ID="UNHURT")]
    columns = schemas.UNITS_COLUMNS
    sums, samples = collections.defaultdict(lambda: np.zeros(41, int)), 40
    for row in (dict(zip(columns, row)) for row in rows):
        make = (row["VEH_MAKE_ID"] or "NA").strip().upper()
        n = (row["TOT_INJRY_CNT"] or 0) + (row["DEATH_CNT"] or 0)
        if make != "NA" and n:
            sums[make] += n * casualties.resampling_weights(np.array([row["CRASH_ID"]]), samples)[0]
    ranks = {make: [] for make in sums}
    for i in range(samples + 1):
        for rank, make in enumerate(sorted(sums, key=lambda make: (-sums[make][i], make)), 1):
            ranks[make].append(rank)

    def bounds(values):
        drawn = sorted(values[1:])
        return [values[0], drawn[0], drawn[38]]

    want = sorted((make, *bounds(sums[make].tolist()), *bounds(ranks[make])) for make in sums)
    units = frame(spark, schemas.UNITS, rows)
    assert sorted(map(tuple, casualties.make_intervals(units, samples).collect())) == want
    assert casualties.make_intervals(units.limit(0), samples).count() == 0


def test_condition_patterns_match_all_subsets(spark):
    rng = random.Random(2)
    people = [
        person(CRASH_ID=i, UNIT_NBR=1, PRSN_NBR=1, PRSN_REST_ID=rng.choice(["NONE", "BELT ", None]), PRSN_EJCT_ID=rng.choice(["NO", "yes", "NA"]),
               PRSN_ALC_RSLT_ID=rng.choice(["POSITIVE", "NA"]), PRSN_AIRBAG_ID=rng.choice(["DEPLOYED", "UNKNOWN"]),
               PRSN_INJRY_SEV_ID=rng.choice(["KILLED", "NOT INJURED", None]))
        for i in range(120)
    ]
    units = [unit(CRASH_ID=i, UNIT_NBR=1, VEH_BODY_STYL_ID="VAN", CONTRIB_FACTR_1_ID=rng.choice(["SPEED", None]), CONTRIB_FACTR_2_ID="SPEED") for i in range(100)]
    persons, vehicles = frame(spark, schemas.PERSONS, people + people[:9]), frame(spark, schemas.UNITS, units + units[:9])
    rows = [(frozenset(r.conditions), r.killed) for r in patterns.conditions_of_persons(persons, vehicles).collect()]
    assert len(rows) == 120
    first = dict(zip(schemas.PERSONS_COLUMNS, people[0]))
    assert any(("restraint: NONE" in conditions) for conditions, _ in rows) and first["CRASH_ID"] == 0
    dead = sum(killed for _, killed in rows)
    shared = collections.Counter(
        subset for conditions, killed in rows if killed for n in range(3, len(conditions) + 1) for subset in itertools.combinations(sorted(conditions), n)
    )
    want = {}
    for subset, deaths in shared.items():
        if deaths >= 0.2 * dead:
            everyone = sum(conditions >= set(subset) for conditions, _ in rows)
            want[subset] = (everyone, deaths, pytest.approx(deaths / everyone / (dead / 120)))
    got = patterns.condition_patterns(persons, vehicles, 0.2).collect()
    assert {tuple(r.conditions): (r.persons, r.killed, r.lift) for r in got} == want and len(got) == len(want) > 10
    assert patterns.condition_patterns(persons.where("PRSN_INJRY_SEV_ID = 'NOT INJURED'"), vehicles).count() == 0
    assert patterns.condition_patterns(persons.limit(0), vehicles.limit(0)).count() == 0


def test_late_charges_are_found_once_they_are_late(spark):
    def day(n):
        return datetime.date(2024, 1, 1) + datetime.timedelta(n)

    folders = [scratch_folder(spark, name) for name in ("crashes", "charges", "found", "checkpoint")]
    charge_schema = f"CRASH_ID long, UNIT_NBR int, PRSN_NBR int, CHARGE string, CITATION_NBR string, {FILED} date"

    def arrive(crashes, charges):
        frame(spark, schemas.CRASHES, [(crash, date, None, 0) for crash, date in crashes]).write.mode("append").parquet(folders[0])
        rows = [(crash, 1, 1, "SPEEDING", None, date) for crash, date in charges]
        spark.createDataFrame(rows, charge_schema).write.mode("append").parquet(folders[1])
        start_late_charges_stream(spark, *folders, state_partitions=2).awaitTermination()
        return sorted(map(tuple, spark.read.schema("CRASH_ID long, CRASH_DATE date").parquet(folders[2]).collect()))

    # Charged at once, on the last day, a day late, never; without a date; too new to tell.
    crashes = [(1, day(0)), (2, day(0)), (3, day(0)), (4, day(1)), (4, day(1)), (5, None), (6, day(20)), (7, datetime.date(1900, 1, 1))]
    assert arrive(crashes, [(1, day(0)), (1, day(0)), (1, day(3)), (None, day(20)), (2, None)]) == []
    late = [(3, day(0)), (4, day(1))]
    assert arrive([(8, day(40))], [(2, day(30)), (3, day(31)), (9, day(40))]) == late
    assert arrive([(10, day(60))], [(6, day(41)), (9, day(60))]) == late
    assert arrive([(11, day(90))], [(9, day(90))]) == [*late, (8, day(40))]
