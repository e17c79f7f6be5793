"""Report results kept up to date by deliveries, against the analyses run anew over all current rows."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from comparisons import spark_rows
from fixture import CHARGES, DAMAGES, PERSONS, UNITS, person, unit

from crashlens import schemas
from crashlens.plans.report import default_analyses
from crashlens.plans.report_updates import read_changes, read_result, update_report
from crashlens.session import scratch_folder, stored
from crashlens.streaming.versions import newest

ROWS = {schemas.UNITS: UNITS, schemas.PERSONS: PERSONS, schemas.CHARGES: CHARGES, schemas.DAMAGES: DAMAGES}
# Amended and new records, made up for the test: crash 1 loses most units and gains a motorcycle, crash 6 is new.
AMENDED = {
    schemas.UNITS: [
        UNITS[0],
        unit(CRASH_ID=1, UNIT_NBR=2, VEH_MAKE_ID="YAMAHA", VEH_BODY_STYL_ID="MOTORCYCLE", TOT_INJRY_CNT=4, DEATH_CNT=1),
        unit(CRASH_ID=6, UNIT_NBR=1, VEH_MAKE_ID="HONDA", VEH_HNR_FL="Y", VEH_COLOR_ID=None, CONTRIB_FACTR_1_ID="ALCOHOL"),
    ],
    schemas.PERSONS: [PERSONS[0], PERSONS[0], person(CRASH_ID=6, UNIT_NBR=1, PRSN_NBR=1, DRVR_LIC_STATE_ID=None, DRVR_ZIP="75009")],
    schemas.CHARGES: [CHARGES[0], (6, 1, 1, "SPEEDING", None)],
    schemas.DAMAGES: [DAMAGES[0]],
}
NOTHING = {name: [] for name in ROWS}


class Tables:
    """What the analyses expect of a catalog."""

    def __init__(self, frames):
        self.units, self.persons, self.charges, self.damages = (frames[name] for name in ROWS)


def frames(spark, rows):
    return {name: stored(spark.createDataFrame(rows[name], schemas.declared_schema(name))) for name in ROWS}


def without(rows, *crashes):
    return {name: [row for row in table if row[0] not in crashes] for name, table in rows.items()}


def joined(*sides):
    return {name: [row for side in sides for row in side[name]] for name in ROWS}


def results(spark, path):
    return {n: spark_rows(read_result(spark, path, n)) for n in range(1, 11)}


def recounted(spark, rows):
    tables = Tables(frames(spark, rows))
    return {a.number: spark_rows(a.build(tables)) for a in default_analyses()}


def same(got, want):
    # 1, 2, 4 and 9 list rows and 7 has one row a style; the others are rankings, whose order counts.
    return all(Counter(got[n]) == Counter(want[n]) if n in (1, 2, 4, 7, 9) else got[n] == want[n] for n in range(1, 11))


@pytest.fixture(scope="module")
def deliveries(spark):
    """Results and summaries after all crashes but the fourth, then amended ones, then the same again."""
    path = scratch_folder(spark, "report")
    steps = []
    first, emptied = without(ROWS, 4), spark.createDataFrame([(2,), (77,)], "CRASH_ID long")
    for delivery, gone in [(first, None), (AMENDED, emptied), (AMENDED, emptied), (NOTHING, None)]:
        summary = update_report(frames(spark, delivery), path, gone)
        changes = read_changes(spark, path).collect() if steps else []
        steps.append((results(spark, path), {row["analysis"]: row for row in summary.collect()}, changes))
    return steps


def test_results_equal_a_full_recount(spark, deliveries):
    first = without(ROWS, 4)
    assert same(deliveries[0][0], recounted(spark, first))
    # Crash 2 was delivered without rows, so that none of it is left.
    assert same(deliveries[1][0], recounted(spark, joined(without(first, 1, 2), AMENDED)))


def test_changes_lead_from_the_earlier_to_the_later_results(deliveries):
    (before, _, _), (after, summary, changes) = deliveries[:2]
    for n in range(1, 11):
        earlier, later = Counter(before[n]), Counter(after[n])
        listed = {"added": Counter(), "removed": Counter()}
        for row in changes:
            if row["analysis"] == n:
                listed[row["change"]][tuple(json.loads(row["row"]).values())] += row["copies"]
        assert listed == {"added": later - earlier, "removed": earlier - later}
        counts = len(before[n]), len(after[n]), (later - earlier).total(), (earlier - later).total()
        assert tuple(summary[n]) == (n, *counts)


def test_delivering_again_or_nothing_changes_nothing(deliveries):
    for step in (2, 3):
        rows, summary, changes = deliveries[step]
        assert same(rows, deliveries[1][0])
        assert not changes
        assert all(row["added"] == row["removed"] == 0 and row["rows_before"] == row["rows_after"] for row in summary.values())


def test_replaced_rows_are_marked_until_the_next_delivery(spark):
    path, kept = scratch_folder(spark, "report"), []
    for delivery in (ROWS, AMENDED, NOTHING):
        update_report(frames(spark, delivery), path)
        rows = spark.read.parquet(f"{path}/{newest(spark, path).name}/{schemas.UNITS}").collect()
        kept.append([sorted(row["CRASH_ID"] for row in rows if row["replaced"] is replaced) for replaced in (False, True)])
    earlier = sorted(row[0] for row in UNITS)
    later = sorted([crash for crash in earlier if crash != 1] + [row[0] for row in AMENDED[schemas.UNITS]])
    assert kept == [[earlier, []], [later, [crash for crash in earlier if crash == 1]], [later, []]]


def test_a_delivery_cut_short_leaves_no_trace(spark):
    path = scratch_folder(spark, "report")
    update_report(frames(spark, ROWS), path)
    broken = frames(spark, AMENDED)
    broken[schemas.CHARGES] = broken[schemas.CHARGES].drop("CHARGE")
    with pytest.raises(Exception, match="CHARGE"):
        update_report(broken, path)
    assert same(results(spark, path), recounted(spark, ROWS))
    with pytest.raises(FileNotFoundError):
        read_result(spark, scratch_folder(spark, "report"), 1)
