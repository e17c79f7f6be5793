"""The analyses on the hand-built fixture: reference SQL agreement and values checked by eye."""

from __future__ import annotations

import collections

import pytest

from comparisons import duck_rows, spark_rows
from crashlens import schemas
from crashlens.plans import analyses, jobs
from crashlens.plans.reference_sql import available, reference_sql
from fixture import write_fixture


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("crashes")))


def run(spark, folder, name):
    return spark_rows(getattr(jobs, f"{name}_job")(spark, folder))


@pytest.mark.parametrize("name", available())
def test_fixture_matches_reference_sql(spark, duck_views, folder, name):
    got = spark_rows(getattr(jobs, f"{name}_job")(spark, folder))
    want = duck_rows(duck_views(folder), reference_sql(name))
    assert collections.Counter(got) == collections.Counter(want)


def test_male_fatalities_is_per_row(spark, folder):
    rows = run(spark, folder, "male_fatalities")
    # DEATH_CNT 3 and 4 in crash 1, and 5 for the MALE of crash 2 unit 2; 'Male' would not match
    assert sorted((r[0], r[1], r[2]) for r in rows) == [(1, 1, 1), (1, 6, 1), (2, 2, 1)]
    assert run(spark, folder, "male_fatalities_answer") == [(3,)]


def test_two_wheelers_case_sensitive_substring(spark, folder):
    rows = run(spark, folder, "two_wheelers")
    assert sorted((r[0], r[1], r[11]) for r in rows) == [
        (1, 4, "MOTORCYCLE"), (1, 5, "POLICE MOTORCYCLE"), (2, 2, "MOTORCYCLE "),
    ]


def test_fatal_no_airbag_credits_every_make_of_the_crash(spark, folder):
    # crash 1 has three killed persons with the airbag not deployed and five makes other than NA
    assert run(spark, folder, "fatal_no_airbag_makes") == [("FORD", 6), ("CHEVROLET", 3), ("HONDA", 3), ("TOYOTA", 3)]


def test_licensed_hit_and_run_pairs(spark, folder):
    rows = run(spark, folder, "licensed_hit_and_run")
    # crash 1: units 1 and 6 are hit-and-run; licensed persons are (1,1) and (2,1)
    # crash 2: unit 2 is hit-and-run; person (2,1,1) has three licensed rows
    assert collections.Counter(rows) == {
        (1, "Y", "DRIVER LICENSE"): 2, (1, "Y", "COMMERCIAL DRIVER LIC."): 2, (2, "Y", "DRIVER LICENSE"): 3,
    }
    assert run(spark, folder, "licensed_hit_and_run_answer") == [(7,)]


def test_non_female_states_keeps_placeholders(spark, folder):
    rows = run(spark, folder, "non_female_states")
    # ties in binary order: upper case before lower case
    assert rows == [("Texas", 3), ("NA", 1), ("Oklahoma", 1), ("TEXAS", 1), ("Texas ", 1), ("Unknown", 1)]
    assert run(spark, folder, "non_female_states_answer") == [("Texas",)]


def test_casualty_makes_null_rule(spark, folder):
    # FORD 3+0+0+0+0 = 3, TOYOTA NULL+1 -> nothing, and 0 -> 0, CHEVROLET 1+NULL -> NULL, HONDA 3, UNKNOWN 0, ford 0
    assert run(spark, folder, "sort_descending") == [
        ("FORD", 3, 1), ("HONDA", 3, 2), ("TOYOTA", 0, 3), ("UNKNOWN", 0, 4), ("ford", 0, 5), ("CHEVROLET", None, 6),
    ]
    assert run(spark, folder, "casualty_makes") == [("TOYOTA", 0), ("UNKNOWN", 0), ("ford", 0)]


def test_insured_heavy_damage_label_order(spark, folder):
    ids = sorted(r[0] for r in run(spark, folder, "insured_heavy_damage_answer"))
    # crash 1 unit 1 (DAMAGED 7 SEVERE) x two NONE notes; crash 2 unit 1 twice (UNKNOWN passes) x one NONE note;
    # crash 5 ('damaged 5' passes by text order) has only a 'none' note
    assert ids == [1, 1, 2, 2]
    # corrected: crash 1 has a FENCE note; crash 2 has DAMAGED 10 (level 10) and only NONE or NULL notes
    assert run(spark, folder, "insured_heavy_damage_corrected") == [(2,)]


def test_corrected_counts(spark, folder):
    assert run(spark, folder, "two_wheelers_corrected") == [(3,)]
    # crash 1 has four killed male persons
    assert run(spark, folder, "male_fatalities_corrected") == [(1, 4)]
    assert run(spark, folder, "male_fatalities_corrected_answer") == [(1,)]
    # hit-and-run units: (1,1) own driver licensed, (1,6) unlicensed, (2,2) 'Driver License' fails
    assert run(spark, folder, "licensed_hit_and_run_corrected") == [(1,)]
    # own killed drivers with airbag not deployed: units (1,1) FORD, (1,2) TOYOTA, (1,6) HONDA
    assert run(spark, folder, "fatal_no_airbag_makes_corrected") == [("FORD", 1), ("HONDA", 1), ("TOYOTA", 1)]


def test_non_female_states_corrected_by_brute_force(spark):
    from crashlens.plans import corrected

    rows = [
        (1, "MALE", "TEXAS"), (1, "MALE", "TEXAS"), (1, None, "OHIO"),  # repeats; NULL gender is not female
        (2, "MALE", "TEXAS"), (2, "FEMALE", None),  # a female without a state still rules the crash out
        (3, "FEMALE", "TEXAS"),
        (4, "MALE", "NA"), (4, "MALE", "OHIO"),  # placeholder state is not a state
        (5, "female", "TEXAS"),  # only the exact label FEMALE counts as female
        (6, "MALE", None),
    ]
    persons = spark.createDataFrame(rows, "CRASH_ID long, PRSN_GNDR_ID string, DRVR_LIC_STATE_ID string")
    female = {c for c, g, _ in rows if g == "FEMALE"}
    states = collections.defaultdict(set)
    for c, _, s in rows:
        if s is not None and s not in ("NA", "Unknown", "Other") and c not in female:
            states[s].add(c)
    want = sorted(((s, len(c)) for s, c in states.items()), key=lambda r: (-r[1], r[0]))
    got = [tuple(r) for r in corrected.non_female_states_corrected(persons).collect()]
    assert got == want == [("OHIO", 2), ("TEXAS", 2)]


def test_speeding_makes_corrected_counts_every_make_of_a_listed_unit(spark):
    from crashlens.plans import corrected

    units = spark.createDataFrame(
        [
            (1, 1, "FORD", "BLUE", "TX"),  # the listed row of unit (1, 1)
            (1, 1, "CHEVY", "RED", "TX"),  # same unit, other make: counted through the listed row
            (2, 1, "NA", "BLUE", "TX"),  # make NA is not a make
            (3, 1, "DODGE", "BLUE", "TX"),  # no speeding charge
            (4, 1, "HONDA", "BLUE", None),  # no plate state: not listed
            (5, 1, "KIA", "BLUE", "TX"),  # driver not licensed
            (6, 1, "TOYOTA", "BLUE", "TX"),
            (6, 1, "TOYOTA", "BLUE", "TX"),  # repeated row: the unit counts once
        ],
        "CRASH_ID long, UNIT_NBR int, VEH_MAKE_ID string, VEH_COLOR_ID string, VEH_LIC_STATE_ID string",
    )
    charges = spark.createDataFrame(
        [(1, 1, "SPEEDING"), (2, 1, "SPEEDING"), (3, 1, "DWI"), (4, 1, "SPEEDING"), (5, 1, "SPEEDING"), (6, 1, "SPEEDING")],
        "CRASH_ID long, UNIT_NBR int, CHARGE string",
    )
    persons = spark.createDataFrame(
        [(c, 1, "DRIVER", "UNLICENSED" if c == 5 else "DRIVER LICENSE") for c in range(1, 7)],
        "CRASH_ID long, UNIT_NBR int, PRSN_TYPE_ID string, DRVR_LIC_TYPE_ID string",
    )
    got = [tuple(r) for r in corrected.speeding_makes_corrected(charges, persons, units, n_colors=1, n_states=1).collect()]
    assert got == [("CHEVY", 1), ("FORD", 1), ("TOYOTA", 1)]


def test_speeding_makes_reads_units_twice(spark, folder, capsys):
    """Both top lists come from one count; the second scan finds the makes."""
    result = jobs.speeding_makes_job(spark, folder)
    result.collect()
    capsys.readouterr()
    result.explain()
    final = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert sum("FileScan" in line and "units_use" in line for line in final.splitlines()) == 2


def small(spark, columns, rows):
    types = ", ".join(f"{name} {schemas.declared_type(name).simpleString()}" for name in columns.split())
    return spark.createDataFrame(rows, types)


def test_ethnicity_paired_most_with_a_body_style(spark):
    units = small(spark, "CRASH_ID UNIT_NBR VEH_BODY_STYL_ID", [(1, 1, "VAN"), (1, 2, "VAN"), (1, 3, "BUS"), (2, 1, "VAN"), (2, 2, None), (3, 1, "TRUCK"), (1, 4, "NA")])
    people = [(1, "X"), (1, "Y"), (2, "Y"), (2, "Y"), (2, "Z"), (2, "Z"), (2, "Z"), (2, None), (2, "NA"), (3, "UNKNOWN")]
    persons = small(spark, "CRASH_ID PRSN_ETHNICITY_ID", people)
    # VAN: X 2, Y 2 + 2, Z 3; BUS: X and Y once each; the person in crash 3 has no ethnicity.
    assert sorted(spark_rows(analyses.body_style_ethnicity(units, persons))) == [("BUS", "X"), ("VAN", "Y")]


def test_alcohol_zip_codes_count_pairs(spark, folder):
    # Alcohol is a factor of unit 1 in crash 1 and unit 2 in crash 3; in crash 2 it is in another column.
    assert run(spark, folder, "alcohol_zip_codes") == [("75001", 3), ("07030", 1)]


def test_speeding_makes_count_triples(spark, folder):
    # Crash 1 has four speeding charges and two licensed persons. Unit 3 has a numeric plate state, unit 5 none.
    assert run(spark, folder, "speeding_makes") == [("CHEVROLET", 8), ("FORD", 8), ("HONDA", 8), ("TOYOTA", 8)]


def test_triples_per_crash(spark, folder):
    # charges x persons x units: 4 x 5 x 6, 3 x 4 x 4, 1 x 1 x 2
    assert sorted(run(spark, folder, "join_three_way")) == [(1, 120), (2, 48), (3, 2)]


def test_columns_are_kept_renamed_and_added(spark, folder):
    flags = {1: "YNNNNY", 2: "NNNY", 3: "NN", 5: "N"}
    want = collections.Counter((crash, flag) for crash, own in flags.items() for flag in own)
    assert collections.Counter(run(spark, folder, "project_columns")) == want
    sums = {(r[0], r[1]): r[3] for r in run(spark, folder, "derive_column") if r[0] == 1}
    assert sums == {(1, 1): 3, (1, 2): None, (1, 3): 0, (1, 4): None, (1, 5): 0, (1, 6): 3}


def test_filters_keep_the_right_rows(spark, folder):
    def keys(name, count=3):
        return sorted(r[:count] for r in run(spark, folder, name))

    male = [(1, 1, 1), (1, 2, 1), (1, 4, 1), (1, 6, 1), (2, 2, 1)]
    other = [(2, 1, 1), (3, 2, 1), (4, 1, 1)]
    # A NULL gender is neither equal nor unequal; "Male" and "female" are other texts.
    assert keys("filter_equality", 4) == sorted([("eq", *x) for x in male] + [("ne", *x) for x in male + other])
    above = [("death", 1, 1, "3"), ("death", 1, 6, "4"), ("death", 2, 2, "5"), ("damage", 1, 1, "DAMAGED 7 SEVERE"), ("damage", 3, 1, "DAMAGED 6")]
    # In text order NA comes after DAMAGED 4, and DAMAGED 10 before it.
    above += [("damage", *unit, "NA") for unit in [(1, 2), (1, 3), (1, 4), (1, 5), (1, 6), (2, 2), (3, 2), (5, 1)]]
    assert keys("filter_threshold", 4) == sorted(above)
    assert keys("filter_in") == [(1, 1, 1), (1, 2, 1), (2, 1, 1), (2, 1, 1), (2, 1, 1), (3, 2, 1), (4, 1, 1)]
    assert keys("filter_not_in", 2) == [(1, 1), (1, 2), (1, 4), (1, 5), (2, 1), (2, 1), (2, 1), (2, 2), (3, 2), (5, 1)]
    assert keys("filter_nulls") == [(1, 1, 1), (1, 2, 1), (1, 4, 1), (2, 1, 1), (2, 1, 1), (2, 1, 1), (2, 2, 1), (3, 2, 1), (4, 1, 1)]
