"""Labels, charges, vehicles, alarms and releases against plain versions, on made-up rows and on the odd test tables."""

from __future__ import annotations

import collections
import datetime
import os
import random
import re
import statistics

import pytest

from comparisons import data_dir
from crashlens import schemas
from crashlens.plans import crash_records, labels, offences, release
from crashlens.plans.jobs import tables
from crashlens.plans.vehicles import one_edit_apart, repeat_vehicles, with_shared_rest
from crashlens.session import scratch_folder


def groups(items, alike):
    """The items, each with the others that a chain of alike ones leads to."""
    left, found = list(items), []
    while left:
        group, reached = [], [left.pop()]
        while reached:
            one = reached.pop()
            group.append(one)
            near = [other for other in left if alike(one, other)]
            left = [other for other in left if other not in near]
            reached += near
        found.append(group)
    return found


def most_frequent(counts):
    return min(counts, key=lambda text: (-counts[text], text.encode()))


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_texts_one_edit_apart(spark):
    rng = random.Random(1)
    texts = sorted({"".join(rng.choices("abc", k=rng.randint(0, 5))) for _ in range(150)} | {"aaaa"})
    links = one_edit_apart(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert all(one_edit(*link) for link in links)
    # Not every pair is linked, but every text can be reached from those it is alike to, unless the way leads over the empty text.
    pairs = {frozenset(link) for link in links}
    reached = {frozenset(g) for g in groups([t for t in texts if t], lambda a, b: frozenset((a, b)) in pairs)}
    assert reached == {frozenset(g) for g in groups([t for t in texts if t], one_edit)}


def plain_vehicles(rows):
    seen = collections.defaultdict(list)
    for crash, vin in rows:
        vin = (vin or "").strip(" ").upper()
        if 16 <= len(vin) <= 18 and not re.search(r"(.)\1{7}", vin):
            seen[vin].append(crash)
    out = []
    for group in groups(seen, one_edit):
        crashes = {crash for vin in group for crash in seen[vin]}
        if len(crashes) > 1:
            out.append((most_frequent({vin: len(seen[vin]) for vin in group}), len(group), len(crashes)))
    return sorted(out)


def test_repeat_vehicles_match_all_pairs(spark):
    rng = random.Random(2)
    base = ["".join(rng.choices("ABCDEFGH0123", k=17)) for _ in range(25)]
    rows = [(i, rng.choice(base)) for i in range(40)] + [(9, None), (1, "0"), (2, "0"), (3, "AAAAAAAA123456789"), (4, "AAAAAAAA123456789")]
    for i in range(80):
        vin, at = rng.choice(base), rng.randrange(17)
        rows.append((100 + i, rng.choice([vin[:at] + vin[at + 1 :], vin[:at] + "9" + vin[at:], vin[:at] + "9" + vin[at + 1 :], f" {vin.lower()} "])))
    got = repeat_vehicles(spark.createDataFrame(rows, "CRASH_ID long, VIN string"))
    assert sorted(map(tuple, got.collect())) == plain_vehicles(rows)


def plain_categories(counts, least):
    def pieces(charge):
        plain = f" {' '.join(re.findall(r'[^\W_]+', charge.upper()))} "
        return frozenset(plain[i : i + 3] for i in range(len(plain) - 2))

    own = {charge: pieces(charge) for charge in counts if charge and pieces(charge)}
    found = groups(own, lambda a, b: len(own[a] & own[b]) >= least * len(own[a] | own[b]))
    return sorted((charge, most_frequent({c: counts[c] for c in group}), counts[charge]) for group in found for charge in group)


@pytest.mark.parametrize("least", [0.3, 0.5, 0.8, 1])
def test_charge_categories_match_all_pairs(spark, least):
    rng = random.Random(3)
    words = "speeding SPEED unsafe in school zone no insurance Área ran red light".split()
    charges = [rng.choice(["", " ", "*"]).join(["", *rng.choices(words, k=rng.randint(1, 4))]) for _ in range(150)] + [None, "", "--", "a", "A "]
    got = offences.charge_categories(spark.createDataFrame([(c,) for c in charges], "CHARGE string"), least)
    assert sorted(map(tuple, got.collect())) == plain_categories(collections.Counter(charges), least)


def test_charge_categories_of_the_odd_tables(spark):
    charges = tables(spark, data_dir("odd")).charges
    counts = collections.Counter(r.CHARGE for r in charges.select("CHARGE").collect())
    assert sorted(map(tuple, offences.charge_categories(charges).collect())) == plain_categories(counts, 0.5)


def plain_spellings(rows, columns):
    found = {}
    for at, column in enumerate(columns):
        counts = collections.Counter(row[at] for row in rows if row[at] is not None)
        same = collections.defaultdict(dict)
        for value, count in counts.items():
            same["".join(re.findall(r"[^\W_]", value.upper()))][value] = count
        for key, own in same.items():
            if key:
                found |= {(column, value): (most_frequent(own), count) for value, count in own.items() if value != most_frequent(own)}
    return found


def test_labels_get_their_standard_spelling(spark):
    folder = data_dir("odd")
    t = tables(spark, folder)
    rows = {name: t.table(name) for name in (schemas.UNITS, schemas.CHARGES, schemas.DAMAGES)}
    target = scratch_folder(spark, "cleaned")
    listed = labels.clean_labels(rows, target, scratch_folder(spark, "spellings")).collect()
    cleaned = {name: spark.read.parquet(os.path.join(target, f"{name}.parquet")) for name in rows}
    want = {}
    for name, frame in rows.items():
        own = [c for c, kind in frame.dtypes if kind == "string" and (c.endswith("_ID") or c in ("CHARGE", "DAMAGED_PROPERTY"))]
        found = plain_spellings(frame.select(*own).collect(), own)
        want |= {(name, *key): value for key, value in found.items()}
        before = [
            tuple(found.get((column, value), (value,))[0] if column in own else value for column, value in row.asDict().items()) for row in frame.collect()
        ]
        assert cleaned[name].columns == frame.columns
        assert collections.Counter(map(tuple, cleaned[name].collect())) == collections.Counter(before)
    assert {(r.table, r.column, r.value): (r.standard, r.rows) for r in listed} == want and len(listed) == len(want) > 20
    assert labels.clean_labels(cleaned, scratch_folder(spark, "cleaned"), scratch_folder(spark, "spellings")).count() == 0


def plain_alarms(counts):
    months = sorted({month for _, month in counts})
    months = range(months[0], months[-1] + 1) if months else []
    out = []
    for county in {county for county, _ in counts}:
        numbers = [counts.get((county, month), 0) for month in months]
        middle, level = statistics.median(numbers), 0
        for month, n in zip(months, numbers):
            if not level:
                began, excess = month, 0
            excess += n - middle
            level = max(0, level + n - middle - middle**0.5 / 2)
            if middle and level > 5 * middle**0.5:
                out.append((county, began, month, excess))
                level = 0
    return sorted(out)


def test_alarms_match_a_plain_sum(spark):
    rng, rows = random.Random(4), []
    for county, usual in (("BEXAR", 6), (" travis ", 3), ("KERR", 0)):
        for month in range(30):
            for _ in range(max(0, usual + rng.randint(-2, 2)) + (9 if 12 <= month < 15 else 0)):
                rows.append((len(rows), datetime.date(2020 + month // 12, month % 12 + 1, rng.randint(1, 28)), county, 0))
    counts = collections.Counter((county.strip().upper(), date.year * 12 + date.month - 1) for _, date, county, _ in rows)
    rows += [(10**6, None, "BEXAR", 0), (10**6 + 1, datetime.date(1900, 1, 1), "BEXAR", 0), (10**6 + 2, datetime.date(2019, 1, 1), None, 0), rows[0]]
    frame = spark.createDataFrame(rows, schemas.declared_schema(schemas.CRASHES))
    got = [(r.county, r.began.year * 12 + r.began.month - 1, r.alarm.year * 12 + r.alarm.month - 1, r.excess) for r in crash_records.county_alarms(frame).collect()]
    assert sorted(got) == plain_alarms(counts) and len(got) > 2
    assert crash_records.county_alarms(frame.limit(0)).count() == 0


def test_released_persons_have_company(spark, monkeypatch):
    """Made-up persons: enough alike, enough with a shorter ZIP code, enough without one, and too few."""
    columns = "CRASH_ID UNIT_NBR PRSN_NBR PRSN_GNDR_ID PRSN_ETHNICITY_ID PRSN_AGE DRVR_ZIP PRSN_INJRY_SEV_ID PRSN_REST_ID PRSN_AIRBAG_ID"
    people = [("F", "A", "31", "75001")] * 3 + [("F", "A", "39", "75002")] * 2 + [("F", "A", "30", "75003"), ("F", "A", "35", "10001"), ("F", "A", "35", "20001")]
    people += [("F", "A", "35", None)] + [("M", "A", "x", "75001")] * 2
    rows = [(i, 1, 1, *person, "KILLED", None, "NA") for i, person in enumerate(people)]
    rows += [rows[0], (1, 1, 1, *people[1], "NOT INJURED", None, "NA")]
    types = ", ".join(f"{name} {schemas.declared_type(name).simpleString()}" for name in columns.split())
    frame = spark.createDataFrame(rows, types)
    monkeypatch.setattr("crashlens.plans.release.COPIES_AT_ONCE", 2)
    got = collections.Counter((r.PRSN_GNDR_ID, r.age_from, r.DRVR_ZIP, r.PRSN_INJRY_SEV_ID) for r in release.public_release(frame, 3).collect())
    assert got == {("F", 30, "75001", "KILLED"): 2, ("F", 30, "75001", None): 1, ("F", 30, "750", "KILLED"): 3, ("F", 30, None, "KILLED"): 3}
    assert release.public_release(frame.limit(0)).count() == 0


def test_texts_without_a_neighbour_are_left_out_before_links_are_sought(spark):
    texts = ["abcdef", "abXdef", "bcdef", "aabbcc", "aabbc", "lonely", "ffffff", ""]
    kept = with_shared_rest(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert sorted(r.text for r in kept.collect()) == sorted(texts[:5])
