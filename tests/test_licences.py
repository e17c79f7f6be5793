"""Endorsement, restriction and per-ZIP alcohol counts on hand-built rows, checked by brute force."""

from __future__ import annotations

import collections

from crashlens.plans import licences

ENDORSE = [
    (1, 1, "H - HAZARDOUS MATERIALS"),
    (1, 1, "H - HAZARDOUS MATERIALS"),  # same code recorded twice
    (1, 1, "M - MOTORCYCLE"),
    (1, 2, "h - hazardous materials "),  # case and trailing space vary
    (2, 1, "NONE"),
    (2, 1, "none "),
    (3, 1, None),
    (3, None, "P - PASSENGER"),  # no unit number: matches no unit
    (4, 1, "UNKNOWN"),
    (5, 1, "S - SCHOOL BUS"),
    *[(9, 1, "T - DOUBLE/TRIPLE TRAILERS")] * 30,  # one unit with many repeats
]
UNITS = [(1, 1, "Y"), (1, 1, "Y"), (1, 2, "Y"), (2, 1, "Y"), (3, 1, "Y"), (4, 1, "Y"), (5, 1, "N"), (9, 1, "Y"), (3, None, "Y")]
RESTRICT = [
    (1, 1, "A - CORRECTIVE LENSES"),
    (1, 2, "A - CORRECTIVE LENSES"),
    (1, 2, "B - DAYTIME ONLY"),
    (2, 1, "NA"),
    (3, 1, "A - CORRECTIVE LENSES"),
    (4, 1, "B - DAYTIME ONLY"),
]
CHARGES = [
    (1, 1, "SPEEDING"),
    (1, 1, "Speeding in school zone"),
    (1, 2, "FAIL TO YIELD"),
    (2, 1, "SPEEDING"),
    (3, 1, None),
    (4, 1, "unsafe speed"),
    (4, None, "SPEEDING"),
]
PLACEHOLDERS = {"NONE", "UNKNOWN", "NA"}


def brute_units_per_code(codes, qualifying_units):
    seen = collections.defaultdict(set)
    for crash, unit, code in codes:
        if code is None or unit is None:
            continue
        c = code.strip().upper()
        if c not in PLACEHOLDERS and (crash, unit) in qualifying_units:
            seen[c].add((crash, unit))
    return sorted(((c, len(u)) for c, u in seen.items()), key=lambda r: (-r[1], r[0]))


def test_endorsement_hit_and_run(spark):
    endorse = spark.createDataFrame(ENDORSE, "CRASH_ID long, UNIT_NBR int, DRVR_LIC_ENDORS_ID string")
    units = spark.createDataFrame(UNITS, "CRASH_ID long, UNIT_NBR int, VEH_HNR_FL string")
    got = [tuple(r) for r in licences.endorsement_hit_and_run(endorse, units).collect()]
    hnr = {(c, u) for c, u, f in UNITS if f == "Y" and u is not None}
    assert got == brute_units_per_code(ENDORSE, hnr)
    assert got == [("H - HAZARDOUS MATERIALS", 2), ("M - MOTORCYCLE", 1), ("T - DOUBLE/TRIPLE TRAILERS", 1)]


def test_restricted_licence_speeding(spark):
    restrict = spark.createDataFrame(RESTRICT, "CRASH_ID long, UNIT_NBR int, DRVR_LIC_RESTRIC_ID string")
    charges = spark.createDataFrame(CHARGES, "CRASH_ID long, UNIT_NBR int, CHARGE string")
    got = [tuple(r) for r in licences.restricted_licence_speeding(restrict, charges).collect()]
    speeding = {(c, u) for c, u, t in CHARGES if t is not None and "SPEED" in t.upper() and u is not None}
    assert got == brute_units_per_code(RESTRICT, speeding)
    assert got == [("A - CORRECTIVE LENSES", 1), ("B - DAYTIME ONLY", 1)]


def test_alcohol_zip_crash_counts(spark):
    units = spark.createDataFrame(
        [
            (1, 1, "UNDER INFLUENCE - ALCOHOL", None, None),
            (1, 2, None, "HAD BEEN DRINKING - ALCOHOL", None),
            (2, 1, None, None, "UNDER INFLUENCE - ALCOHOL"),
            (3, 1, "SPEEDING", None, None),
            (4, 1, "UNDER INFLUENCE - ALCOHOL", None, None),
        ],
        "CRASH_ID long, UNIT_NBR int, CONTRIB_FACTR_1_ID string, CONTRIB_FACTR_2_ID string, CONTRIB_FACTR_P1_ID string",
    )
    persons = spark.createDataFrame(
        [
            (1, 1, 1, "DRIVER", "75001"),
            (1, 2, 1, "DRIVER", "75001"),  # second unit of the same crash and ZIP: the crash counts once
            (1, 1, 2, "PASSENGER", "75002"),  # not a driver
            (2, 1, 1, "DRIVER OF MOTORCYCLE TYPE VEHICLE", "75002"),
            (2, 1, 1, "DRIVER OF MOTORCYCLE TYPE VEHICLE", "75002"),  # repeated row
            (3, 1, 1, "DRIVER", "75003"),  # no alcohol factor
            (4, 1, 1, "DRIVER", None),  # no ZIP
        ],
        "CRASH_ID long, UNIT_NBR int, PRSN_NBR int, PRSN_TYPE_ID string, DRVR_ZIP string",
    )
    got = [tuple(r) for r in licences.alcohol_zip_crash_counts(units, persons).collect()]
    assert got == [("75001", 1), ("75002", 1)]
