"""A small crash data set built by the tests, full of odd rows.

All values are invented for the tests. Crash 1 is a pile-up with many units
and persons; crash 2 has exact copies and an amended row; crash 3 has
NULL keys in charges and placeholder values; crash 4 exists only in some
tables; crash 5 has lower-case and padded spellings.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import SparkSession

from crashlens import schemas


def _row(columns, **values):
    unknown = set(values) - set(columns)
    if unknown:
        raise KeyError(unknown)
    return tuple(values.get(c) for c in columns)


def unit(**v):
    base = dict(VEH_HNR_FL="N", VEH_MAKE_ID="FORD", VEH_COLOR_ID="BLK", VEH_LIC_STATE_ID="TX",
                VEH_BODY_STYL_ID="SPORT UTILITY", FIN_RESP_TYPE_ID="NA", VEH_DMAG_SCL_1_ID="NA",
                VEH_DMAG_SCL_2_ID="NA", TOT_INJRY_CNT=0, DEATH_CNT=0)
    base.update(v)
    return _row(schemas.UNITS_COLUMNS, **base)


def person(**v):
    base = dict(PRSN_TYPE_ID="DRIVER", PRSN_GNDR_ID="MALE", PRSN_INJRY_SEV_ID="NOT INJURED",
                PRSN_AIRBAG_ID="DEPLOYED", PRSN_ETHNICITY_ID="WHITE", DRVR_LIC_TYPE_ID="DRIVER LICENSE",
                DRVR_LIC_STATE_ID="Texas", DRVR_ZIP="75001", DEATH_CNT=0, TOT_INJRY_CNT=0)
    base.update(v)
    return _row(schemas.PERSONS_COLUMNS, **base)


UNITS = [
    # crash 1: pile-up, 6 units
    unit(CRASH_ID=1, UNIT_NBR=1, VEH_MAKE_ID="FORD", VEH_HNR_FL="Y", CONTRIB_FACTR_1_ID="UNDER INFLUENCE - ALCOHOL",
         TOT_INJRY_CNT=2, DEATH_CNT=1, FIN_RESP_TYPE_ID="PROOF OF LIABILITY INSURANCE", VEH_DMAG_SCL_1_ID="DAMAGED 7 SEVERE"),
    unit(CRASH_ID=1, UNIT_NBR=2, VEH_MAKE_ID="TOYOTA", VEH_COLOR_ID="WHI", TOT_INJRY_CNT=None, DEATH_CNT=1),
    unit(CRASH_ID=1, UNIT_NBR=3, VEH_MAKE_ID="NA", VEH_BODY_STYL_ID="NA", VEH_LIC_STATE_ID="98"),
    unit(CRASH_ID=1, UNIT_NBR=4, VEH_MAKE_ID="CHEVROLET", VEH_BODY_STYL_ID="MOTORCYCLE", VEH_LIC_STATE_ID="OK",
         CONTRIB_FACTR_2_ID="HAD BEEN DRINKING", TOT_INJRY_CNT=1, DEATH_CNT=None),
    unit(CRASH_ID=1, UNIT_NBR=5, VEH_MAKE_ID="FORD", VEH_BODY_STYL_ID="POLICE MOTORCYCLE", VEH_LIC_STATE_ID=None,
         VEH_COLOR_ID="98"),
    unit(CRASH_ID=1, UNIT_NBR=6, VEH_MAKE_ID="HONDA", VEH_BODY_STYL_ID="OTHER  (EXPLAIN IN NARRATIVE)",
         VEH_LIC_STATE_ID="T X", VEH_HNR_FL="Y", TOT_INJRY_CNT=3, DEATH_CNT=0),
    # crash 2: a repeated row and an amended row of unit 1
    unit(CRASH_ID=2, UNIT_NBR=1, VEH_MAKE_ID="FORD", FIN_RESP_TYPE_ID="PROOF OF LIABILITY INSURANCE",
         VEH_DMAG_SCL_1_ID="DAMAGED 4", VEH_DMAG_SCL_2_ID="UNKNOWN", CONTRIB_FACTR_P1_ID="ALCOHOL"),
    unit(CRASH_ID=2, UNIT_NBR=1, VEH_MAKE_ID="FORD", FIN_RESP_TYPE_ID="PROOF OF LIABILITY INSURANCE",
         VEH_DMAG_SCL_1_ID="DAMAGED 4", VEH_DMAG_SCL_2_ID="UNKNOWN", CONTRIB_FACTR_P1_ID="ALCOHOL"),
    unit(CRASH_ID=2, UNIT_NBR=1, VEH_MAKE_ID="FORD", FIN_RESP_TYPE_ID="PROOF OF LIABILITY INSURANCE",
         VEH_DMAG_SCL_1_ID="DAMAGED 10", VEH_DMAG_SCL_2_ID="NA", VEH_COLOR_ID="blk"),
    unit(CRASH_ID=2, UNIT_NBR=2, VEH_MAKE_ID="TOYOTA", VEH_BODY_STYL_ID="MOTORCYCLE ", VEH_HNR_FL="Y"),
    # crash 3: placeholders
    unit(CRASH_ID=3, UNIT_NBR=1, VEH_MAKE_ID=None, VEH_COLOR_ID="NA", VEH_LIC_STATE_ID="NA",
         VEH_BODY_STYL_ID=None, FIN_RESP_TYPE_ID="proof of liability insurance", VEH_DMAG_SCL_1_ID="DAMAGED 6"),
    unit(CRASH_ID=3, UNIT_NBR=2, VEH_MAKE_ID="UNKNOWN", VEH_LIC_STATE_ID=" 99 ", VEH_COLOR_ID=None,
         CONTRIB_FACTR_1_ID=None, CONTRIB_FACTR_2_ID="ALCOHOL"),
    # crash 5: spellings
    unit(CRASH_ID=5, UNIT_NBR=1, VEH_MAKE_ID="ford", VEH_LIC_STATE_ID="tx", VEH_BODY_STYL_ID="Pickup Truck",
         FIN_RESP_TYPE_ID="PROOF OF LIABILITY INSURANCE", VEH_DMAG_SCL_2_ID="damaged 5"),
]

PERSONS = [
    person(CRASH_ID=1, UNIT_NBR=1, PRSN_NBR=1, PRSN_INJRY_SEV_ID="KILLED", PRSN_AIRBAG_ID="NOT DEPLOYED", DEATH_CNT=3,
           PRSN_ETHNICITY_ID="HISPANIC", DRVR_ZIP="07030"),
    person(CRASH_ID=1, UNIT_NBR=2, PRSN_NBR=1, PRSN_INJRY_SEV_ID="KILLED", PRSN_AIRBAG_ID="NOT DEPLOYED",
           DRVR_LIC_TYPE_ID="COMMERCIAL DRIVER LIC.", DRVR_LIC_STATE_ID="Oklahoma"),
    person(CRASH_ID=1, UNIT_NBR=4, PRSN_NBR=1, PRSN_TYPE_ID="DRIVER OF MOTORCYCLE TYPE VEHICLE",
           PRSN_INJRY_SEV_ID="KILLED", PRSN_AIRBAG_ID="NOT APPLICABLE", DRVR_LIC_TYPE_ID="COMMERCIAL DRIVER LIC"),
    person(CRASH_ID=1, UNIT_NBR=6, PRSN_NBR=1, PRSN_INJRY_SEV_ID="KILLED", PRSN_AIRBAG_ID="NOT DEPLOYED",
           DRVR_LIC_TYPE_ID="UNLICENSED", DRVR_ZIP=None, DRVR_LIC_STATE_ID="NA", DEATH_CNT=4),
    person(CRASH_ID=1, UNIT_NBR=6, PRSN_NBR=2, PRSN_TYPE_ID="PASSENGER/OCCUPANT", PRSN_GNDR_ID=None,
           PRSN_ETHNICITY_ID="NA", DRVR_LIC_TYPE_ID="NA", DRVR_LIC_STATE_ID=None, DRVR_ZIP=None, DEATH_CNT=None),
    # crash 2: repeated and amended persons, one female
    person(CRASH_ID=2, UNIT_NBR=1, PRSN_NBR=1, PRSN_GNDR_ID="FEMALE", DRVR_LIC_STATE_ID="Texas ", DRVR_ZIP="75001"),
    person(CRASH_ID=2, UNIT_NBR=1, PRSN_NBR=1, PRSN_GNDR_ID="FEMALE", DRVR_LIC_STATE_ID="Texas ", DRVR_ZIP="75001"),
    person(CRASH_ID=2, UNIT_NBR=1, PRSN_NBR=1, PRSN_GNDR_ID="Male", DRVR_LIC_STATE_ID="Texas ", DRVR_ZIP="75002"),
    person(CRASH_ID=2, UNIT_NBR=2, PRSN_NBR=1, PRSN_GNDR_ID="MALE", DRVR_LIC_TYPE_ID="Driver License", DEATH_CNT=5),
    # crash 3
    person(CRASH_ID=3, UNIT_NBR=2, PRSN_NBR=1, PRSN_GNDR_ID="UNKNOWN", DRVR_LIC_STATE_ID="Unknown",
           PRSN_ETHNICITY_ID="UNKNOWN", DRVR_ZIP="75001"),
    # crash 4 has persons only
    person(CRASH_ID=4, UNIT_NBR=1, PRSN_NBR=1, PRSN_GNDR_ID="female", DRVR_LIC_STATE_ID="TEXAS"),
]

CHARGES = [
    (1, 1, 1, "SPEEDING - 10% ABOVE", None),
    (1, 1, 1, "SPEEDING - 10% ABOVE", None),
    (1, 2, 1, "FAILED TO CONTROL SPEED", "C1"),
    (1, None, None, "UNSAFE SPEED", None),
    (2, 1, 1, "Speeding", "C2"),
    (2, 2, 1, "NO INSURANCE", "C3"),
    (2, 1, 1, None, None),
    (3, 2, 1, "EXCESO DE VELOCIDAD", None),
    (5, 1, 1, "SPEED  IN SCHOOL ZONE", None),
]

DAMAGES = [(1, "NONE"), (1, "NONE"), (1, "FENCE"), (2, "NONE"), (2, None), (3, "NONE"), (4, "MAILBOX"), (5, "none")]
ENDORSEMENTS = [(1, 1, "NONE"), (1, 1, "NONE"), (2, 1, None)]
RESTRICTIONS = [(1, 1, "A - CORRECTIVE LENSES"), (3, 2, "NONE")]
CRASHES = [
    (1, datetime.date(2020, 5, 1), "TRAVIS", 0),
    (1, datetime.date(2020, 6, 1), "travis ", 1),
    (2, datetime.date(2021, 6, 2), "TRAVIS", 0),
    (2, datetime.date(2021, 6, 2), "TRAVIS", 0),
    (3, None, "BEXAR", None),
    (7, datetime.date(2021, 6, 3), None, 0),
]


def write_fixture(spark: SparkSession, folder: str) -> str:
    """Write the tables as ``<table>.parquet`` under ``folder``."""
    tables = {
        schemas.UNITS: (UNITS, schemas.declared_schema(schemas.UNITS)),
        schemas.PERSONS: (PERSONS, schemas.declared_schema(schemas.PERSONS)),
        schemas.CHARGES: (CHARGES, schemas.declared_schema(schemas.CHARGES)),
        schemas.DAMAGES: (DAMAGES, schemas.declared_schema(schemas.DAMAGES)),
        schemas.ENDORSEMENTS: (ENDORSEMENTS, schemas.declared_schema(schemas.ENDORSEMENTS)),
        schemas.RESTRICTIONS: (RESTRICTIONS, schemas.declared_schema(schemas.RESTRICTIONS)),
        schemas.CRASHES: (CRASHES, schemas.declared_schema(schemas.CRASHES)),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
