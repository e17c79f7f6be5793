"""Declared schemas and shared vocabulary of the crash-records extract.

All tables share ``CRASH_ID``. Column names are the extract's own and form the
data contract; types are declared here so that no job ever pays for (or is
misled by) schema inference. Identifiers are 64/32-bit integers, every
``*_CNT`` column is a 32-bit integer and everything else is text, including
codes that look numeric such as ZIP codes (leading zeros matter).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Logical table names used throughout the library, with the configuration key
# that names each one in a batch configuration.
UNITS = "units_use"
PERSONS = "primary_person_use"
CHARGES = "charges_use"
DAMAGES = "damages_use"
ENDORSEMENTS = "endorse_use"
RESTRICTIONS = "restrict_use"
# Filed versions of the crash records themselves; not among the inputs of the report.
CRASHES = "crash_use"

# Configuration keys of the six inputs, mapped to the tables they open.
CONFIG_KEYS: dict[str, str] = {
    "Charges": CHARGES,
    "Damages": DAMAGES,
    "Endorse": ENDORSEMENTS,
    "Primary_Person": PERSONS,
    "Units": UNITS,
    "Restrict": RESTRICTIONS,
}

_INT_COUNTS = [
    "INCAP_INJRY_CNT",
    "NONINCAP_INJRY_CNT",
    "POSS_INJRY_CNT",
    "NON_INJRY_CNT",
    "UNKN_INJRY_CNT",
    "TOT_INJRY_CNT",
    "DEATH_CNT",
]

# Column order of units_use, one row per unit (vehicle, pedestrian, ...) of a crash.
UNITS_COLUMNS = [
    "CRASH_ID", "UNIT_NBR", "UNIT_DESC_ID", "VEH_PARKED_FL", "VEH_HNR_FL",
    "VEH_LIC_STATE_ID", "VIN", "VEH_MOD_YEAR", "VEH_COLOR_ID", "VEH_MAKE_ID",
    "VEH_MOD_ID", "VEH_BODY_STYL_ID", "EMER_RESPNDR_FL", "OWNR_ZIP",
    "FIN_RESP_PROOF_ID", "FIN_RESP_TYPE_ID", "VEH_DMAG_AREA_1_ID",
    "VEH_DMAG_SCL_1_ID", "FORCE_DIR_1_ID", "VEH_DMAG_AREA_2_ID",
    "VEH_DMAG_SCL_2_ID", "FORCE_DIR_2_ID", "VEH_INVENTORIED_FL",
    "VEH_TRANSP_NAME", "VEH_TRANSP_DEST", "CONTRIB_FACTR_1_ID",
    "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID", "VEH_TRVL_DIR_ID",
    "FIRST_HARM_EVT_INV_ID", *_INT_COUNTS,
]

# Column order of primary_person_use, one row per primary person of a unit.
PERSONS_COLUMNS = [
    "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_TYPE_ID", "PRSN_OCCPNT_POS_ID",
    "PRSN_INJRY_SEV_ID", "PRSN_AGE", "PRSN_ETHNICITY_ID", "PRSN_GNDR_ID",
    "PRSN_EJCT_ID", "PRSN_REST_ID", "PRSN_AIRBAG_ID", "PRSN_HELMET_ID",
    "PRSN_SOL_FL", "PRSN_ALC_SPEC_TYPE_ID", "PRSN_ALC_RSLT_ID",
    "PRSN_BAC_TEST_RSLT", "PRSN_DRG_SPEC_TYPE_ID", "PRSN_DRG_RSLT_ID",
    "DRVR_DRG_CAT_1_ID", "PRSN_DEATH_TIME", *_INT_COUNTS,
    "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID", "DRVR_LIC_CLS_ID", "DRVR_ZIP",
]

# Columns each table must have for the analyses; further columns are kept but
# not checked.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    UNITS: UNITS_COLUMNS,
    PERSONS: PERSONS_COLUMNS,
    CHARGES: ["CRASH_ID", "UNIT_NBR", "PRSN_NBR", "CHARGE"],
    DAMAGES: ["CRASH_ID", "DAMAGED_PROPERTY"],
    ENDORSEMENTS: ["CRASH_ID", "UNIT_NBR"],
    RESTRICTIONS: ["CRASH_ID", "UNIT_NBR"],
}

CRASHES_COLUMNS = ["CRASH_ID", "CRASH_DATE", "CNTY_ID", "AMEND_NBR"]

# Columns that are known and typed when present but not required.
OPTIONAL_COLUMNS: dict[str, list[str]] = {
    CHARGES: ["CITATION_NBR"],
    ENDORSEMENTS: ["DRVR_LIC_ENDORS_ID"],
    RESTRICTIONS: ["DRVR_LIC_RESTRIC_ID"],
}


def declared_type(column: str) -> T.DataType:
    """Type a crash-table column is declared with, by name."""
    if column == "CRASH_ID":
        return T.LongType()
    if column == "CRASH_DATE":
        return T.DateType()
    if column in ("UNIT_NBR", "PRSN_NBR", "AMEND_NBR") or column.endswith("_CNT"):
        return T.IntegerType()
    return T.StringType()


def required_columns(table: str) -> list[str]:
    return CRASHES_COLUMNS if table == CRASHES else REQUIRED_COLUMNS[table]


def declared_schema(table: str) -> T.StructType:
    """Declared schema of a table: required columns, then known optional ones."""
    names = required_columns(table) + OPTIONAL_COLUMNS.get(table, [])
    return T.StructType([T.StructField(n, declared_type(n), True) for n in names])


# Vocabulary used by the analyses. Values are compared exactly as typed by the
# reporting officer: case, spacing and accents all matter.

# Licence types that count as a valid driving licence.
VALID_LICENCE_TYPES = ["DRIVER LICENSE", "COMMERCIAL DRIVER LIC."]

# Person types that mark the driver of a unit (used by the corrected mode).
DRIVER_TYPES = ["DRIVER", "DRIVER OF MOTORCYCLE TYPE VEHICLE"]

# Body-style placeholders that do not name a real style (note the two spaces).
BODY_STYLE_PLACEHOLDERS = ["NA", "UNKNOWN", "NOT REPORTED", "OTHER  (EXPLAIN IN NARRATIVE)"]

# Ethnicity placeholders.
ETHNICITY_PLACEHOLDERS = ["NA", "UNKNOWN"]

# Damage-scale values that are not a damage level.
DAMAGE_PLACEHOLDERS = ["NA", "NO DAMAGE", "INVALID VALUE"]

# Licence-state values that do not name a state (used by the corrected mode).
STATE_PLACEHOLDERS = ["NA", "Unknown", "Other"]

# Insurance type that proves liability cover.
LIABILITY_INSURANCE = "PROOF OF LIABILITY INSURANCE"

# Threshold of the damage-level test: strictly above this label.
DAMAGE_THRESHOLD_LABEL = "DAMAGED 4"
DAMAGE_THRESHOLD_LEVEL = 4
