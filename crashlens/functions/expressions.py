"""Column expressions shared by the analyses.

All are built-in Spark expressions: they run inside whole-stage codegen and
can be pushed towards the scan. Text tests are exact: case, spacing and
accents matter and nothing is trimmed or folded. Every test follows SQL
three-valued logic, so a NULL operand never passes a filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens import schemas


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_text(c: str | Column, text: str) -> Column:
    """Case-sensitive literal substring test; NULL for a NULL value."""
    return col_of(c).contains(text)


def either_contains(a: str | Column, b: str | Column, text: str) -> Column:
    """True when either column contains ``text``; a NULL in one does not block the other."""
    return contains_text(a, text) | contains_text(b, text)


def any_contains(columns: Sequence[str | Column], text: str) -> Column:
    """True when any of the columns contains ``text`` (NULLs never match)."""
    result = F.lit(False)
    for c in columns:
        result = result | F.coalesce(contains_text(c, text), F.lit(False))
    return result


def add_counts(a: str | Column, b: str | Column) -> Column:
    """Sum of two integer counts as a 64-bit integer; NULL if either is NULL.

    Widening first keeps the addition from overflowing under ANSI mode.
    """
    return col_of(a).cast("long") + col_of(b).cast("long")


def add_counts_as_zero(a: str | Column, b: str | Column) -> Column:
    """Sum of two integer counts where a NULL count counts as zero."""
    return F.coalesce(col_of(a).cast("long"), F.lit(0)) + F.coalesce(col_of(b).cast("long"), F.lit(0))


# Optional surrounding white space, optional sign, digits.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def is_integer_text(c: str | Column) -> Column:
    """True when the text is a 32-bit integer: optional sign and digits, surrounding spaces allowed.

    NULL input gives False, so ``~is_integer_text(c)`` keeps NULL as a
    non-numeric value. The pattern test runs first: a failed ``try_cast``
    costs an exception per row under ANSI mode, so only digit strings reach
    the cast, which then rejects values outside the 32-bit range.
    """
    c = col_of(c)
    return F.coalesce(c.rlike(INTEGER_TEXT) & c.try_cast("int").isNotNull(), F.lit(False))


def is_non_numeric_code(c: str | Column) -> Column:
    """True for codes that do not parse as a 32-bit integer, NULL included."""
    return ~is_integer_text(c)


def is_licensed(c: str | Column = "DRVR_LIC_TYPE_ID", licence_types: Sequence[str] = tuple(schemas.VALID_LICENCE_TYPES)) -> Column:
    """The licence type is exactly one of the valid licence types."""
    return col_of(c).isin(list(licence_types))


def is_driver(c: str | Column = "PRSN_TYPE_ID", driver_types: Sequence[str] = tuple(schemas.DRIVER_TYPES)) -> Column:
    """The person type marks the driver of the unit."""
    return col_of(c).isin(list(driver_types))


def damage_label_above(c: str | Column, label: str = schemas.DAMAGE_THRESHOLD_LABEL) -> Column:
    """Damage label above ``label`` in binary text order and not a placeholder.

    This is a text comparison: ``DAMAGED 10`` sorts below ``DAMAGED 4`` and
    ``UNKNOWN`` above it.
    """
    c = col_of(c)
    return (c > F.lit(label)) & ~c.isin(schemas.DAMAGE_PLACEHOLDERS)


def damage_level(c: str | Column) -> Column:
    """The integer right after a leading ``DAMAGED `` (so ``DAMAGED 7 SEVERE`` is 7), else NULL."""
    digits = F.regexp_extract(col_of(c), r"^DAMAGED ([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("long"))


def heavy_damage_label(scale_1: str = "VEH_DMAG_SCL_1_ID", scale_2: str = "VEH_DMAG_SCL_2_ID") -> Column:
    """Either damage scale above level four by label (text order, placeholders excluded)."""
    return damage_label_above(scale_1) | damage_label_above(scale_2)


def heavy_damage_level(
    scale_1: str = "VEH_DMAG_SCL_1_ID",
    scale_2: str = "VEH_DMAG_SCL_2_ID",
    level: int = schemas.DAMAGE_THRESHOLD_LEVEL,
) -> Column:
    """Either damage scale has a numeric level above ``level``."""
    return F.coalesce(damage_level(scale_1) > level, F.lit(False)) | F.coalesce(
        damage_level(scale_2) > level, F.lit(False)
    )
