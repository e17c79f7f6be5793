"""Parts of a corpus that are kept out of training."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(n_folds: int) -> Column:
    """A part from 0 to ``n_folds - 1`` for each ``doc_id``; null ids are in part 0."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(n_folds)), F.lit(0))
