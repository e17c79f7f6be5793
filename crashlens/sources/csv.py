"""CSV reading with header-bound, declared column types.

Columns are bound by the header's *names*, never by position, and read as
text; declared columns are then cast by name. There is no inference pass over
the data. Reading and writing share one set of quoting options so that a
value survives a round trip unchanged: inner quotes are doubled, fields with
commas, quotes or surrounding spaces are quoted, nothing is trimmed, and only
an empty unquoted field means NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import schemas

# Quoting shared by the reader and the writer: RFC 4180 style doubled quotes.
CSV_QUOTING = {"quote": '"', "escape": '"'}

# Reader options: header line, text columns, no trimming. The parser gives
# ``nullValue`` for an empty *unquoted* field and ``emptyValue`` for ``""``;
# a NUL character, which never occurs in real text, as the NULL marker keeps
# the two apart, so only an empty unquoted field reads as NULL.
CSV_READ_OPTIONS = {
    **CSV_QUOTING,
    "header": "true",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "FAILFAST",
}

# Writer options: header line (also for an empty result), no trimming, NULL as
# an empty unquoted field and an empty string as a quoted one.
CSV_WRITE_OPTIONS = {
    **CSV_QUOTING,
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read CSV with a header line, every column as text, bound by header name.

    ``multi_line`` allows quoted line breaks inside values; it makes each file
    a single split, so leave it off for large inputs without such values.
    """
    return (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("multiLine", "true" if multi_line else "false")
        .csv(path)
    )


def read_csv_table(
    spark: SparkSession, path: str, table: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Read a crash table from CSV and cast its known columns by name.

    Unknown columns stay text. With ANSI mode on, a value that is not a
    valid integer in an integer column fails the read loudly instead of
    turning into NULL.
    """
    df = read_csv_text(spark, path, multi_line)
    known = set(schemas.REQUIRED_COLUMNS.get(table, [])) | set(
        schemas.OPTIONAL_COLUMNS.get(table, [])
    ) if table else set(df.columns)
    return df.select(
        *[
            F.col(c).cast(schemas.declared_type(c)).alias(c) if c in known else F.col(c)
            for c in df.columns
        ]
    )
