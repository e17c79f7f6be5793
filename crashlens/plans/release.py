"""Person records for the public, in which nobody stands out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.plans.crash_records import PERSON_KEY
from crashlens.session import stored

#: What others may know of a person, and what the release tells besides.
KNOWN = ["PRSN_GNDR_ID", "PRSN_ETHNICITY_ID", "age_from", "DRVR_ZIP"]
TOLD = ["PRSN_INJRY_SEV_ID", "PRSN_REST_ID", "PRSN_AIRBAG_ID"]

#: Rows that one task makes of one record at a time.
COPIES_AT_ONCE = 100_000


def public_release(persons: DataFrame, least: int = 10) -> DataFrame:
    """One row for each released person: ``KNOWN`` and ``TOLD``.

    A person is released if at least ``least`` persons are alike in all of ``KNOWN``. The
    ZIP codes of those left over are cut to three characters, then to none, and each
    time groups that are now large enough among them are released. The rest are
    withheld. ``age_from`` is the age rounded down to tens, NULL if it is no number of
    up to three digits. A value in which a person's rows differ is NULL.
    """
    age = F.when(F.col("PRSN_AGE").rlike(r"\A[0-9]{1,3}\z"), F.floor(F.col("PRSN_AGE").try_cast("int") / 10).cast("int") * 10)
    values = persons.select(*PERSON_KEY, *[(age if name == "age_from" else F.col(name)).alias(name) for name in KNOWN + TOLD])

    def agreed(name: str) -> Column:
        return F.when((F.count(name) == F.count("*")) & (F.min(name) == F.max(name)), F.min(name)).alias(name)

    people = values.groupBy(*PERSON_KEY).agg(*map(agreed, KNOWN + TOLD))
    left = stored(people.groupBy(*KNOWN, *TOLD).agg(F.count("*").alias("persons")))
    released = []
    for zip_code in (F.col("DRVR_ZIP"), F.substring("DRVR_ZIP", 1, 3), F.lit(None).cast("string")):
        alike = F.sum("persons").over(Window.partitionBy(*KNOWN))
        left = left.withColumn("DRVR_ZIP", zip_code).withColumn("alike", alike)
        released.append(left.where(F.col("alike") >= least))
        left = left.where(F.col("alike") < least)
    return repeated(reduce(DataFrame.unionAll, released).select(*KNOWN, *TOLD, "persons"), "persons")


def repeated(rows: DataFrame, times: str) -> DataFrame:
    """Each row as often as its column ``times`` says, without that column; no task makes all copies of a frequent row."""
    parts = F.explode(F.sequence(F.lit(0), F.floor((F.col(times) - 1) / COPIES_AT_ONCE)))
    rows = rows.where(F.col(times) > 0).withColumn("_part", parts)
    copies = F.least(F.lit(COPIES_AT_ONCE), F.col(times) - F.col("_part") * COPIES_AT_ONCE).cast("int")
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = rows.withColumn("_copies", copies).repartition(tasks)
    return spread.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).drop(times, "_part", "_copies", "_copy")
