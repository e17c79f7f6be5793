"""Jobs on filed crash records: current versions, monthly trends and an audit of all tables."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens import schemas
from crashlens.functions import expressions as E
from crashlens.session import stored

CRASH = "CRASH_ID"
UNIT_KEY = ["CRASH_ID", "UNIT_NBR"]
PERSON_KEY = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]


def current_records(crashes: DataFrame) -> DataFrame:
    """The version of each crash with the highest ``AMEND_NBR``.

    Ties go to the latest ``CRASH_DATE``, then to the greatest ``CNTY_ID``; NULL
    ranks lowest. All values come from that one row.
    """
    version = F.max(F.struct("AMEND_NBR", "CRASH_DATE", "CNTY_ID")).alias("version")
    return crashes.groupBy(CRASH).agg(version).select(CRASH, "version.CRASH_DATE", "version.CNTY_ID", "version.AMEND_NBR")


def crash_trends(crashes: DataFrame, units: DataFrame, persons: DataFrame, charges: DataFrame) -> DataFrame:
    """Crashes, persons killed, and hit-and-run, alcohol and speeding crashes per month and county.

    Crashes without a date are left out. ``crashes_change`` compares with the same
    month one year earlier and is NULL where that has no row. Every table is
    reduced to one row a crash before they meet, so repeated rows and crashes
    with very many rows cost little.
    """
    alcohol = E.any_contains(["CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID"], "ALCOHOL")
    hit_and_run = F.coalesce(F.col("VEH_HNR_FL") == "Y", F.lit(False))
    flagged = units.where(alcohol | hit_and_run).groupBy(CRASH).agg(
        F.bool_or(hit_and_run).alias("hit_and_run"), F.bool_or(alcohol).alias("alcohol")
    )
    killed = persons.where("PRSN_INJRY_SEV_ID = 'KILLED'").select(*PERSON_KEY).distinct().groupBy(CRASH).agg(F.count("*").alias("killed"))
    speeding = charges.where(E.contains_text("CHARGE", "SPEED")).select(CRASH, F.lit(True).alias("speeding")).distinct()
    dated = current_records(crashes).where("CRASH_DATE is not null").select(
        CRASH, F.trunc("CRASH_DATE", "month").alias("month"), F.upper(F.trim("CNTY_ID")).alias("county")
    )
    known = dated.join(flagged, CRASH, "left").join(killed, CRASH, "left").join(speeding, CRASH, "left")
    trends = known.groupBy("month", "county").agg(
        F.count("*").alias("crashes"),
        F.coalesce(F.sum("killed"), F.lit(0)).alias("killed"),
        *[F.count_if(name).alias(name) for name in ("hit_and_run", "alcohol", "speeding")],
    )
    months = F.year("month") * 12 + F.month("month")
    year_before = Window.partitionBy("county").orderBy(months).rangeBetween(-12, -12)
    return trends.withColumn("crashes_change", F.col("crashes") - F.sum("crashes").over(year_before))


def write_trends(trends: DataFrame, path: str) -> DataFrame:
    """Writes ``trends`` to the new folder ``path``, one partition a month, and returns the stored table."""
    trends.repartition("month").write.partitionBy("month").parquet(path)
    return trends.sparkSession.read.schema(trends.schema).parquet(path).select(*trends.columns)


#: A date that stands for a missing one.
NO_DATE = "1900-01-01"


def county_alarms(crashes: DataFrame, slack: float = 0.5, limit: float = 5) -> DataFrame:
    """Months in which the rise of a county's crashes was large enough for an alarm: ``county``, ``began``, ``alarm``, ``excess``.

    What a month has above the county's median adds up from month to month, less
    ``slack`` times the square root of the median, and never below nothing. Over
    ``limit`` times that root there is an alarm, and the sum starts anew. ``began`` is the month in
    which it last rose from nothing, ``excess`` the crashes above the median since. Every
    month from the first to the last of all counties counts, also without crashes;
    counties with a median of 0 are left out.
    """
    known = current_records(crashes).where(f"CRASH_DATE is not null and CNTY_ID is not null and CRASH_DATE != date'{NO_DATE}'")
    month = F.year("CRASH_DATE") * 12 + F.month("CRASH_DATE") - 1
    counts = stored(known.groupBy(F.upper(F.trim("CNTY_ID")).alias("county"), month.alias("month")).agg(F.count("*").alias("n")))
    first, last = counts.agg(F.min("month"), F.max("month")).first()
    # A county has one number for each month.
    by_month = F.map_from_entries(F.collect_list(F.struct("month", "n")))
    months = F.sequence(F.lit(first or 0), F.lit(last or 0))
    counties = counts.groupBy("county").agg(by_month.alias("known")).select(
        "county", F.transform(months, lambda i: F.struct(i.alias("month"), F.coalesce(F.try_element_at("known", i), F.lit(0)).alias("n"))).alias("months")
    )
    sizes = F.sort_array(F.transform("months", lambda x: x["n"]))
    middle = (F.size("months") - 1) / 2
    median = (F.get(sizes, F.floor(middle).cast("int")) + F.get(sizes, F.ceil(middle).cast("int"))) / 2
    counties = counties.withColumn("median", median).where("median > 0").withColumn("root", F.sqrt("median"))
    found = "array<struct<began:int,alarm:int,excess:double>>"
    start = F.struct(
        F.lit(0.0).alias("level"), F.lit(0).alias("began"), F.lit(0.0).alias("excess"), F.array().cast(found).alias("alarms")
    )

    def add(so_far: Column, at: Column) -> Column:
        above, low = at["n"] - F.col("median"), so_far["level"] == 0
        level = F.greatest(F.lit(0.0), so_far["level"] + above - slack * F.col("root"))
        began = F.when(low, at["month"]).otherwise(so_far["began"])
        excess = F.when(low, F.lit(0.0)).otherwise(so_far["excess"]) + above
        alarm = level > limit * F.col("root")
        new = F.array(F.struct(began.alias("began"), at["month"].alias("alarm"), excess.alias("excess")))
        return F.struct(
            F.when(alarm, 0.0).otherwise(level).alias("level"),
            began.alias("began"),
            excess.alias("excess"),
            F.when(alarm, F.concat(so_far["alarms"], new)).otherwise(so_far["alarms"]).alias("alarms"),
        )

    alarms = counties.select("county", F.inline(F.aggregate("months", start, add, lambda so_far: so_far["alarms"])))
    dates = [F.make_date(F.floor(F.col(name) / 12).cast("int"), F.col(name) % 12 + 1, F.lit(1)).alias(name) for name in ("began", "alarm")]
    return alarms.select("county", *dates, "excess")


#: Columns that should identify the rows of a table.
ROW_KEYS = {schemas.UNITS: UNIT_KEY, schemas.PERSONS: PERSON_KEY, schemas.CRASHES: [CRASH, "AMEND_NBR"]}

#: Rows that refer to something missing: table, problem, columns, and the table that should have them.
REFERENCES = [
    (schemas.PERSONS, "no_unit", UNIT_KEY, schemas.UNITS),
    (schemas.CHARGES, "no_unit", UNIT_KEY, schemas.UNITS),
    (schemas.ENDORSEMENTS, "no_unit", UNIT_KEY, schemas.UNITS),
    (schemas.RESTRICTIONS, "no_unit", UNIT_KEY, schemas.UNITS),
    (schemas.CHARGES, "no_person", PERSON_KEY, schemas.PERSONS),
    (schemas.DAMAGES, "no_crash", [CRASH], schemas.UNITS),
    (schemas.CRASHES, "no_crash", [CRASH], schemas.UNITS),
]


def repeats(rows: DataFrame, table: str) -> DataFrame:
    """How many rows of ``table`` are copies of others, and how many share their key with different ones.

    Rows are told apart by 128 bits of hashes, so that wide rows aren't shuffled.
    """
    # NULL leaves a hash as it is; the list of NULL columns makes up for that.
    empty = F.concat(*[F.when(F.col(name).isNull(), "1").otherwise("0") for name in rows.columns])
    hashes = [F.xxhash64(F.lit(seed), empty, *rows.columns).alias(seed) for seed in ("first", "second")]
    key = ROW_KEYS.get(table, [])
    distinct = rows.select(*key, *hashes).groupBy(*key, "first", "second").agg(F.count("*").alias("copies"))
    problems = {"repeated": F.sum(F.col("copies") - 1)}
    if key:
        distinct = distinct.groupBy(*key).agg(
            F.sum("copies").alias("rows"), F.count("*").alias("kinds")
        )
        problems = {"repeated": F.sum(F.col("rows") - F.col("kinds")), "conflicting": F.sum(F.when(F.col("kinds") > 1, F.col("rows")))}
    return by_problem(distinct.agg(*[total.alias(problem) for problem, total in problems.items()]), [(table, x, x) for x in problems])


def by_problem(totals: DataFrame, names: list[tuple[str, str, str]]) -> DataFrame:
    """One row for each of ``names`` (table, problem and column) from the one row of ``totals``."""
    rows = [
        F.struct(F.lit(table).alias("table"), F.lit(problem).alias("problem"), F.coalesce(column, F.lit(0)).cast("long").alias("rows"))
        for table, problem, column in names
    ]
    return totals.select(F.inline(F.array(*rows)))


def orphans(tables: dict[str, DataFrame], scratch: str) -> DataFrame:
    """Every row that refers to a unit, person or crash without a row: ``table``, ``problem``, ``CRASH_ID`` and the row as JSON.

    The keys referred to are written to the new folder ``scratch`` once. The joins
    then deal out both sides anew, and can split a crash that very many rows name.
    """
    spark = tables[schemas.UNITS].sparkSession
    known = {}
    for table, key in ((schemas.UNITS, UNIT_KEY), (schemas.PERSONS, PERSON_KEY)):
        path = os.path.join(scratch, table)
        tables[table].select(*key).distinct().write.parquet(path)
        known[table] = spark.read.parquet(path)

    def missing(table: str, problem: str, key: list[str], owner: str) -> DataFrame:
        row = F.to_json(F.struct(*tables[table].columns)).alias("row")
        rows = tables[table].join(known[owner].select(*key), key, "left_anti")
        return rows.select(F.lit(table).alias("table"), F.lit(problem).alias("problem"), CRASH, row)

    return reduce(DataFrame.unionAll, [missing(*reference) for reference in REFERENCES])


def crash_data_audit(tables: dict[str, DataFrame], quarantine: str, scratch: str) -> DataFrame:
    """Number of repeated, conflicting and orphaned rows of each table: ``table``, ``problem`` and ``rows``.

    The orphaned rows are written to the new folder ``quarantine``, partitioned by
    table and problem. ``scratch`` is a new folder for intermediate data.
    """
    found = orphans(tables, scratch)
    found.write.partitionBy("table", "problem").parquet(quarantine)
    stored = found.sparkSession.read.schema(found.schema).parquet(quarantine)

    def count(table: str, problem: str) -> Column:
        return F.count_if((F.col("table") == table) & (F.col("problem") == problem)).alias(f"{table}_{problem}")

    pairs = [(table, problem) for table, problem, _, _ in REFERENCES]
    orphaned = by_problem(stored.agg(*[count(*pair) for pair in pairs]), [(*pair, "_".join(pair)) for pair in pairs])
    return reduce(DataFrame.unionAll, [repeats(rows, table) for table, rows in tables.items()], orphaned)
