"""The ten report results, kept up to date while new and amended crash records are delivered.

A delivery holds whole crashes: it replaces all earlier rows of each of them in
every table. Only these crashes are counted again.

* Results that list rows (analyses 1, 2, 4 and 9) lose the rows of the delivered
  crashes and get those that the analysis finds in the delivery.
* Ranked results (3, 5, 6, 7, 8 and 10) come from counts kept uncut. What the
  delivered crashes had added to a count is taken off, what they add now is put on. The
  few columns that this needs of each crash are kept beside the counts.

Each delivery writes a version of its own: results, counts, changes and summary. It
becomes the current one when all of it is written, so a delivery that was cut short
is delivered again and leaves no trace. Delivering the same records twice changes nothing.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import schemas
from crashlens.functions import expressions as E
from crashlens.operators import joins, ranking
from crashlens.operators.aggregates import count_rows
from crashlens.plans import analyses
from crashlens.session import stored
from crashlens.sources.sink import write_table
from crashlens.streaming.versions import enter, newest

CRASH = "CRASH_ID"
Tables = Mapping[str, DataFrame]

#: The tables of a delivery, and the columns of them that the counts need.
COUNTED_COLUMNS = {
    schemas.UNITS: [
        CRASH, "VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID", "VEH_BODY_STYL_ID",
        "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "TOT_INJRY_CNT", "DEATH_CNT",
    ],
    schemas.PERSONS: [
        CRASH, "PRSN_INJRY_SEV_ID", "PRSN_AIRBAG_ID", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID",
        "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID", "DRVR_ZIP",
    ],
    schemas.CHARGES: [CRASH, "CHARGE"],
    schemas.DAMAGES: [],
}

LISTED: dict[int, Callable[[Tables], DataFrame]] = {
    1: lambda t: analyses.male_fatalities(t[schemas.PERSONS]),
    2: lambda t: analyses.two_wheelers(t[schemas.UNITS]),
    4: lambda t: analyses.licensed_hit_and_run(t[schemas.UNITS], t[schemas.PERSONS]),
    9: lambda t: analyses.insured_heavy_damage(t[schemas.DAMAGES], t[schemas.UNITS]),
}


# Counts ----------------------------------------------------------------------


def crash_counts(tables: Tables) -> DataFrame:
    """All counts behind the ranked results, over whole crashes.

    One row for each count and its ``keys``. ``total`` sums the casualties of the
    ``known`` rows that state them; other counts have ``rows`` alone.
    """
    units, persons, charges = tables[schemas.UNITS], tables[schemas.PERSONS], tables[schemas.CHARGES]
    casualties = E.add_counts("TOT_INJRY_CNT", "DEATH_CNT")

    def part(name: str, counts: DataFrame, *keys: str, rows: str = "count", known: str = "NULL", total: str = "NULL") -> DataFrame:
        measures = [F.expr(f"CAST({value} AS BIGINT)").alias(column) for column, value in (("rows", rows), ("known", known), ("total", total))]
        return counts.select(F.lit(name).alias("name"), F.array(*keys).alias("keys"), *measures)

    by_make = units.where(F.col("VEH_MAKE_ID") != "NA").groupBy("VEH_MAKE_ID").agg(
        F.count(F.lit(1)).alias("count"), F.count(casualties).alias("known"), F.sum(casualties).alias("total")
    )
    unit_keys = ["VEH_COLOR_ID", "VEH_LIC_STATE_ID"]
    parts = [
        part("fatal_no_airbag", analyses.fatal_no_airbag_counts(units, persons), "VEH_MAKE_ID"),
        part("non_female", analyses.non_female_counts(persons), "DRVR_LIC_STATE_ID"),
        part("casualties", by_make, "VEH_MAKE_ID", known="known", total="total"),
        part("ethnicity", analyses.body_style_ethnicity_counts(units, persons), "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"),
        part("alcohol", analyses.alcohol_zip_counts(units, persons), "DRVR_ZIP"),
        part("units", analyses.colors_and_states(units), *unit_keys, rows="rows"),
        # By colour and plate state too: which of them count is only known once all crashes are.
        part("speeding", analyses.speeding_counts(charges, persons, units, "VEH_MAKE_ID", *unit_keys), "VEH_MAKE_ID", *unit_keys),
    ]
    return reduce(DataFrame.unionAll, parts)


def add_up(counts: DataFrame) -> DataFrame:
    """One row for each count and its keys; those without rows left are gone."""
    sums = [F.sum(column).alias(column) for column in ("rows", "known", "total")]
    return counts.groupBy("name", "keys").agg(*sums).where("rows > 0")


def taken_off(counts: DataFrame) -> DataFrame:
    return counts.select("name", "keys", *[(-F.col(column)).alias(column) for column in ("rows", "known", "total")])


def ranked_results(counts: DataFrame) -> dict[int, DataFrame]:
    """The ranked results, from the counts over all crashes."""

    def of(name: str, *keys: str, count: str = "count") -> DataFrame:
        columns = [F.col("keys")[i].alias(key) for i, key in enumerate(keys)]
        return counts.where(F.col("name") == name).select(*columns, F.col("rows").alias(count), "known", "total")

    def top(name: str, key: str) -> DataFrame:
        return ranking.top_k(of(name, key).select(key, "count"), "count", key, 5)

    states = of("non_female", "DRVR_LIC_STATE_ID").select("DRVR_LIC_STATE_ID", "count")
    casualties = of("casualties", "VEH_MAKE_ID").select(
        "VEH_MAKE_ID", F.when(F.col("known") > 0, F.col("total")).alias("TOTAL_CASUALTIES_COUNT_AGG")
    )
    units = of("units", "VEH_COLOR_ID", "VEH_LIC_STATE_ID", count="rows")
    speeding = of("speeding", "VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID")
    speeding = joins.keep_frequent_values(speeding, "VEH_COLOR_ID", analyses.most_frequent_colors(units))
    speeding = joins.keep_frequent_values(speeding, "VEH_LIC_STATE_ID", analyses.most_frequent_states(units))
    ethnicities = of("ethnicity", "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")
    return {
        3: top("fatal_no_airbag", "VEH_MAKE_ID"),
        5: states.orderBy(*ranking.ranking_order("count", ["DRVR_LIC_STATE_ID"])),
        6: ranking.rank_range(casualties, "TOTAL_CASUALTIES_COUNT_AGG", "VEH_MAKE_ID", 3, 5),
        7: ranking.top_per_group(ethnicities, "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "count", keep_measure=False),
        8: top("alcohol", "DRVR_ZIP"),
        10: ranking.top_k(speeding.groupBy("VEH_MAKE_ID").agg(F.sum("count").alias("count")), "count", "VEH_MAKE_ID", 5),
    }


# Deliveries ------------------------------------------------------------------


def result_folder(version: str, analysis: int) -> str:
    return os.path.join(version, f"analysis-{analysis}")


def _signed(rows: DataFrame, analysis: int, copies: int) -> DataFrame:
    text = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return rows.select(F.lit(analysis).alias("analysis"), text.alias("row"), F.lit(copies).cast("long").alias("copies"))


def changed_rows(earlier: Mapping[int, DataFrame], later: Mapping[int, DataFrame]) -> DataFrame:
    """The rows that only one side has, by analysis; equal rows cancel one for one, NULL being equal to NULL.

    ``change`` is ``added`` or ``removed``, ``row`` the row as JSON and ``copies`` how many times it was.
    """
    signed = [_signed(rows, n, -1) for n, rows in earlier.items()] + [_signed(rows, n, 1) for n, rows in later.items()]
    left = reduce(DataFrame.unionAll, signed).groupBy("analysis", "row").agg(F.sum("copies").alias("copies")).where("copies != 0")
    return left.select("analysis", F.when(F.col("copies") > 0, "added").otherwise("removed").alias("change"), F.abs("copies").alias("copies"), "row")


def update_report(delivery: Tables, path: str, emptied: DataFrame | None = None, concurrent_writes: int = 2) -> DataFrame:
    """Applies a delivery to the results in ``path`` and returns what it changed, one row for each analysis.

    ``delivery`` maps the names of the units, persons, charges and damages tables to the
    delivered rows, read from files. Its crashes are those that have a row in any of the four,
    and those in ``emptied`` (column ``CRASH_ID``), of which no row may be left. The first
    delivery to a ``path`` holds all crashes known so far; all its rows count as added and
    none is listed as a change. Rows without ``CRASH_ID`` are left out, as no later delivery could replace them.
    A ``path`` takes one delivery at a time.

    Columns: ``analysis, rows_before, rows_after, added, removed``.
    """
    spark = delivery[schemas.UNITS].sparkSession
    delivery = {table: delivery[table].where(F.col(CRASH).isNotNull()) for table in COUNTED_COLUMNS}
    last, name = newest(spark, path).name, f"version-{uuid.uuid4().hex}"
    before, after = last and os.path.join(path, last), os.path.join(path, name)
    if before:
        ids = [rows.select(CRASH) for rows in delivery.values()] + ([emptied.select(CRASH)] if emptied is not None else [])
        crashes = stored(reduce(DataFrame.unionAll, ids).distinct())

    def replace(folder: str, rows: DataFrame) -> None:
        """The rows in ``folder`` of the last version but those of the delivered crashes, and ``rows``."""
        if before:
            rows = spark.read.parquet(os.path.join(before, folder)).join(crashes, CRASH, "left_anti").unionByName(rows)
        rows.write.parquet(os.path.join(after, folder))

    def keep(table: str) -> None:
        """The columns that the counts need: all current rows, and marked those that this delivery replaced."""
        rows = delivery[table].select(*COUNTED_COLUMNS[table], F.lit(False).alias("replaced"))
        if before:
            earlier = spark.read.parquet(os.path.join(before, table))
            if "replaced" in earlier.columns:
                earlier = earlier.where("NOT replaced").drop("replaced")
            marked = earlier.join(crashes.withColumn("replaced", F.lit(True)), CRASH, "left").fillna(False, "replaced")
            rows = marked.unionByName(rows)
        rows.write.parquet(os.path.join(after, table))

    def list_rows(analysis: int) -> DataFrame:
        found = LISTED[analysis](delivery)
        found = stored(found) if before else found
        replace(f"analysis-{analysis}", found)
        return found

    def count() -> None:
        counts = crash_counts(delivery)
        if before:
            # Stored one after the other: a single plan of both takes much memory in the driver.
            counts = stored(counts)
            for job in kept:
                job.result()
            # Each table is scanned several times here; the rows are marked, so that no scan seeks the crashes again.
            replaced = {table: spark.read.parquet(os.path.join(after, table)).where("replaced") for table in counted_tables}
            counts = counts.unionAll(taken_off(stored(crash_counts(replaced))))
            counts = counts.unionAll(spark.read.schema(counts.schema).parquet(os.path.join(before, "counts")))
        add_up(counts).write.parquet(os.path.join(after, "counts"))

    counted_tables = [table for table, columns in COUNTED_COLUMNS.items() if columns]
    with ThreadPoolExecutor(max_workers=max(1, concurrent_writes)) as pool:
        # Submitted before the count, which waits for them.
        kept = [pool.submit(keep, table) for table in counted_tables]
        counted = pool.submit(count)
        listed = {analysis: pool.submit(list_rows, analysis) for analysis in LISTED}
        counted.result()
        ranked = ranked_results(spark.read.parquet(os.path.join(after, "counts")))
        kept += [pool.submit(write_table, rows, result_folder(after, n), "parquet", ordered=True) for n, rows in ranked.items()]
        found = {analysis: job.result() for analysis, job in listed.items()}
        for job in kept:
            job.result()

    def read(version: str, analysis: int) -> DataFrame:
        return spark.read.schema((found | ranked)[analysis].schema).parquet(result_folder(version, analysis))

    summary = count_rows({n: read(after, n) for n in range(1, 11)}, "analysis", "rows_after")
    if before:
        earlier = {n: read(before, n).join(crashes, CRASH, "left_semi") for n in LISTED} | {n: read(before, n) for n in ranked}
        changed_rows(earlier, found | {n: read(after, n) for n in ranked}).write.parquet(os.path.join(after, "changes"))
        changes = spark.read.parquet(os.path.join(after, "changes")).groupBy("analysis").agg(
            *[F.sum(F.when(F.col("change") == change, F.col("copies"))).alias(change) for change in ("added", "removed")]
        )
        rows_before = spark.read.parquet(os.path.join(before, "summary")).select("analysis", F.col("rows_after").alias("rows_before"))
        summary = summary.join(rows_before, "analysis").join(changes, "analysis", "left")
    else:
        summary = summary.select("*", F.lit(0).alias("rows_before"), F.col("rows_after").alias("added"), F.lit(0).alias("removed"))
    numbers = [F.coalesce(column, F.lit(0)).cast("long").alias(column) for column in ("rows_before", "rows_after", "added", "removed")]
    summary.select("analysis", *numbers).coalesce(1).write.parquet(os.path.join(after, "summary"))
    enter(spark, path, name)
    return spark.read.parquet(os.path.join(after, "summary"))


def _current(spark: SparkSession, path: str) -> str:
    name = newest(spark, path).name
    if name is None:
        raise FileNotFoundError(f"{path} has no results yet")
    return os.path.join(path, name)


def read_result(spark: SparkSession, path: str, analysis: int) -> DataFrame:
    """The current result of an analysis, 1 to 10."""
    return spark.read.parquet(result_folder(_current(spark, path), analysis))


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """The rows that the last delivery added and removed (see :func:`changed_rows`); needs a second delivery."""
    return spark.read.parquet(os.path.join(_current(spark, path), "changes"))
