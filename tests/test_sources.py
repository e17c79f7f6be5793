"""CSV reading, result writing, the lazy catalog and the input schema check."""

from __future__ import annotations

import collections
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from comparisons import data_dir
from crashlens import schemas
from crashlens.plans import jobs
from crashlens.session import stored
from crashlens.sources.catalog import CrashTables, catalog_summary, open_table
from crashlens.sources.csv import CSV_WRITE_OPTIONS, read_csv_table
from fixture import write_fixture

# Awkward text values, made up for the test: commas, quotes, surrounding
# spaces, accents, a leading zero, placeholders and an empty string.
ODD_TEXT = ["PASSENGER CAR, 4-DOOR", 'SAID "STOP"', "  padded  ", "Peñasco Ñ", "07030", "NA", "", None, "x" * 1500]


def data_files(folder):
    return [p for p in glob.glob(os.path.join(folder, "*")) if not os.path.basename(p).startswith(("_", "."))]


def test_csv_round_trip_keeps_values(spark, tmp_path):
    schema = T.StructType([
        T.StructField("CRASH_ID", T.LongType()), T.StructField("UNIT_NBR", T.IntegerType()),
        T.StructField("VEH_BODY_STYL_ID", T.StringType()), T.StructField("DEATH_CNT", T.IntegerType()),
    ])
    rows = [(i, i % 3, v, None if i % 2 else i) for i, v in enumerate(ODD_TEXT)]
    path = str(tmp_path / "units.csv")
    spark.createDataFrame(rows, schema).coalesce(1).write.options(**CSV_WRITE_OPTIONS).csv(path)
    back = read_csv_table(spark, path, schemas.UNITS)
    assert back.schema == schema
    assert collections.Counter(tuple(r) for r in back.collect()) == collections.Counter(rows)


def test_csv_binds_columns_by_header_name(spark, tmp_path):
    path = tmp_path / "persons.csv"
    path.write_text("DRVR_ZIP,PRSN_NBR,CRASH_ID,EXTRA\n07030,2,11,x\n,1,12,y\n", encoding="utf-8")
    back = read_csv_table(spark, str(path), schemas.PERSONS)
    assert back.columns == ["DRVR_ZIP", "PRSN_NBR", "CRASH_ID", "EXTRA"]
    assert dict(back.dtypes) == {"DRVR_ZIP": "string", "PRSN_NBR": "int", "CRASH_ID": "bigint", "EXTRA": "string"}
    assert [tuple(r) for r in back.orderBy("CRASH_ID").collect()] == [("07030", 2, 11, "x"), (None, 1, 12, "y")]


def test_catalog_opens_tables_lazily(spark, tmp_path):
    folder = write_fixture(spark, str(tmp_path))
    catalog = CrashTables.from_folder(spark, folder)
    assert not catalog.is_open("Units")
    units = catalog.table("Units")
    assert catalog.is_open(schemas.UNITS) and not catalog.is_open("Charges")
    assert units.columns == schemas.UNITS_COLUMNS
    summary = {r.name: (r.table, r.rows, r.columns) for r in catalog_summary(catalog).collect()}
    assert summary["Units"] == (schemas.UNITS, 13, 37)
    assert summary["Damages"] == (schemas.DAMAGES, 8, 2)


def test_catalog_requires_every_name(spark):
    with pytest.raises(KeyError, match="Restrict"):
        CrashTables(spark, {k: "x" for k in schemas.CONFIG_KEYS if k != "Restrict"})


def test_json_input_with_a_missing_column_is_refused(spark, tmp_path):
    units = spark.read.parquet(f"{data_dir('sf0.001')}/units_use.parquet").drop("VEH_MAKE_ID")
    units.write.json(str(tmp_path / "units_use"))
    with pytest.raises(Exception, match="VEH_MAKE_ID"):
        open_table(spark, "units_use", str(tmp_path / "units_use"), "json").select("VEH_MAKE_ID").count()


def test_files_added_to_a_folder_are_counted(spark, tmp_path):
    source = data_dir("sf0.001")
    for name in schemas.REQUIRED_COLUMNS:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    before = jobs.count_rows_job(spark, str(tmp_path)).collect()
    spark.read.parquet(f"{source}/units_use.parquet").write.mode("append").parquet(f"{tmp_path}/units_use.parquet")
    after = jobs.count_rows_job(spark, str(tmp_path)).collect()
    counts = [{row[0]: row[1] for row in rows}["units_use"] for rows in (before, after)]
    assert counts[1] == 2 * counts[0] > 0


def test_stored_wide_rows_are_cut_into_small_row_groups(spark):
    wide = spark.range(0, 20, 1, 1).selectExpr("id", "transform(sequence(1, 250000), i -> i * 20 + id) AS numbers")
    back = stored(wide, row_group_mb=4)
    (path,) = back.inputFiles()
    parts = pq.ParquetFile(path.removeprefix("file://")).metadata
    assert parts.num_rows == 20
    assert max(parts.row_group(i).total_byte_size for i in range(parts.num_row_groups)) < 8 << 20
