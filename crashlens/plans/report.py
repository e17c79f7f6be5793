"""The batch report: load six crash tables from a configuration, run ten analyses, write ten results.

Configuration (a mapping, a JSON file or, when PyYAML is installed, a YAML
file)::

    INPUT_FILENAME:  {Charges: ..., Damages: ..., Endorse: ..., Primary_Person: ..., Units: ..., Restrict: ...}
    OUTPUT_PATH:     {1: ..., 2: ..., ..., 10: ...}
    FILE_FORMAT:     {write_format: csv}      # csv (default), json or parquet

Before any analysis reads data, the input schemas are checked from metadata
only; a missing required column stops the batch with a message naming table
and column. Each result folder is replaced by one data file (CSV with a
header line, also when empty). Every answer is then computed from the
*written* result, read back, so no analysis runs twice and the answers cut
the lineage to the inputs. Rerunning after a stop rewrites every folder with
the same rows.

The result is one row per analysis: ``analysis, path, rows, answer``.

Run as ``python -m crashlens.plans.report --config config.json [--corrected]``.
"""

from __future__ import annotations

import argparse
import json
import os
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens import schemas
from crashlens.plans import analyses, corrected
from crashlens.session import build_session, scratch_folder
from crashlens.sources.catalog import CrashTables
from crashlens.sources.schema_check import raise_on_missing
from crashlens.sources.sink import check_format, read_table, write_table

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("analysis", T.IntegerType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("rows", T.LongType(), False),
        T.StructField("answer", T.ArrayType(T.StringType(), True), True),
    ]
)


@dataclass
class ReportConfig:
    """Input paths per table, output folder per analysis number and one write format."""

    inputs: dict[str, str]
    outputs: dict[int, str]
    write_format: str = "csv"
    input_format: str | None = None

    def __post_init__(self):
        self.write_format = check_format(self.write_format)
        self.outputs = {int(k): v for k, v in self.outputs.items()}
        missing = [n for n in range(1, 11) if n not in self.outputs]
        if missing:
            raise KeyError(f"configuration names no output path for analysis {missing}")

    @classmethod
    def from_mapping(cls, config: Mapping) -> ReportConfig:
        inputs = config.get("INPUT_FILENAME") or config.get("inputs")
        outputs = config.get("OUTPUT_PATH") or config.get("outputs")
        if inputs is None or outputs is None:
            raise KeyError("configuration needs INPUT_FILENAME and OUTPUT_PATH")
        fmt = config.get("FILE_FORMAT", {}).get("write_format") or config.get("write_format") or "csv"
        return cls(dict(inputs), dict(outputs), fmt, config.get("input_format"))

    @classmethod
    def from_file(cls, path: str) -> ReportConfig:
        with open(path, encoding="utf-8") as fh:
            text = fh.read()
        if path.endswith((".yaml", ".yml")):
            try:
                import yaml
            except ImportError as exc:
                raise RuntimeError("reading a YAML configuration needs PyYAML; use JSON instead") from exc
            return cls.from_mapping(yaml.safe_load(text))
        return cls.from_mapping(json.loads(text))


# How the answer of an analysis is read from its written result.
COUNT = "count"  # number of rows, as text
VALUE = "value"  # the single value of a one-row, one-column result, as text
FIRST = "first"  # first value of the first column (NULL kept; empty when no row)
COLUMN = "column"  # every value of the first column, in row order
SORTED = "sorted"  # every value of the first column, ascending
NONE = "none"  # no answer


@dataclass
class Analysis:
    number: int
    build: Callable[[CrashTables], DataFrame]
    answer: str
    ordered: bool = field(default=False)


def default_analyses() -> list[Analysis]:
    """The ten analyses in default mode (crash-wide pairings, as listed in the module docs)."""
    return [
        Analysis(1, lambda t: analyses.male_fatalities(t.persons), COUNT),
        Analysis(2, lambda t: analyses.two_wheelers(t.units), COUNT),
        Analysis(3, lambda t: analyses.fatal_no_airbag_makes(t.units, t.persons), COLUMN, True),
        Analysis(4, lambda t: analyses.licensed_hit_and_run(t.units, t.persons), COUNT),
        Analysis(5, lambda t: analyses.non_female_states(t.persons), FIRST, True),
        Analysis(6, lambda t: analyses.casualty_makes(t.units), COLUMN, True),
        Analysis(7, lambda t: analyses.body_style_ethnicity(t.units, t.persons), NONE, True),
        Analysis(8, lambda t: analyses.alcohol_zip_codes(t.units, t.persons), COLUMN, True),
        Analysis(9, lambda t: analyses.insured_heavy_damage(t.damages, t.units), COLUMN),
        Analysis(10, lambda t: analyses.speeding_makes(t.charges, t.persons, t.units), COLUMN, True),
    ]


def corrected_analyses(driver_types: Sequence[str] = corrected.DRIVERS) -> list[Analysis]:
    """The ten analyses answering their questions as worded."""
    d = tuple(driver_types)
    return [
        Analysis(1, lambda t: corrected.male_fatalities_corrected(t.persons), SORTED),
        Analysis(2, lambda t: corrected.two_wheelers_corrected(t.units), VALUE),
        Analysis(3, lambda t: corrected.fatal_no_airbag_makes_corrected(t.units, t.persons, driver_types=d), COLUMN, True),
        Analysis(4, lambda t: corrected.licensed_hit_and_run_corrected(t.units, t.persons, d), VALUE),
        Analysis(5, lambda t: corrected.non_female_states_corrected(t.persons), FIRST, True),
        Analysis(6, lambda t: corrected.casualty_makes_corrected(t.units), COLUMN, True),
        Analysis(7, lambda t: corrected.body_style_ethnicity_corrected(t.units, t.persons), NONE, True),
        Analysis(8, lambda t: corrected.alcohol_zip_codes_corrected(t.units, t.persons, driver_types=d), COLUMN, True),
        Analysis(9, lambda t: corrected.insured_heavy_damage_corrected(t.units, t.damages), SORTED),
        Analysis(10, lambda t: corrected.speeding_makes_corrected(t.charges, t.persons, t.units, driver_types=d), COLUMN, True),
    ]


def _in_row_order(values: Column) -> Column:
    """Values of the first column as text, in the order the rows were written."""
    pairs = F.collect_list(F.struct(F.col("_row").alias("i"), values.cast("string").alias("v")))
    return F.transform(F.array_sort(pairs), lambda x: x["v"])


def _answer(back: DataFrame, kind: str) -> Column:
    first = F.col(back.columns[0])
    if kind == COUNT:
        return F.array(F.count(F.lit(1)).cast("string"))
    if kind == VALUE:
        return F.array(F.first(first).cast("string"))
    if kind == FIRST:
        # The value of the lowest row number; NULL kept, empty when no row.
        top = F.array(F.min_by(first, F.col("_row")).cast("string"))
        return F.when(F.count(F.lit(1)) > 0, top).otherwise(F.array().cast(T.ArrayType(T.StringType())))
    if kind == COLUMN:
        return _in_row_order(first)
    if kind == SORTED:
        return F.transform(F.array_sort(F.collect_list(first)), lambda x: x.cast("string"))
    return F.lit(None).cast(T.ArrayType(T.StringType()))


def summarise(spark: SparkSession, number: int, path: str, fmt: str, schema: T.StructType, kind: str) -> DataFrame:
    """One summary row for a written result: its path, row count and answer."""
    back = read_table(spark, path, fmt, schema).withColumn("_row", F.monotonically_increasing_id())
    return back.agg(
        F.lit(number).cast("int").alias("analysis"),
        F.lit(path).alias("path"),
        F.count(F.lit(1)).alias("rows"),
        _answer(back, kind).alias("answer"),
    )


def run_report_batch(
    spark: SparkSession,
    config: ReportConfig | Mapping,
    corrected_mode: bool = False,
    driver_types: Sequence[str] = corrected.DRIVERS,
    single_file: bool = True,
    concurrent_writes: int = 4,
) -> DataFrame:
    """Run all ten analyses, write each result folder and return the summary.

    ``corrected_mode`` must be chosen explicitly; it is never the default.
    The ten writes are independent Spark jobs; up to ``concurrent_writes``
    of them are submitted at once so that small analyses share the cluster
    instead of waiting for each other.
    """
    if not isinstance(config, ReportConfig):
        config = ReportConfig.from_mapping(config)
    tables = CrashTables(spark, config.inputs, config.input_format)
    raise_on_missing(tables.stored_tables())
    plan = corrected_analyses(driver_types) if corrected_mode else default_analyses()
    results = {a.number: a.build(tables) for a in plan}

    def write(analysis: Analysis) -> None:
        path = config.outputs[analysis.number]
        write_table(results[analysis.number], path, config.write_format, ordered=analysis.ordered, single_file=single_file)

    with ThreadPoolExecutor(max_workers=max(1, concurrent_writes)) as pool:
        for future in [pool.submit(write, a) for a in plan]:
            future.result()
    summaries = [
        summarise(spark, a.number, config.outputs[a.number], config.write_format, results[a.number].schema, a.answer)
        for a in plan
    ]
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def folder_config(folder: str, output_root: str, write_format: str = "csv") -> ReportConfig:
    """Configuration for the six ``<table>.parquet`` files of ``folder``, writing under ``output_root``."""
    keys = {v: k for k, v in schemas.CONFIG_KEYS.items()}
    inputs = {keys[t]: os.path.join(folder, f"{t}.parquet") for t in schemas.REQUIRED_COLUMNS}
    outputs = {n: os.path.join(output_root, f"analysis-{n}") for n in range(1, 11)}
    return ReportConfig(inputs, outputs, write_format)


def report_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """The batch over a folder of the six tables, writing CSV under a fresh scratch folder."""
    out = os.path.join(scratch_folder(spark), f"report-{uuid.uuid4().hex}")
    return run_report_batch(spark, folder_config(folder, out))


def report_batch_corrected_job(spark: SparkSession, folder: str) -> DataFrame:
    """The corrected batch over a folder of the six tables, writing CSV under a fresh scratch folder."""
    out = os.path.join(scratch_folder(spark), f"report-corrected-{uuid.uuid4().hex}")
    return run_report_batch(spark, folder_config(folder, out), corrected_mode=True)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run the ten crash analyses and write their results.")
    parser.add_argument("--config", required=True, help="JSON (or YAML) configuration file")
    parser.add_argument("--corrected", action="store_true", help="answer the questions as worded")
    parser.add_argument(
        "--parallel-write", action="store_true", help="write each result with one file per task instead of one file"
    )
    parser.add_argument("--large-input", action="store_true", help="use the session settings for very large inputs")
    parser.add_argument("--format", help="override the configured write format (csv, json, parquet)")
    parser.add_argument(
        "--driver-types", default=",".join(corrected.DRIVERS), help="person types that mark a unit's driver"
    )
    args = parser.parse_args(argv)
    config = ReportConfig.from_file(args.config)
    if args.format:
        config.write_format = check_format(args.format)
    spark = build_session("crashlens-report", large_input=args.large_input)
    summary = run_report_batch(
        spark,
        config,
        corrected_mode=args.corrected,
        driver_types=args.driver_types.split(","),
        single_file=not args.parallel_write,
    )
    for row in summary.collect():
        print(row.analysis, row.path, row.rows, row.answer)
    spark.stop()


if __name__ == "__main__":
    main()
