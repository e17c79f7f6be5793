"""The batch report and the streaming totals."""

from __future__ import annotations

import collections
import json
import os

import pytest
from pyspark.sql import functions as F

from comparisons import spark_rows
from crashlens import schemas
from crashlens.plans import analyses, jobs
from crashlens.plans.report import ReportConfig, folder_config, main, run_report_batch
from crashlens.streaming import totals
from fixture import write_fixture


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("crashes")))


def data_files(folder):
    return [f for f in os.listdir(folder) if not f.startswith(("_", "."))]


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_report_batch_writes_ten_results_and_answers(spark, folder, tmp_path, fmt):
    config = folder_config(folder, str(tmp_path / "out"), fmt)
    summary = {r.analysis: r for r in run_report_batch(spark, config).collect()}
    assert sorted(summary) == list(range(1, 11))
    for n, row in summary.items():
        assert row.path == config.outputs[n]
        assert len(data_files(row.path)) == 1
    assert summary[1].answer == ["3"] and summary[1].rows == 3
    assert summary[2].answer == ["3"]
    assert summary[3].answer == ["FORD", "CHEVROLET", "HONDA", "TOYOTA"]
    assert summary[4].answer == ["7"] and summary[4].rows == 7
    assert summary[5].answer == ["Texas"] and summary[5].rows == 6
    assert summary[6].answer == ["TOYOTA", "UNKNOWN", "ford"]
    assert summary[7].answer is None
    assert sorted(summary[9].answer) == ["1", "1", "2", "2"]


def test_report_batch_rerun_rewrites_same_rows(spark, folder, tmp_path):
    config = folder_config(folder, str(tmp_path / "out"))
    first = sorted(spark_rows(run_report_batch(spark, config).select("analysis", "rows")))
    second = sorted(spark_rows(run_report_batch(spark, config).select("analysis", "rows")))
    assert first == second


def test_report_batch_corrected_mode(spark, folder, tmp_path):
    config = folder_config(folder, str(tmp_path / "out"))
    summary = {r.analysis: r for r in run_report_batch(spark, config, corrected_mode=True).collect()}
    assert summary[1].answer == ["1"]
    assert summary[2].answer == ["3"]
    assert summary[4].answer == ["1"]
    assert summary[9].answer == ["2"]
    assert summary[7].answer is None


def test_report_batch_empty_answers(spark, tmp_path):
    folder = write_fixture(spark, str(tmp_path / "in"))
    persons = os.path.join(folder, "primary_person_use.parquet")
    only_female = str(tmp_path / "female")
    spark.read.parquet(persons).where(F.col("PRSN_GNDR_ID") == "FEMALE").write.parquet(only_female)
    config = folder_config(folder, str(tmp_path / "out"))
    config.inputs["Primary_Person"] = only_female
    summary = {r.analysis: r for r in run_report_batch(spark, config).collect()}
    assert summary[5].answer == [] and summary[5].rows == 0
    assert summary[1].answer == ["0"]
    with open(os.path.join(config.outputs[1], data_files(config.outputs[1])[0]), encoding="utf-8") as fh:
        assert fh.readline().startswith("CRASH_ID,UNIT_NBR,PRSN_NBR")


def test_first_answer_keeps_null_of_first_row(spark, tmp_path):
    from crashlens.plans.report import FIRST, summarise

    df = spark.createDataFrame([(None, 5), ("TEXAS", 3), ("OHIO", 1)], "state string, count long").coalesce(1)
    path = str(tmp_path / "states")
    df.write.parquet(path)
    row = summarise(spark, 5, path, "parquet", df.schema, FIRST).collect()[0]
    assert row.answer == [None] and row.rows == 3


def test_report_batch_stops_on_missing_column(spark, folder, tmp_path):
    broken = str(tmp_path / "units")
    spark.read.parquet(os.path.join(folder, "units_use.parquet")).drop("VEH_MAKE_ID").write.parquet(broken)
    config = folder_config(folder, str(tmp_path / "out"))
    config.inputs["Units"] = broken
    with pytest.raises(ValueError, match="units_use.VEH_MAKE_ID"):
        run_report_batch(spark, config)
    assert not os.path.exists(config.outputs[1])


def test_report_config_from_json_file(spark, folder, tmp_path, capsys):
    config = folder_config(folder, str(tmp_path / "out"), "json")
    raw = {
        "INPUT_FILENAME": config.inputs,
        "OUTPUT_PATH": {str(k): v for k, v in config.outputs.items()},
        "FILE_FORMAT": {"write_format": "json"},
    }
    path = tmp_path / "config.json"
    path.write_text(json.dumps(raw), encoding="utf-8")
    loaded = ReportConfig.from_file(str(path))
    assert loaded.write_format == "json" and loaded.outputs == config.outputs
    with pytest.raises(KeyError):
        ReportConfig(config.inputs, {1: "x"})


def test_stream_totals_survive_restart(spark, folder, tmp_path):
    units = spark.read.parquet(os.path.join(folder, "units_use.parquet"))
    source, sink, ckpt = (str(tmp_path / p) for p in ("source", "sink", "ckpt"))
    half = F.col("CRASH_ID") <= 2
    units.where(half).write.mode("append").parquet(source)
    query = totals.casualty_totals_stream(spark, source, sink, ckpt)
    query.awaitTermination()
    first = {r.VEH_MAKE_ID: r.TOTAL_CASUALTIES_COUNT_AGG for r in totals.read_totals(spark, sink).collect()}
    assert first == {"FORD": 3, "TOYOTA": 0, "CHEVROLET": None, "HONDA": 3}
    # restart on the same checkpoint: the old files are not counted again
    units.where(~half).write.mode("append").parquet(source)
    query = totals.casualty_totals_stream(spark, source, sink, ckpt)
    query.awaitTermination()
    got = collections.Counter(tuple(r) for r in totals.read_totals(spark, sink).collect())
    want = collections.Counter(tuple(r) for r in analyses.casualty_totals(units).collect())
    assert got == want


def test_stream_non_female_counts_match_batch(spark, folder, tmp_path):
    persons = spark.read.parquet(os.path.join(folder, "primary_person_use.parquet"))
    source, sink, ckpt = (str(tmp_path / p) for p in ("source", "sink", "ckpt"))
    persons.repartition(3).write.parquet(source)
    totals.non_female_states_stream(spark, source, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    got = collections.Counter(tuple(r) for r in totals.read_totals(spark, sink).collect())
    want = collections.Counter(tuple(r) for r in jobs.non_female_states_job(spark, folder).collect())
    assert got == want


def test_declared_schema_of_stream(spark, tmp_path):
    stream = totals.read_table_stream(spark, schemas.UNITS, str(tmp_path))
    assert stream.isStreaming and stream.schema == schemas.declared_schema(schemas.UNITS)
    assert callable(main)


def test_command_line_batch(spark, folder, tmp_path):
    import subprocess
    import sys

    config = folder_config(folder, str(tmp_path / "out"), "parquet")
    raw = {"INPUT_FILENAME": config.inputs, "OUTPUT_PATH": {str(k): v for k, v in config.outputs.items()}}
    path = tmp_path / "config.json"
    path.write_text(json.dumps(raw), encoding="utf-8")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run(
        [sys.executable, "-m", "crashlens.plans.report", "--config", str(path), "--format", "csv", "--corrected"],
        cwd=root, capture_output=True, text=True, timeout=600,
        env={**os.environ, "PYTHONPATH": root},
    )
    assert done.returncode == 0, done.stderr[-2000:]
    printed = [line for line in done.stdout.splitlines() if line[:2].strip().isdigit()]
    assert len(printed) == 10
    for n in range(1, 11):
        files = data_files(config.outputs[n])
        assert len(files) == 1 and files[0].endswith(".csv")
