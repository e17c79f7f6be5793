"""Continuously maintained totals over crash files that keep arriving.

The unit or person table is read as a stream of files dropped into a folder
(Parquet by default, CSV with a header also works), with the declared column
types, so no file is ever sampled for its schema. The same aggregation code
as the batch analyses runs incrementally: Spark keeps one state row per make
or state in the checkpointed state store.

Each micro-batch emits the complete current totals (a small table: one row
per key), which ``foreachBatch`` publishes as a new version of the sink table.
Readers always find the newest complete version. Together with the checkpoint
this gives exactly-once results: a batch replayed after a failure publishes the
same totals again, and a restart resumes from the last committed batch without
losing or counting any file twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens import schemas
from crashlens.plans import analyses
from crashlens.streaming.versions import publish, read_published


def read_table_stream(
    spark: SparkSession,
    table: str,
    source_folder: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the files of ``source_folder`` with the table's declared schema."""
    reader = spark.readStream.schema(schemas.declared_schema(table)).format(fmt)
    if fmt == "csv":
        from crashlens.sources.csv import CSV_READ_OPTIONS

        reader = reader.options(**{k: v for k, v in CSV_READ_OPTIONS.items() if k != "inferSchema"})
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source_folder)


def casualty_totals_of(units: DataFrame) -> DataFrame:
    """Per make: injury-plus-death totals (same rules as the batch casualty totals)."""
    return analyses.casualty_totals(units)


def non_female_counts_of(persons: DataFrame) -> DataFrame:
    """Per licence state: number of person rows whose gender is not NULL and not ``FEMALE``."""
    return persons.where(F.col("PRSN_GNDR_ID") != "FEMALE").groupBy("DRVR_LIC_STATE_ID").agg(
        F.count(F.lit(1)).alias("count")
    )


def start_totals_stream(
    spark: SparkSession,
    table: str,
    source_folder: str,
    totals: Callable[[DataFrame], DataFrame],
    sink_path: str,
    checkpoint_path: str,
    fmt: str = "parquet",
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start a stream keeping ``totals(table rows)`` current in the versioned table ``sink_path``.

    With ``available_now`` (the default) the query processes every file
    present and stops; otherwise it runs on a ``processing_time`` trigger
    until stopped. Restarting with the same ``checkpoint_path`` resumes.
    """
    stream = read_table_stream(spark, table, source_folder, fmt, max_files_per_trigger)
    writer = (
        totals(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda batch, _: publish(batch, sink_path))
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def casualty_totals_stream(
    spark: SparkSession, source_folder: str, sink_path: str, checkpoint_path: str, **kwargs
) -> StreamingQuery:
    """Keep per-make injury-plus-death totals current while unit files arrive."""
    return start_totals_stream(
        spark, schemas.UNITS, source_folder, casualty_totals_of, sink_path, checkpoint_path, **kwargs
    )


def non_female_states_stream(
    spark: SparkSession, source_folder: str, sink_path: str, checkpoint_path: str, **kwargs
) -> StreamingQuery:
    """Keep per-state counts of non-female person rows current while person files arrive."""
    return start_totals_stream(
        spark, schemas.PERSONS, source_folder, non_female_counts_of, sink_path, checkpoint_path, **kwargs
    )


def read_totals(spark: SparkSession, sink_path: str) -> DataFrame:
    """The current totals written by a totals stream."""
    return read_published(spark, sink_path)
