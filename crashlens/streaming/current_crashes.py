"""The current record of every crash, kept while new and amended versions arrive.

The stream reduces each batch to one record a crash and writes it to a part of
its own, named after the batch. A batch that is replayed replaces its part, and
the newest record of a crash is the same however versions are spread over parts,
so arrival order, repeated deliveries and restarts change nothing. No state is
held between batches. ``publish_current_crashes`` merges new parts into a table; the
stream does so itself every few batches if it is told where the table is.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crashlens import schemas
from crashlens.plans.crash_records import current_records
from crashlens.streaming.totals import read_table_stream
from crashlens.streaming.versions import newest, publish, read_published


def start_current_crashes_stream(
    spark: SparkSession,
    source_folder: str,
    parts_path: str,
    checkpoint_path: str,
    fmt: str = "parquet",
    available_now: bool = True,
    table_path: str | None = None,
    publish_every: int = 10,
) -> StreamingQuery:
    """Starts a stream from the crash files in ``source_folder`` to the parts in ``parts_path``.

    With ``available_now`` it ends after the files that are there, else it runs
    until stopped. The same ``checkpoint_path`` and ``parts_path`` resume it. With
    ``table_path`` every ``publish_every``-th batch publishes the table; it has no other
    writer then.
    """

    def write(batch: DataFrame, number: int) -> None:
        current_records(batch).write.mode("overwrite").parquet(os.path.join(parts_path, f"batch={number}"))
        if table_path and number % publish_every == publish_every - 1:
            publish_current_crashes(spark, parts_path, table_path)

    stream = read_table_stream(spark, schemas.CRASHES, source_folder, fmt)
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def publish_current_crashes(spark: SparkSession, parts_path: str, table_path: str) -> DataFrame:
    """Merges the parts written since the last version into a new version of ``table_path``, one row a crash, and returns it.

    The newest part may still be in the making, so that the next version reads it again. Parts
    before it are never read again.
    """
    last = newest(spark, table_path)
    schema = schemas.declared_schema(schemas.CRASHES)
    parts = spark.read.schema(T.StructType([*schema, T.StructField("batch", T.LongType())])).parquet(parts_path)
    if last.through is not None:
        parts = parts.where(F.col("batch") > last.through)
    through = parts.agg(F.max("batch") - 1).first()[0]
    rows = parts.select(*schema.names)
    if last.name:
        rows = rows.unionByName(read_published(spark, table_path))
    publish(current_records(rows), table_path, last.through if through is None else through)
    return read_published(spark, table_path)
