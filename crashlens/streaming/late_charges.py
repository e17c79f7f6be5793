"""Crashes that still lack a charge some time after they happened, found while crash and charge files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crashlens import schemas
from crashlens.plans.crash_records import CRASH, NO_DATE

#: The day on which a charge was filed, a column that charge files need here besides the declared ones.
FILED = "FILED_DATE"


def late_charges(crashes: DataFrame, charges: DataFrame, days: int = 30, delay: str = "0 days") -> DataFrame:
    """``CRASH_ID`` and ``CRASH_DATE`` of the crashes without a charge filed from that day to ``days`` days later.

    Both tables are streams. A crash is reported once crashes and charges of later days have
    arrived, so that no charge can be missing; rows that come over ``delay`` later
    than others of a later day are ignored. Until then it is kept as state, which
    therefore holds ``days`` days of records and no more. A crash with several dates is
    judged by each of them. Repeated rows count once; crashes without a date are left out.
    """
    dated = crashes.where(f"CRASH_DATE is not null and CRASH_DATE != date'{NO_DATE}'")
    dated = dated.select(CRASH, F.col("CRASH_DATE").cast("timestamp").alias("crashed")).withWatermark("crashed", delay)
    # A crash has one row for each day of charges, however many there were.
    filed = charges.where(F.col(FILED).isNotNull()).select(F.col(CRASH).alias("charged"), F.col(FILED).cast("timestamp").alias("filed"))
    filed = filed.withWatermark("filed", delay).dropDuplicates(["charged", "filed"])
    in_time = F.expr(f"{CRASH} = charged and filed >= crashed and filed <= crashed + interval {days} days")
    return dated.dropDuplicates([CRASH, "crashed"]).join(filed, in_time, "left").where("charged is null").select(
        CRASH, F.col("crashed").cast("date").alias("CRASH_DATE")
    )


def start_late_charges_stream(
    spark: SparkSession,
    crash_folder: str,
    charge_folder: str,
    sink_path: str,
    checkpoint_path: str,
    days: int = 30,
    delay: str = "0 days",
    available_now: bool = True,
    state_partitions: int = 32,
) -> StreamingQuery:
    """Appends the crashes that lack charges to the Parquet table ``sink_path``, each once.

    With ``available_now`` it ends after the files that are there, else it runs until
    stopped. The same ``checkpoint_path`` and ``sink_path`` resume it. The state is split into
    ``state_partitions``, a number that stays as it was at the first start. Every batch
    writes to all of them, so that the many partitions of large batch jobs would be slow here.
    """
    spark = spark.newSession()
    spark.conf.set("spark.sql.shuffle.partitions", state_partitions)
    crashes = spark.readStream.schema(schemas.declared_schema(schemas.CRASHES)).parquet(crash_folder)
    columns = [*schemas.declared_schema(schemas.CHARGES), T.StructField(FILED, T.DateType())]
    charges = spark.readStream.schema(T.StructType(columns)).parquet(charge_folder)
    writer = late_charges(crashes, charges, days, delay).writeStream.format("parquet").option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer).start(sink_path)
