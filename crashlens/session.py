"""Session helpers: a tuned session for the jobs and the shared scratch folder.

Scratch data (lineage cuts, streaming checkpoints, default report output)
lives under the folder the cluster names in ``spark.checkpoint.dir``, which
must be shared storage visible to every executor. The library reads that
setting and never falls back to a machine-local folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for: adaptive execution (runtime broadcast
# decisions based on measured sizes, partition coalescing and skew-join
# splitting) and ANSI SQL semantics.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Additional settings for inputs of many terabytes: larger scan splits and
# post-shuffle partitions (fewer, fuller tasks), a high initial shuffle
# partition count that adaptive execution coalesces down, and skew splitting
# that triggers on partitions a few times the median.
LARGE_INPUT_CONF = {
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
}


def build_session(
    app_name: str = "crashlens",
    master: str | None = None,
    large_input: bool = False,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the recommended settings (plus ``LARGE_INPUT_CONF`` when asked); ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**RECOMMENDED_CONF, **(LARGE_INPUT_CONF if large_input else {}), **(conf or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``)."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no shared scratch folder: set spark.checkpoint.dir (or call "
            "sparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return root


def scratch_folder(spark: SparkSession, prefix: str = "crashlens") -> str:
    """A new, unique folder path under the shared checkpoint folder (not created)."""
    return os.path.join(checkpoint_root(spark), f"{prefix}-{uuid.uuid4().hex}")


def stored(frame: DataFrame, row_group_mb: int | None = None) -> DataFrame:
    """Writes ``frame`` as Parquet to the shared folder and reads it back.

    The result no longer depends on the plan that made it, so that a lost
    executor costs the running tasks alone. ``row_group_mb`` bounds what a
    writer and a reader of very wide rows hold at once.
    """
    spark = frame.sparkSession
    path = scratch_folder(spark, "stored")
    writer = frame.write
    if row_group_mb:
        # Parquet looks at the size only after 100 rows by default, which can be hundreds of megabytes.
        writer = writer.option("parquet.block.size", row_group_mb << 20).option("parquet.page.size.row.check.min", 1)
    writer.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
