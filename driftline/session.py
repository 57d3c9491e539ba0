"""Session settings and the shared work folder used by sinks and checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Size of the files or shuffled rows that one task takes. Rows of readings are about ten times
#: as large in memory as on disk.
TASK_BYTES = "8m"
#: What opening a file counts for in a task's size, so a task takes up to 32 small files.
OPEN_FILE_BYTES = "256k"
#: Shuffles start with so many partitions; small ones are merged up to TASK_BYTES at runtime.
SHUFFLE_PARTITIONS = "1000"


def configure(spark: SparkSession) -> SparkSession:
    """Settings every job relies on: UTC time and adaptive execution.

    Timestamps are compared and windowed in UTC, so the session zone is pinned.
    AQE coalesces small shuffle partitions and splits skewed ones at runtime. A larger
    table makes more tasks, not larger ones, so the memory of a task stays the same.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.files.maxPartitionBytes", TASK_BYTES)
    spark.conf.set("spark.sql.files.openCostInBytes", OPEN_FILE_BYTES)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_BYTES)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", SHUFFLE_PARTITIONS)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Sinks, stream checkpoints and lineage cuts all live below it, so that on a
    cluster they sit on storage every executor can reach.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the work root for one run of one job."""
    return f"{work_root(spark)}/driftline/{name}-{uuid.uuid4().hex[:12]}"
