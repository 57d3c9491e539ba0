"""Write-once parts: the unit of idempotent delivery to folders.

A batch of output goes to its own part folder. Each attempt writes to a fresh
folder beside it, whose name readers ignore, and the finished folder is then
renamed to the part. A part therefore exists complete or not at all: a batch
replayed after a failure, wherever that failure was, adds no row twice. Nothing
is ever deleted. The part must lie in a file system that renames folders, such
as HDFS.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _at(spark: SparkSession, path: str):
    """The Hadoop path and its file system."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    place, files = _at(spark, path)
    return files.exists(place)


def write_part_once(spark: SparkSession, df: DataFrame, path: str) -> bool:
    """Write ``df`` as parquet into ``path`` unless the part is there.

    Returns False when the part was already written."""
    part, files = _at(spark, path.rstrip("/"))
    if files.exists(part):
        return False
    attempt = f"{part.getParent().toString()}/_attempt-{uuid.uuid4().hex}"
    df.write.parquet(attempt)
    if not files.rename(_at(spark, attempt)[0], part):
        raise OSError(f"{attempt} could not be renamed to {path}")
    return True
