"""Intermediate tables written to the shared work folder.

A written table cuts the lineage, survives lost executors and tells Spark its
true size, which decides whether a join may broadcast it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftline.session import new_work_dir

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Tables of one run of one job, in a new folder of their own.

    Jobs that use it hand texts to Python, so it also holds the session's Arrow
    batches at 8 MB: several copies of a batch exist at a time, in the JVM and in Python.
    """

    def __init__(self, spark: SparkSession, job: str):
        spark.conf.set(_BATCH_BYTES, str(8 << 20))
        self._spark = spark
        self._root = new_work_dir(spark, job)
        self._count = 0
        self._paths: dict[int, str] = {}

    def save(self, df: DataFrame) -> DataFrame:
        """Write df and return it as read back; its shuffle files go at once."""
        self._count += 1
        path = f"{self._root}/{self._count:03d}"
        before = self._spark.conf.get(_CLEAN_SHUFFLES)
        self._spark.conf.set(_CLEAN_SHUFFLES, "true")
        try:
            df.write.parquet(path)
        finally:
            self._spark.conf.set(_CLEAN_SHUFFLES, before)
        saved = self._spark.read.schema(df.schema).parquet(path)
        self._paths[id(saved)] = path
        return saved

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that save() wrote and that nothing reads any more."""
        for table in tables:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop(id(table)))
            files = path.getFileSystem(self._spark._jsc.hadoopConfiguration())
            files.delete(path, True)
