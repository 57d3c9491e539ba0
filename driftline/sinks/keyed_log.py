"""A keyed store kept as an append-only log of batches.

Used as the stand-in target for document indexes and key-value stores when
no live service is reachable: every batch of writes lands in its own folder
``batch=<id>`` (a batch already present is skipped, so a replay after a
restart writes nothing twice), and the store's contents are the last write
per key, resolved with a native aggregate when read. Writes never rewrite
earlier data, so their cost grows with the batch, not with the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.sinks.parts import write_part_once


class KeyedLog:
    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = keys

    def write(self, spark: SparkSession, df: DataFrame, batch_id: int, order: str | None = None) -> bool:
        """Write one batch of upserts; within the batch, the row with the
        largest ``order`` wins for a key. Returns False for a replayed batch."""
        rows = df.withColumn("_order", F.col(order) if order else F.lit(0))
        return write_part_once(spark, rows, f"{self.path}/batch={batch_id}")

    def append(self, spark: SparkSession, df: DataFrame, batch_id: int) -> bool:
        """Write one batch of documents without identity (pure appends)."""
        return self.write(spark, df, batch_id)

    def contents(self, spark: SparkSession) -> DataFrame:
        """Last write per key: the highest batch, then the highest order."""
        log = spark.read.parquet(self.path)
        value_cols = [c for c in log.columns if c not in (*self.keys, "batch", "_order")]
        latest = F.max_by(F.struct(*value_cols), F.struct("batch", "_order"))
        return log.groupBy(*self.keys).agg(latest.alias("_v")).select(*self.keys, "_v.*")

    def documents(self, spark: SparkSession) -> DataFrame:
        """Every appended row (for stores written with ``append``)."""
        return spark.read.parquet(self.path).drop("batch", "_order")
