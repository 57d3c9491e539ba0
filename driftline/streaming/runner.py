"""Start a streaming query over what is available now and wait for it.

Jobs that read a table or a landing folder as a stream run with
``trigger(availableNow=True)``: every file present at start is processed in
bounded micro-batches, progress and state go to the checkpoint, and the query
stops by itself. Started again with the same checkpoint it skips what it has
already committed.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, snapshotted to the
    checkpoint) instead of executor heap, so large state does not exhaust
    memory. Applies to queries whose checkpoint is new."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) != ROCKSDB:
        spark.conf.set(key, ROCKSDB)


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run ``writer`` until all currently available input is processed, however
    long that takes; an error of the query is raised here."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
