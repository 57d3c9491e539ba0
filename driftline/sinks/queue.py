"""Publishing messages to a queue topic.

Messages are ``(key, value)`` strings. With a broker address the batch goes
to Kafka with ``acks=all`` (acknowledged by all in-sync replicas); without
one the topic is a shared folder that keeps each published message as a row,
together with any header columns. Both append: earlier messages are never
overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.sinks.parts import write_part_once


def publish(
    df: DataFrame, topic: str, bootstrap: str | None = None, folder: str | None = None, batch_id: int | None = None
) -> None:
    """Publish the ``key`` and ``value`` columns of ``df`` to ``topic``.

    With a folder and a ``batch_id`` (a micro-batch), the batch is published
    into its own part once, so a replayed batch is not published again; a
    broker gets at-least-once delivery.
    """
    if bootstrap:
        (
            df.select(F.col("key").cast("string"), F.col("value").cast("string"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap)
            .option("kafka.acks", "all")
            .option("topic", topic)
            .save()
        )
        return
    if folder is None:
        raise ValueError("either a broker address or a topic folder is needed")
    rows = df.withColumn("topic_out", F.lit(topic))
    if batch_id is None:
        rows.write.mode("append").parquet(f"{folder}/{topic}")
    else:
        write_part_once(df.sparkSession, rows, f"{folder}/{topic}/batch={batch_id}")


def read_topic(spark: SparkSession, topic: str, folder: str | None = None, bootstrap: str | None = None) -> DataFrame:
    """Messages published to a topic so far, at a broker or backed by a folder."""
    if bootstrap:
        stored = spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap).option("subscribe", topic).load()
        return stored.select(F.col("key").cast("string"), F.col("value").cast("string"))
    return spark.read.parquet(f"{folder}/{topic}")
