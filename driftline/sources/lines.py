"""Line sources: files or folders of text, batch or streaming, and queue topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row (``value``) per line of a text file or of every file in a folder."""
    return spark.read.option("lineSep", "\n").text(path)


def stream_lines(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Lines of files landing in ``folder`` as an unbounded stream; each new
    file is read once, ``files_per_batch`` files per micro-batch."""
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        .option("lineSep", "\n")
        .text(folder)
    )


#: Topics that carry sensor messages.
SENSOR_TOPICS = "sensor-csv-east,sensor-csv-west"


def queue_lines(spark: SparkSession, bootstrap: str, topics: str = SENSOR_TOPICS, starting: str = "latest") -> DataFrame:
    """Messages of Kafka topics as ``(topic, slot, msg_offset, arrived, msg_key, line)``.

    Without stored progress the stream starts at the latest offsets; after a
    restart it resumes from its checkpoint. Needs the Kafka connector on the
    classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", topics)
        .option("startingOffsets", starting)
        .load()
    )
    return raw.select(
        "topic",
        F.col("partition").alias("slot"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrived"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("line"),
    )


def queue_readings(spark: SparkSession, bootstrap: str, topics: str = SENSOR_TOPICS, starting: str = "latest") -> DataFrame:
    """A sensor topic decoded as the table ``(id, ts, temp)`` plus its queue
    coordinates; invalid payloads are kept with ``ok = false``."""
    from driftline.plans.queue import parse_messages

    return parse_messages(queue_lines(spark, bootstrap, topics, starting))
