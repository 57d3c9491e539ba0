"""Declared schemas of the input tables and readers that apply them.

Schemas are fixed before a job starts, never inferred from the data, so a
parquet scan only reads the columns a plan needs (column pruning) and filters
reach the scan as pushed predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SENSOR_READINGS = StructType(
    [
        StructField("seq", LongType()),
        StructField("id", StringType()),
        StructField("ts", LongType()),
        StructField("temp", DoubleType()),
        StructField("pt", TimestampType()),
        StructField("feed", StringType()),
    ]
)

SENSOR_LINES = StructType(
    [
        StructField("topic", StringType()),
        StructField("slot", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("arrived", TimestampType()),
        StructField("msg_key", StringType()),
        StructField("line", StringType()),
    ]
)

TEXT_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("source", StringType()),
        StructField("line_no", LongType()),
        StructField("arrived", TimestampType()),
        StructField("line", StringType()),
    ]
)

LATEST_TEMPS = StructType([StructField("id", StringType()), StructField("temp", DoubleType())])

SEEN_LINES = StructType(
    [StructField("line", StringType()), StructField("first_seen", TimestampType())]
)

WORD_TOTALS = StructType([StructField("word", StringType()), StructField("n", LongType())])

SCHEMAS = {
    "sensor_readings": SENSOR_READINGS,
    "sensor_lines": SENSOR_LINES,
    "text_lines": TEXT_LINES,
    "latest_temps": LATEST_TEMPS,
    "seen_lines": SEEN_LINES,
    "word_totals": WORD_TOTALS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


#: Size of the files that a micro-batch takes together.
BATCH_BYTES = 8 << 30


def stream_table(
    spark: SparkSession, folder: str, name: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Streaming read of one input table (a file or a folder of files).

    The file source needs a directory or a glob, so a single file is addressed
    through a one-file glob. A micro-batch takes files of about ``batch_bytes``
    together, so a large table is not read in one; without a limit it takes all files
    that are there, for jobs whose rows depend on the arrival order.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_readings")


def sensor_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_lines")


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")
