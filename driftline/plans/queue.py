"""Jobs over raw sensor messages from the queue topics.

A message is identified by ``(topic, slot, msg_offset)``; after a consumer
restart some messages are delivered again as exact copies, so jobs that must
count a message once de-duplicate on that identity (a shuffle on a uniformly
spread key). Lines are parsed with the rule of ``functions.parse``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.parse import MAX_TS, MIN_TS, first_field, reading_struct
from driftline.operators.arrival import micros
from driftline.operators.event_time import with_processing_time
from driftline.session import configure, new_work_dir
from driftline.sources.tables import sensor_lines, sensor_readings, stream_table
from driftline.streaming.blocks import BLOCK_OUT, block_averages
from driftline.streaming.runner import run_available_now, use_rocksdb_state

MESSAGE_ID = ["topic", "slot", "msg_offset"]
READING_SCHEMA = "id string, ts bigint, temp double"


def distinct_messages(lines: DataFrame) -> DataFrame:
    """One row per message identity; redelivered copies are exact, so any
    copy represents the message."""
    return lines.dropDuplicates(MESSAGE_ID)


def drop_redelivered(stream: DataFrame, redelivery_bound: str | None = None) -> DataFrame:
    """Streaming de-duplication on the message identity.

    By default every identity seen is kept in state (exact for any delay).
    A copy carries its original ``arrived`` time, so when redeliveries are
    known to happen within ``redelivery_bound`` (e.g. ``"1 hour"``) of the
    first delivery, a watermark on ``arrived`` lets Spark forget identities
    after that bound and the state stays bounded.
    """
    if redelivery_bound is None:
        return stream.dropDuplicates(MESSAGE_ID)
    return stream.withWatermark("arrived", redelivery_bound).dropDuplicatesWithinWatermark(MESSAGE_ID)


def parse_messages(
    lines: DataFrame, min_ts: int = MIN_TS, max_ts: int = MAX_TS, strict: bool = False
) -> DataFrame:
    """Add ``ok``, ``id``, ``ts`` and ``temp`` parsed from ``line``.

    With ``strict`` the job fails at the first invalid line instead of
    setting it aside.
    """
    r = reading_struct("line", min_ts, max_ts)
    out = lines.withColumn("_r", r)
    if strict:
        out = out.withColumn(
            "_r",
            F.when(F.col("_r.ok"), F.col("_r")).otherwise(
                F.raise_error(F.concat(F.lit("invalid sensor line: "), F.coalesce(F.col("line"), F.lit("<null>"))))
            ),
        )
    return out.select(
        "*", F.col("_r.ok").alias("ok"), F.col("_r.id").alias("id"),
        F.col("_r.ts").alias("ts"), F.col("_r.temp").alias("temp"),
    ).drop("_r")


def valid_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct messages whose line is a valid reading, with parsed fields."""
    configure(spark)
    parsed = parse_messages(distinct_messages(sensor_lines(spark, folder)))
    return parsed.filter(F.col("ok"))


valid_readings.__job__ = False


def parse_sensor_lines(
    spark: SparkSession, folder: str, min_ts: int = MIN_TS, max_ts: int = MAX_TS, strict: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Typed readings from raw lines, with every unparsable line quarantined.

    Valid readings go to ``<out_dir>/readings`` (typed), invalid lines raw to
    ``<out_dir>/quarantine``; the result is both read back, flagged by ``ok``.
    """
    configure(spark)
    out_dir = out_dir or new_work_dir(spark, "parsed_lines")
    parsed = parse_messages(distinct_messages(sensor_lines(spark, folder)), min_ts, max_ts, strict)
    parsed = parsed.select(*MESSAGE_ID, "ok", "id", "ts", "temp", "line").cache()
    try:
        parsed.filter("ok").drop("ok").write.mode("append").parquet(f"{out_dir}/readings")
        parsed.filter("NOT ok").select(*MESSAGE_ID, "line").write.mode("append").parquet(f"{out_dir}/quarantine")
    finally:
        parsed.unpersist()
    good = spark.read.parquet(f"{out_dir}/readings").withColumn("ok", F.lit(True))
    bad = spark.read.parquet(f"{out_dir}/quarantine").select(
        *MESSAGE_ID, F.lit(False).alias("ok"), F.lit(None).cast("string").alias("id"),
        F.lit(None).cast("bigint").alias("ts"), F.lit(None).cast("double").alias("temp"), "line",
    )
    return good.select(*MESSAGE_ID, "ok", "id", "ts", "temp", "line").unionByName(bad)


def first_field_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each message as (first field of its line, 1), ready to count by key."""
    configure(spark)
    msgs = distinct_messages(sensor_lines(spark, folder))
    return msgs.select(*MESSAGE_ID, first_field("line").alias("key"), F.lit(1).alias("one"))


def line_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: rows, distinct messages, redelivered copies, valid and
    invalid messages. Copies are counted in the same shuffle that finds the
    distinct messages."""
    configure(spark)
    per_msg = sensor_lines(spark, folder).groupBy(*MESSAGE_ID).agg(
        F.count(F.lit(1)).alias("copies"), F.first("line").alias("line")
    )
    parsed = per_msg.withColumn("ok", reading_struct("line")["ok"])
    g = parsed.groupBy("topic").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("ok").cast("bigint")).alias("valid"),
    )
    return g.select(
        "topic", "rows", "messages", (F.col("rows") - F.col("messages")).alias("redelivered"),
        "valid", (F.col("messages") - F.col("valid")).alias("invalid"),
    )


def csv_min_temp_per_sensor(spark: SparkSession, folder: str, view: str | None = None) -> DataFrame:
    """Lowest temperature per sensor from the payloads read as a CSV table.

    The table's schema ``id string, ts bigint, temp double`` is declared up
    front; invalid lines are dropped. The table is registered for SQL and the
    result comes from a SQL query (repeats cannot change a minimum).
    """
    configure(spark)
    view = view or f"sensor_csv_{uuid.uuid4().hex[:8]}"
    parsed = parse_messages(sensor_lines(spark, folder).select("line")).filter("ok")
    table = parsed.select(*[F.col(c.split(" ")[0]).cast(c.split(" ")[1]) for c in READING_SCHEMA.split(", ")])
    table.createOrReplaceTempView(view)
    return spark.sql(f"SELECT id, min(temp) AS min_temp FROM {view} GROUP BY id")


def union_two_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings and valid queue readings merged; every row kept."""
    configure(spark)
    a = sensor_readings(spark, folder).select("id", "ts", "temp", F.lit("readings").alias("origin"))
    b = valid_readings(spark, folder).select("id", "ts", "temp", F.lit("lines").alias("origin"))
    return a.unionByName(b)


def sensor_routing_high_low(
    spark: SparkSession, folder: str, threshold: float = 30.0, out_dir: str | None = None
) -> DataFrame:
    """Valid queue readings tagged 'high' (temp > threshold) or 'low'.

    The topic is read as a stream; redelivered copies are dropped by
    streaming de-duplication on the message identity, lines are parsed and
    bad ones left out, and each branch is written to its own folder
    (``tag=high``, ``tag=low``) by one streaming sink. Returns both, read back.
    """
    configure(spark)
    use_rocksdb_state(spark)
    out_dir = out_dir or new_work_dir(spark, "routed")
    stream = stream_table(spark, folder, "sensor_lines").dropDuplicates(MESSAGE_ID)
    routed = parse_messages(stream).filter("ok").select(
        *MESSAGE_ID, "id", "ts", "temp",
        F.when(F.col("temp") > threshold, F.lit("high")).otherwise(F.lit("low")).alias("tag"),
    )
    writer = routed.writeStream.format("parquet").option("path", f"{out_dir}/out").partitionBy("tag")
    run_available_now(writer, f"{out_dir}/_checkpoint")
    return spark.read.parquet(f"{out_dir}/out").select(*MESSAGE_ID, "id", "ts", "temp", "tag")


def dedup_redelivered_messages(
    spark: SparkSession, folder: str, out_dir: str | None = None, redelivery_bound: str | None = None
) -> DataFrame:
    """Consume the sensor topics exactly once as a stream.

    Streaming de-duplication on the message identity keeps the seen
    identities in checkpointed state (RocksDB), so after a restart copies are
    still recognised; the kept messages are appended to ``<out_dir>/messages``.
    ``redelivery_bound`` bounds the state (see ``drop_redelivered``).
    """
    configure(spark)
    use_rocksdb_state(spark)
    out_dir = out_dir or new_work_dir(spark, "messages")
    stream = drop_redelivered(stream_table(spark, folder, "sensor_lines"), redelivery_bound)
    writer = stream.writeStream.format("parquet").option("path", f"{out_dir}/messages").outputMode("append")
    run_available_now(writer, f"{out_dir}/_checkpoint")
    return spark.read.parquet(f"{out_dir}/messages").select(
        "topic", "slot", "msg_offset", "arrived", "msg_key", "line"
    )


def archive_queue_readings(
    spark: SparkSession, folder: str, archive_dir: str | None = None, redelivery_bound: str | None = None
) -> DataFrame:
    """Append the queue's valid readings to a typed archive, stamped with the time of processing.

    ``pt`` is the clock of the micro-batch that handled the message. ``archive_dir`` holds
    the archive and the stream's checkpoint: running again on the same folder adds only
    messages never seen before, and stored rows keep their ``pt``.
    """
    configure(spark)
    use_rocksdb_state(spark)
    archive_dir = archive_dir or new_work_dir(spark, "archive")
    messages = drop_redelivered(stream_table(spark, folder, "sensor_lines"), redelivery_bound)
    valid = parse_messages(messages).filter("ok")
    archived = with_processing_time(valid, "pt").select(*MESSAGE_ID, "id", "ts", "temp", "pt")
    writer = archived.writeStream.format("parquet").option("path", f"{archive_dir}/readings").outputMode("append")
    run_available_now(writer, f"{archive_dir}/_checkpoint")
    return spark.read.schema(archived.schema).parquet(f"{archive_dir}/readings")


def queue_block_averages(
    spark: SparkSession, folder: str, size: int = 5, out_dir: str | None = None, redelivery_bound: str | None = None
) -> DataFrame:
    """Thin out the queue: one row for every five consecutive valid readings of a sensor.

    Runs as a stream. With the same ``out_dir`` it resumes where it stopped, with the
    readings of unfinished blocks.
    """
    configure(spark)
    use_rocksdb_state(spark)
    out_dir = out_dir or new_work_dir(spark, "blocks")
    # files of a table need not follow the arrival order, so none is left to a later micro-batch
    lines = stream_table(spark, folder, "sensor_lines", batch_bytes=None)
    messages = drop_redelivered(lines, redelivery_bound)
    valid = parse_messages(messages).filter("ok").select("id", "temp", micros("arrived").alias("clock"), *MESSAGE_ID)
    blocks = block_averages(valid, ["clock", *MESSAGE_ID], size)
    writer = blocks.writeStream.format("parquet").option("path", f"{out_dir}/blocks").outputMode("append")
    run_available_now(writer, f"{out_dir}/_checkpoint")
    return spark.read.schema(BLOCK_OUT).parquet(f"{out_dir}/blocks")
