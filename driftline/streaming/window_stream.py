"""Event-time windows as restartable streams with an exact watermark.

Every reading counts by the watermark it saw itself (see ``streaming.stamped``), exactly
as in the batch jobs. The windows are an ordinary streaming aggregation: their totals live
in Spark's state store, changed totals go to a keyed store after each micro-batch, and
Spark forgets a window once no reading can count in it any more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.operators.event_time import LATE_ACCEPTED, TOO_LATE, lateness_class
from driftline.session import configure
from driftline.sinks.keyed_log import KeyedLog
from driftline.sources.tables import SENSOR_READINGS
from driftline.streaming.keyed_state import FILES_PER_BATCH
from driftline.streaming.runner import run_available_now, use_rocksdb_state
from driftline.streaming.stamped import STAMPED, stamp_readings


def _window_totals(
    stamped: DataFrame, work_dir: str, size: int, slide: int, delay: int, lateness: int, totals: dict[str, Column]
) -> DataFrame:
    """Keep ``totals`` per sensor and window over the stamped readings; returns them so far.

    A column ``cls`` says whether the reading is on time for the window.
    """
    # Spark's watermark trails the exact one, so it only drops what is too late anyway
    timed = stamped.withColumn("at", F.timestamp_seconds("ts")).withWatermark("at", f"{delay + lateness} seconds")
    placed = timed.withColumn("w", F.window("at", f"{size} seconds", f"{slide} seconds"))
    placed = placed.withColumn("cls", lateness_class(F.col("wm"), F.unix_seconds("w.end"), lateness)).where(F.col("cls") != TOO_LATE)
    windows = placed.groupBy("id", "w").agg(*(c.alias(name) for name, c in totals.items()))
    windows = windows.select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *totals)
    store = KeyedLog(f"{work_dir}/windows", ["id", "window_start"])

    def deliver(batch: DataFrame, batch_id: int) -> None:
        store.write(batch.sparkSession, batch, batch_id)

    run_available_now(windows.writeStream.outputMode("update").foreachBatch(deliver), f"{work_dir}/_checkpoint_windows")
    return store.contents(stamped.sparkSession).select("id", "window_start", "window_end", *totals)


def late_window_stream(
    spark: SparkSession, source_dir: str, work_dir: str, size: int = 5, slide: int | None = None, delay: int = 2,
    lateness: int = 2, files_per_batch: int = FILES_PER_BATCH,
) -> tuple[DataFrame, DataFrame]:
    """Run (or resume) window counts with allowed lateness over reading files.

    Returns the window totals so far (id, window_start, window_end, n, late_n)
    and the side output of readings no window accepted (seq, id, ts, wm).
    """
    slide = slide or size
    stamped = stamp_readings(spark, source_dir, work_dir, delay, files_per_batch, need_temp=False)
    counts = {"n": F.count(F.lit(1)), "late_n": F.sum((F.col("cls") == LATE_ACCEPTED).cast("bigint"))}
    totals = _window_totals(stamped, work_dir, size, slide, delay, lateness, counts)
    last_end = F.floor(F.col("ts") / slide) * slide + size
    late = stamped.where(lateness_class(F.col("wm"), last_end, lateness) == TOO_LATE)
    run_available_now(late.writeStream.format("parquet").option("path", f"{work_dir}/too_late"), f"{work_dir}/_checkpoint_late")
    return totals, spark.read.schema(STAMPED).parquet(f"{work_dir}/too_late").select("seq", "id", "ts", "wm")


def sliding_max_stream(
    spark: SparkSession, source_dir: str, work_dir: str, size: int = 30, slide: int = 5, delay: int = 2,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Run (or resume) the stream over reading files in ``source_dir`` and
    return the windows so far: id, window_start, window_end, max_temp, n."""
    stamped = stamp_readings(spark, source_dir, work_dir, delay, files_per_batch)
    return _window_totals(stamped, work_dir, size, slide, delay, 0, {"max_temp": F.max("temp"), "n": F.count(F.lit(1))})


def arrival_window_counts_stream(
    spark: SparkSession, source_dir: str, work_dir: str, size: int = 10, slide: int | None = None,
    files_per_batch: int = 1,
) -> DataFrame:
    """Readings per sensor in tumbling or sliding windows of arrival time, as
    a native streaming aggregation.

    Arrival time only moves forward, so a zero-delay watermark on ``pt``
    drops nothing and lets Spark evict windows once they are complete; each
    micro-batch's updated counts are upserted into a keyed store keyed by
    (id, window_start). Returns the windows so far.
    """
    configure(spark)
    use_rocksdb_state(spark)
    slide = slide or size
    stream = (
        spark.readStream.schema(SENSOR_READINGS)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
        .filter("id IS NOT NULL")
        .withWatermark("pt", "0 seconds")
    )
    win = F.window("pt", f"{size} seconds", f"{slide} seconds")
    counts = stream.groupBy("id", win.alias("w")).agg(F.count(F.lit(1)).alias("n")).select(
        "id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n"
    )
    store = KeyedLog(f"{work_dir}/windows", ["id", "window_start"])

    def deliver(batch: DataFrame, batch_id: int) -> None:
        store.write(batch.sparkSession, batch, batch_id)

    run_available_now(counts.writeStream.outputMode("update").foreachBatch(deliver), f"{work_dir}/_checkpoint")
    return store.contents(spark).select("id", "window_start", "window_end", "n")
