"""Totals of all sensors per minute, published once every gateway has delivered past the minute.

Each gateway's readings have a watermark of their own, and Spark takes the slowest as that
of the stream. A minute is therefore held open by a gateway that is behind or silent, and
appended once when the last one has passed it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftline.streaming.keyed_state import FILES_PER_BATCH
from driftline.streaming.runner import run_available_now
from driftline.streaming.stamped import STAMPED, stamp_readings

_MINUTES = "id string, start bigint, n bigint, max_temp double, sum_temp double"


def _passing(stamped: DataFrame, minutes: DataFrame, delay: int, seconds: int) -> DataFrame:
    """Per minute the arrival time and feed of the reading with which the last feed passed it.

    Lined up per feed are one row per second of event time and one per minute. Whoever passes
    a minute first in its feed is ahead of all that came before in it, so also of the slowest feed.
    """
    arrival = F.struct("pt", "seq", "feed")
    ahead = stamped.where(F.col("wm").isNull() | (F.col("ts") > F.col("wm") + delay))
    firsts = ahead.groupBy("feed", "ts").agg(F.min(arrival).alias("arrival"))
    ends = minutes.select("start", (F.col("start") + seconds + delay).alias("ts")).distinct()
    asked = ends.crossJoin(F.broadcast(firsts.select("feed").distinct())).withColumn("arrival", F.lit(None).cast(firsts.schema["arrival"].dataType))
    onward = Window.partitionBy("feed").orderBy(F.desc("ts")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    passed = firsts.withColumn("start", F.lit(None).cast("bigint")).unionByName(asked).withColumn("passed", F.min("arrival").over(onward))
    return passed.where("start IS NOT NULL").groupBy("start").agg(F.max("passed").alias("last"))


def stream_fleet_minutes(
    spark: SparkSession, source_dir: str, work_dir: str, feeds: tuple[str, ...] = ("gw-a", "gw-b", "gw-c"), delay: int = 2,
    seconds: int = 60, files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Run (or resume) the report over reading files landed in arrival order; returns the minutes published so far.

    Columns: minute_start, n, sensors, max_temp, avg_temp, published_at and last_feed, the gateway
    that was last. Readings that arrive after their minute was published are left out.
    """
    stamped = stamp_readings(spark, source_dir, work_dir, delay, files_per_batch, feeds=list(feeds))
    timed = stamped.withColumn("at", F.timestamp_seconds("ts"))
    every_feed = reduce(DataFrame.unionByName, (timed.where(F.col("feed") == f).withWatermark("at", f"{delay} seconds") for f in feeds))
    placed = every_feed.withColumn("w", F.window("at", f"{seconds} seconds"))
    counted = placed.where(F.col("wm").isNull() | (F.col("wm") < F.unix_seconds("w.end")))
    # a row per sensor and minute, so that sensors are counted exactly and busy minutes are spread
    totals = counted.groupBy("w", "id").agg(F.count(F.lit(1)).alias("n"), F.max("temp").alias("max_temp"), F.sum("temp").alias("sum_temp"))
    totals = totals.select("id", F.unix_seconds("w.start").alias("start"), "n", "max_temp", "sum_temp")
    run_available_now(totals.writeStream.format("parquet").option("path", f"{work_dir}/minutes"), f"{work_dir}/_checkpoint_minutes")

    published = spark.read.schema(_MINUTES).parquet(f"{work_dir}/minutes")
    sums = published.groupBy("start").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("sensors"), F.max("max_temp").alias("max_temp"), (F.sum("sum_temp") / F.sum("n")).alias("avg_temp")
    )
    passing = _passing(spark.read.schema(STAMPED).parquet(f"{work_dir}/stamped"), sums, delay, seconds)
    return sums.join(passing, "start").select(
        F.timestamp_seconds("start").alias("minute_start"), "n", "sensors", "max_temp", "avg_temp",
        F.col("last.pt").alias("published_at"), F.col("last.feed").alias("last_feed"),
    )
