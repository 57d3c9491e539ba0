"""Reports that compare, correct or tune the other jobs' results.

They combine several tables or several states of one result: the two delivery
paths of the sensors, live window totals against complete ones, words against
the window before, and the disorder of each feed. Counts are combined before
every shuffle, and prefixes use arrival buckets, so that neither a hot sensor nor
a frequent word ends up on one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftline.operators.arrival import Running, keyed_running, micros
from driftline.operators.event_time import TOO_LATE
from driftline.plans.event_time import classify_lateness
from driftline.plans.queue import valid_readings
from driftline.plans.words import tokens
from driftline.session import configure, new_work_dir
from driftline.sinks.keyed_log import KeyedLog
from driftline.sinks.parts import write_part_once
from driftline.sources.tables import sensor_readings, text_lines


def queue_vs_gateway_report(spark: SparkSession, folder: str, seconds: int = 60) -> DataFrame:
    """Readings per sensor and minute on the queue and from the gateways, side by side.

    Both sides go through one aggregate instead of a join of two, so a sensor and
    minute that only one side knows needs no outer join.
    """
    configure(spark)
    gateway = sensor_readings(spark, folder).filter(F.col("id").isNotNull() & F.col("temp").isNotNull())
    gateway = gateway.select("id", "ts", "temp", "feed").distinct().select("id", "ts", F.col("temp").alias("gateway"))
    queue = valid_readings(spark, folder).select("id", "ts", F.col("temp").alias("queue"))
    both = gateway.unionByName(queue, allowMissingColumns=True)
    minute = F.floor(F.col("ts") / seconds) * seconds
    return both.groupBy("id", F.timestamp_seconds(minute).alias("minute_start")).agg(
        F.count("gateway").alias("gateway_n"), F.count("queue").alias("queue_n"),
        F.avg("gateway").alias("gateway_avg"), F.avg("queue").alias("queue_avg"),
    )


def trending_words(spark: SparkSession, folder: str, minutes: int = 10, top: int = 10) -> DataFrame:
    """The words that gained most in each window of arrival, against the window before.

    Every count is entered twice, in its own window and as the past of the next one,
    so one sum gives the growth without sorting a word's history.
    """
    configure(spark)
    words = tokens(text_lines(spark, folder), None, keep=["arrived"]).filter(F.col("word") != "")
    width = minutes * 60
    start = F.floor(F.unix_micros("arrived") / (width * 1_000_000)) * width
    counts = words.groupBy(start.alias("w_start"), "word").agg(F.count(F.lit(1)).alias("n"))
    entry = F.explode(
        F.array(
            F.struct(F.col("w_start"), F.col("n"), F.lit(0).cast("bigint").alias("before")),
            F.struct((F.col("w_start") + width).alias("w_start"), F.lit(0).cast("bigint").alias("n"), F.col("n").alias("before")),
        )
    )
    sums = counts.select("word", entry.alias("e")).groupBy("e.w_start", "word").agg(
        F.sum("e.n").alias("n"), F.sum(F.col("e.n") - F.col("e.before")).alias("growth")
    )
    best = Window.partitionBy("w_start").orderBy(F.desc("growth"), "word")
    ranked = sums.filter(F.col("n") > 0).withColumn("rnk", F.row_number().over(best)).filter(F.col("rnk") <= top)
    return ranked.select(F.timestamp_seconds("w_start").alias("window_start"), "rnk", "word", "n", "growth")


def watermark_delay_per_feed(spark: SparkSession, folder: str, delay: int = 2) -> DataFrame:
    """How far out of order each feed arrives, and the delay that keeps 99 % or 99.9 % on time.

    A reading's lag is how far its event time lies behind the highest one that its feed
    delivered earlier. The shares are exact: they come from the number of readings per
    whole second of lag, a small table.
    """
    configure(spark)
    df = sensor_readings(spark, folder).select("feed", "seq", "ts", micros("pt").alias("_t"))
    df = keyed_running(df, ["feed"], ["_t", "seq"], "_t", [Running("_highest", "max", F.col("ts"))], inclusive=False)
    lag = F.greatest(F.col("_highest") - F.col("ts"), F.lit(0).cast("bigint"))
    lags = df.groupBy("feed", lag.alias("lag")).agg(F.count(F.lit(1)).alias("n"))
    within = F.sum("n").over(Window.partitionBy("feed").orderBy("lag"))
    lags = lags.withColumn("within", within).withColumn("total", F.sum("n").over(Window.partitionBy("feed")))
    return lags.groupBy("feed").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("lag") > delay, F.col("n")).otherwise(0)).alias("behind"),
        F.min(F.when(F.col("within") * 100 >= F.col("total") * 99, F.col("lag"))).alias("delay_99"),
        F.min(F.when(F.col("within") * 1000 >= F.col("total") * 999, F.col("lag"))).alias("delay_999"),
        F.max("lag").alias("max_lag"),
    )


def late_window_corrections(
    spark: SparkSession, folder: str, seconds: int = 5, delay: int = 2, lateness: int = 2, out_dir: str | None = None
) -> DataFrame:
    """Windows whose live total missed readings that came too late, with both totals.

    ``out_dir`` keeps the window totals: the live ones are its first batch, and the
    corrected ones are written over them, by sensor and window. A second run finds
    both batches and changes nothing.
    """
    configure(spark)
    out_dir = out_dir or new_work_dir(spark, "window_totals")
    df = sensor_readings(spark, folder).filter(F.col("id").isNotNull() & F.col("temp").isNotNull())
    live = F.col("cls") != TOO_LATE
    both = classify_lateness(df, seconds, seconds, delay, lateness).groupBy("id", "w_start", "w_end").agg(
        F.count(F.when(live, 1)).alias("live_n"), F.max(F.when(live, F.col("temp"))).alias("live_max"),
        F.count(F.lit(1)).alias("n"), F.max("temp").alias("max_temp"),
    )
    both = both.select(
        "id", F.timestamp_seconds("w_start").alias("window_start"), F.timestamp_seconds("w_end").alias("window_end"),
        "live_n", "live_max", "n", "max_temp",
    )
    write_part_once(spark, both, f"{out_dir}/compared")
    both = spark.read.schema(both.schema).parquet(f"{out_dir}/compared")
    key = ["id", "window_start", "window_end"]
    totals = KeyedLog(f"{out_dir}/totals", key)
    totals.write(spark, both.filter("live_n > 0").select(*key, F.col("live_n").alias("n"), F.col("live_max").alias("max_temp")), 0)
    corrected = both.filter("n > live_n")
    totals.write(spark, corrected.select(*key, "n", "max_temp"), 1)
    return corrected


def episodes_above(readings: DataFrame, threshold: float) -> DataFrame:
    """Longest runs of consecutive readings above the threshold, one row per run.

    The readings at or below the threshold number the runs between them, so a run is
    a group of its own and a sensor's history is never gathered.
    """
    order = ["ts", "_t", "seq"]
    cool = Running("_run", "sum", (F.col("temp") <= threshold).cast("bigint"))
    runs = keyed_running(readings, ["id"], order, "ts", [cool]).filter(F.col("temp") > threshold)
    return runs.groupBy("id", "_run").agg(
        F.min(F.struct(*order))["seq"].alias("start_seq"), F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("n"), F.max("temp").alias("peak"),
    ).drop("_run")


def overheat_episodes(
    spark: SparkSession, folder: str, threshold: float = 30.0, find: Callable[[DataFrame, float], DataFrame] = episodes_above
) -> DataFrame:
    """Each sensor's episodes above 30 degrees, with span, length and peak.

    ``find`` turns the sensors' readings (id, ts, arrival ``_t`` in µs, seq, temp) into any
    number of rows per sensor; users can pass their own. Redelivered copies count once.
    """
    configure(spark)
    df = sensor_readings(spark, folder).filter(F.col("id").isNotNull() & F.col("temp").isNotNull())
    first = F.min(F.struct(micros("pt").alias("_t"), "seq"))
    once = df.groupBy("id", "ts", "temp", "feed").agg(first.alias("f"))
    return find(once.select("id", "ts", "f._t", "f.seq", "temp"), threshold)
