"""Jobs over typed sensor readings that need no watermark.

Readings are ``(seq, id, ts, temp, pt, feed)``: ``ts`` is event time in epoch
seconds, ``pt`` the arrival time and ``seq`` breaks ties, so arrival order is
``(pt, seq)``. Per-key running results use the bucketed prefix of
``operators.arrival``; a hot sensor is spread over arrival buckets.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from driftline.functions.udf import TempAverage, TopTwo, aggregate_with, flat_aggregate_with, register_split_parts, register_str_len
from driftline.operators.arrival import Running, keyed_running, micros
from driftline.operators.fold import Fields, keyed_fold
from driftline.operators.windows import arrival_number, first_by, keyed_range_count, sessionize
from driftline.session import configure, new_work_dir
from driftline.sources.tables import sensor_readings, stream_table
from driftline.streaming.runner import run_available_now

ARRIVAL = ["_t", "seq"]


def _arrivals(spark: SparkSession, folder: str, need_temp: bool = True) -> DataFrame:
    """Readings with an id (and a temp if needed) plus ``_t``, arrival in µs."""
    configure(spark)
    df = sensor_readings(spark, folder).filter(F.col("id").isNotNull())
    if need_temp:
        df = df.filter(F.col("temp").isNotNull())
    return df.withColumn("_t", micros("pt"))


# --- user functions -----------------------------------------------------------


def avg_temp_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Average temperature per sensor by a user-defined (sum, count) aggregate."""
    configure(spark)
    df = sensor_readings(spark, folder).filter(F.col("id").isNotNull())
    return aggregate_with(df, "id", "temp", TempAverage)


def top_temps_by_table_aggregate(spark: SparkSession, folder: str, agg=TopTwo) -> DataFrame:
    """The two highest temperatures per sensor by a user-defined table aggregate,
    which returns several rows per group. Each task first folds its own rows, so a
    hot sensor is never gathered; ``agg`` may be any class with the same methods."""
    configure(spark)
    df = sensor_readings(spark, folder).filter(F.col("id").isNotNull() & F.col("temp").isNotNull())
    return flat_aggregate_with(df, "id", "temp", agg)


def str_len_of_ids(spark: SparkSession, folder: str, utf16: bool = False) -> DataFrame:
    """Length of each distinct id by the registered SQL function ``strLen``."""
    configure(spark)
    register_str_len(spark, "strLen", utf16=utf16)
    view = f"ids_{uuid.uuid4().hex[:8]}"
    sensor_readings(spark, folder).select("id").filter(F.col("id").isNotNull()).distinct().createOrReplaceTempView(view)
    return spark.sql(f"SELECT id, strLen(id) AS len FROM {view}")


def id_parts_lateral(spark: SparkSession, folder: str) -> DataFrame:
    """Inner lateral join of readings with the parts of their id.

    ``split_parts`` is registered as a SQL table function; null ids give no
    parts and so drop out of the inner join.
    """
    configure(spark)
    register_split_parts(spark, "split_parts")
    view = f"readings_{uuid.uuid4().hex[:8]}"
    sensor_readings(spark, folder).select("seq", "id").createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT r.seq, p.pos, p.part, p.len FROM {view} r, LATERAL split_parts(r.id) p"
    )


# --- routing ------------------------------------------------------------------


def route_side_output(df: DataFrame, threshold: float = 30.0) -> tuple[DataFrame, DataFrame]:
    """Main output (temp >= threshold) and the side output ``lower_30``."""
    return df.filter(F.col("temp") >= threshold), df.filter(F.col("temp") < threshold)


def route_below_30_side_output(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Readings of 30 degrees or more go to 'main', the rest to the side
    output 'lower_30'.

    The readings are read as a stream and both outputs are written in one
    pass, each into its own folder (``branch=main``, ``branch=lower_30``) that
    downstream jobs can read as a stream of its own. Returns both, read back.
    """
    configure(spark)
    out_dir = out_dir or new_work_dir(spark, "side_output")
    stream = stream_table(spark, folder, "sensor_readings").filter(F.col("temp").isNotNull())
    tagged = stream.select(
        "seq", "id", "temp", F.when(F.col("temp") >= 30.0, F.lit("main")).otherwise(F.lit("lower_30")).alias("branch")
    )
    writer = tagged.writeStream.format("parquet").option("path", f"{out_dir}/out").partitionBy("branch")
    run_available_now(writer, f"{out_dir}/_checkpoint")
    return spark.read.parquet(f"{out_dir}/out").select("seq", "id", "temp", "branch")


def connect_high_low(spark: SparkSession, folder: str, threshold: float = 30.0) -> DataFrame:
    """Two differently shaped inputs, one mapper each, merged into one stream.

    High readings leave as (id, temp), low readings as full (id, ts, temp);
    nothing is matched across the inputs.
    """
    configure(spark)
    df = sensor_readings(spark, folder).filter(F.col("temp").isNotNull())
    high = df.filter(F.col("temp") > threshold).select("seq", F.lit("high").alias("kind"), "id", "temp")
    low = df.filter(F.col("temp") <= threshold).select("seq", F.lit("low").alias("kind"), "id", "ts", "temp")
    return high.unionByName(low, allowMissingColumns=True).select("seq", "kind", "id", "ts", "temp")


# --- running results per reading ---------------------------------------------


def stateful_reading_counter(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading, the sensor's number of readings so far in arrival order."""
    df = _arrivals(spark, folder, need_temp=False)
    return arrival_number(df, ["id"], ARRIVAL, "_t", out="n").select("seq", "id", "n")


def running_max_temp(spark: SparkSession, folder: str) -> DataFrame:
    """Highest temp so far, with ts of the sensor's first reading."""
    df = _arrivals(spark, folder)
    out = keyed_running(
        df,
        ["id"],
        ARRIVAL,
        "_t",
        [Running("_first", "min", F.struct("_t", "seq", "ts")), Running("max_temp", "max", F.col("temp"))],
    )
    return out.select("seq", "id", F.col("_first.ts").alias("ts"), "max_temp")


def running_max_by_temp(spark: SparkSession, folder: str) -> DataFrame:
    """The whole reading holding the highest temp so far; earliest wins ties."""
    df = _arrivals(spark, folder)
    best = F.struct(
        F.col("temp").alias("temp"),
        (-F.col("_t")).alias("neg_t"),
        (-F.col("seq")).alias("neg_seq"),
        F.col("ts").alias("ts"),
        F.col("seq").alias("best_seq"),
    )
    out = keyed_running(df, ["id"], ARRIVAL, "_t", [Running("_best", "max", best)])
    return out.select(
        "seq", "id", F.col("_best.best_seq").alias("best_seq"), F.col("_best.ts").alias("ts"),
        F.col("_best.temp").alias("temp"),
    )


def climb(earlier: Fields, later: Fields) -> Fields:
    """Lowest and highest temperature and largest climb of two stretches in a row.

    The order matters: a climb across them leads from the earlier low to the later high.
    """
    across = later["high"] - earlier["low"]
    return {
        "low": np.minimum(earlier["low"], later["low"]),
        "high": np.maximum(earlier["high"], later["high"]),
        "climb": np.maximum(across, np.maximum(earlier["climb"], later["climb"])),
    }


def largest_climb_so_far(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading, how far the sensor has warmed up at most, from a low to a later high."""
    fields = {"low": F.col("temp"), "high": F.col("temp"), "climb": F.lit(0.0)}
    out = keyed_fold(_arrivals(spark, folder), ["id"], ARRIVAL, "_t", fields, climb)
    return out.select("seq", "id", "climb")


def running_max_latest_ts(spark: SparkSession, folder: str) -> DataFrame:
    """Highest temp so far paired with the reading's own event time."""
    df = _arrivals(spark, folder)
    out = keyed_running(df, ["id"], ARRIVAL, "_t", [Running("max_temp", "max", F.col("temp"))])
    return out.select("seq", "id", "ts", "max_temp")


def temp_jump_alert(spark: SparkSession, folder: str, threshold: float = 10.0) -> DataFrame:
    """Readings whose temp differs from the sensor's previous one by more than
    ``threshold``; the first reading of a sensor never alerts."""
    df = _arrivals(spark, folder)
    out = keyed_running(
        df, ["id"], ARRIVAL, "_t", [Running("_prev", "max", F.struct("_t", "seq", "temp"))], inclusive=False
    )
    out = out.withColumn("prev_temp", F.col("_prev.temp"))
    return out.filter(F.abs(F.col("temp") - F.col("prev_temp")) > threshold).select(
        "seq", "id", "ts", "prev_temp", "temp"
    )


def min_temp_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Retract changelog of the lowest temp per sensor.

    A sensor's first reading inserts its temp; a new minimum retracts the old
    one and inserts the new; anything else emits nothing.
    """
    df = _arrivals(spark, folder)
    out = keyed_running(df, ["id"], ARRIVAL, "_t", [Running("_prev_min", "min", F.col("temp"))], inclusive=False)
    change = F.struct(F.lit(False).alias("is_insert"), F.col("_prev_min").alias("min_temp"))
    insert = F.struct(F.lit(True).alias("is_insert"), F.col("temp").alias("min_temp"))
    events = (
        F.when(F.col("_prev_min").isNull(), F.array(insert))
        .when(F.col("temp") < F.col("_prev_min"), F.array(change, insert))
        .otherwise(F.array().cast("array<struct<is_insert:boolean,min_temp:double>>"))
    )
    return out.select("seq", "id", F.explode(events).alias("e")).select(
        "seq", F.col("e.is_insert").alias("is_insert"), "id", F.col("e.min_temp").alias("min_temp")
    )


def _top_two_so_far(df: DataFrame) -> DataFrame:
    """Add the top two temps (with repetition) before and after each reading.

    The second largest of a prefix is the largest ``least(temp, max of the
    readings before it)``, so both ranks are prefix maxima: two bucketed
    passes, no per-sensor sort of the whole history.
    """
    bounds = df.select("_t")
    d = keyed_running(df, ["id"], ARRIVAL, "_t", [Running("_m1_before", "max", F.col("temp"))], inclusive=False,
                      bounds=bounds)
    d = d.withColumn("_z", F.least(F.col("temp"), F.col("_m1_before")))
    d = d.withColumn("_z", F.when(F.col("_m1_before").isNotNull(), F.col("_z")))
    d = keyed_running(d, ["id"], ARRIVAL, "_t", [Running("_m2_before", "max", F.col("_z"))], inclusive=False,
                      bounds=bounds)
    return d.withColumn("_m1_after", F.greatest("_m1_before", "temp")).withColumn(
        "_m2_after", F.greatest("_m2_before", "_z")
    )


def _pairs(r1: str, r2: str):
    arr = F.array(
        F.struct(F.lit(1).alias("rnk"), F.col(r1).alias("temp")),
        F.struct(F.lit(2).alias("rnk"), F.col(r2).alias("temp")),
    )
    return F.filter(arr, lambda x: x["temp"].isNotNull())


def two_highest_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Changelog of each sensor's top two (rank, temp) pairs as readings arrive."""
    d = _top_two_so_far(_arrivals(spark, folder))
    old, new = _pairs("_m1_before", "_m2_before"), _pairs("_m1_after", "_m2_after")
    retract = F.transform(
        F.array_except(old, new), lambda x: F.struct(F.lit(False).alias("is_insert"), x["rnk"].alias("rnk"), x["temp"].alias("temp"))
    )
    insert = F.transform(
        F.array_except(new, old), lambda x: F.struct(F.lit(True).alias("is_insert"), x["rnk"].alias("rnk"), x["temp"].alias("temp"))
    )
    return d.select("seq", "id", F.explode(F.concat(retract, insert)).alias("e")).select(
        "seq", F.col("e.is_insert").alias("is_insert"), "id", F.col("e.rnk").cast("int").alias("rnk"),
        F.col("e.temp").alias("temp"),
    )


def two_highest_temps_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """The two highest temps per sensor with ranks; a repeated maximum takes
    both places. The rank filter becomes a group limit that Spark also applies
    before the shuffle, so each task ships at most two rows per sensor."""
    configure(spark)
    df = sensor_readings(spark, folder).filter(F.col("id").isNotNull() & F.col("temp").isNotNull())
    w = Window.partitionBy("id").orderBy(F.col("temp").desc())
    return (
        df.select("id", "temp")
        .withColumn("rnk", F.row_number().over(w))
        .filter(F.col("rnk") <= 2)
        .select("id", F.col("rnk").cast("int").alias("rnk"), "temp")
    )


# --- OVER windows ---------------------------------------------------------------


def over_event_time_count(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of the same sensor with event time at or before this one."""
    df = _arrivals(spark, folder, need_temp=False)
    out = keyed_running(df, ["id"], ["ts"], "ts", [Running("n", "count")], ties=True)
    return out.select("seq", "id", "ts", "n")


def over_proc_time_running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count by arrival time; readings with equal arrival share it."""
    df = _arrivals(spark, folder, need_temp=False)
    out = keyed_running(df, ["id"], ["_t"], "_t", [Running("n", "count")], ties=True)
    return out.select("seq", "id", "n")


def over_proc_time_range_count(spark: SparkSession, folder: str, seconds: int = 10) -> DataFrame:
    """Readings of the same sensor that arrived in ``[pt - 10 s, pt]``."""
    df = _arrivals(spark, folder, need_temp=False)
    return keyed_range_count(df, ["id"], "_t", seconds * 1_000_000).select("seq", "id", "n")


# --- count windows ----------------------------------------------------------------


def count_window_tumble(spark: SparkSession, folder: str, size: int = 5) -> DataFrame:
    """Consecutive blocks of ``size`` readings per sensor; only full blocks."""
    df = arrival_number(_arrivals(spark, folder, need_temp=False), ["id"], ARRIVAL, "_t")
    blocks = df.withColumn("window_no", F.floor((F.col("k") - 1) / size).cast("bigint"))
    return (
        blocks.groupBy("id", "window_no")
        .agg(first_by(ARRIVAL, "seq").alias("first_seq"),
             F.max(F.struct(*ARRIVAL))["seq"].alias("last_seq"),
             F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") == size)
    )


def count_window_slide(spark: SparkSession, folder: str, size: int = 5, slide: int = 2) -> DataFrame:
    """Every ``slide``-th reading of a sensor counts its last ``size`` or fewer."""
    df = arrival_number(_arrivals(spark, folder, need_temp=False), ["id"], ARRIVAL, "_t")
    return df.filter(F.col("k") % slide == 0).select(
        "id", F.col("seq").alias("emit_seq"), F.least(F.col("k"), F.lit(size)).cast("bigint").alias("n")
    )


# --- processing-time windows and sessions ------------------------------------------


def _window_cols(w: str = "w") -> list:
    return [F.col(f"{w}.start").alias("window_start"), F.col(f"{w}.end").alias("window_end")]


def tumble_proc_count(spark: SparkSession, folder: str, seconds: int = 10) -> DataFrame:
    """Readings per sensor in tumbling windows of arrival time."""
    df = _arrivals(spark, folder, need_temp=False)
    g = df.groupBy("id", F.window("pt", f"{seconds} seconds").alias("w")).agg(F.count(F.lit(1)).alias("n"))
    return g.select("id", *_window_cols(), "n")


def slide_proc_count(spark: SparkSession, folder: str, size: int = 15, slide: int = 5) -> DataFrame:
    """Readings per sensor in sliding windows of arrival time."""
    df = _arrivals(spark, folder, need_temp=False)
    g = df.groupBy("id", F.window("pt", f"{size} seconds", f"{slide} seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return g.select("id", *_window_cols(), "n")


def session_proc_count(spark: SparkSession, folder: str, gap: int = 5) -> DataFrame:
    """Arrival-time sessions per sensor closing after ``gap`` seconds idle."""
    df = _arrivals(spark, folder, need_temp=False)
    s = sessionize(df, ["id"], "_t", gap * 1_000_000)
    g = s.groupBy("id", "session_start").agg(F.count(F.lit(1)).alias("n"), F.max("_t").alias("_last"))
    return g.select(
        "id",
        F.timestamp_micros("session_start").alias("window_start"),
        F.timestamp_micros(F.col("_last") + gap * 1_000_000).alias("window_end"),
        "n",
    )


def session_summary(spark: SparkSession, folder: str, gap: int = 5) -> DataFrame:
    """Event-time sessions per sensor: span, readings and temperature range."""
    df = _arrivals(spark, folder, need_temp=False)
    s = sessionize(df, ["id"], "ts", gap, tiebreak=["_t", "seq"])
    g = s.groupBy("id", "session_start").agg(
        F.count(F.lit(1)).alias("n"), F.max("ts").alias("_last"),
        F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp"),
    )
    return g.select(
        "id",
        F.timestamp_seconds("session_start").alias("window_start"),
        F.timestamp_seconds(F.col("_last") + gap).alias("window_end"),
        "n", "min_temp", "max_temp",
    )


def sensor_window_report(spark: SparkSession, folder: str, seconds: int = 5) -> DataFrame:
    """Per sensor and tumbling event-time window: count, min, max and mean
    temperature, counting redelivered copies (equal id, ts, temp, feed) once."""
    configure(spark)
    df = sensor_readings(spark, folder).filter(F.col("id").isNotNull() & F.col("temp").isNotNull())
    df = df.select("id", "ts", "temp", "feed").dropDuplicates(["id", "ts", "temp", "feed"])
    start = F.floor(F.col("ts") / seconds) * seconds
    g = df.groupBy("id", start.alias("_start")).agg(
        F.count(F.lit(1)).alias("n"), F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"), F.avg("temp").alias("avg_temp"),
    )
    return g.select(
        "id", F.timestamp_seconds("_start").alias("window_start"),
        F.timestamp_seconds(F.col("_start") + seconds).alias("window_end"),
        "n", "min_temp", "max_temp", "avg_temp",
    )


@pandas_udf(
    StructType([StructField("n", LongType()), StructField("temps", ArrayType(DoubleType()))])
)
def count_and_temps(rows: pd.Series) -> pd.DataFrame:
    """Default window function: the count and the temps in arrival order.

    Each element of ``rows`` is one window's readings, already in arrival
    order, as an array of ``(t, seq, temp)`` records.
    """
    n, temps = [], []
    for window in rows:
        n.append(len(window))
        temps.append([None if r["temp"] is None or r["temp"] != r["temp"] else float(r["temp"]) for r in window])
    return pd.DataFrame({"n": pd.Series(n, dtype="int64"), "temps": temps})


def full_window_sum(spark: SparkSession, folder: str, seconds: int = 10, window_fn=count_and_temps) -> DataFrame:
    """Hand all readings of a sensor's arrival-time window to user code at once.

    Spark gathers each (id, window) group natively into an array of its
    readings sorted by arrival (a group is one sensor's window, so its size is
    bounded by the window length). ``window_fn`` is a pandas UDF that receives
    these arrays in Arrow batches of many windows and returns the window's
    result struct, here ``(n, temps)``.
    """
    df = _arrivals(spark, folder, need_temp=False)
    width = seconds * 1_000_000
    start = F.floor(F.col("_t") / width) * width
    g = df.groupBy("id", start.alias("_start")).agg(
        F.array_sort(F.collect_list(F.struct("_t", "seq", "temp"))).alias("rows")
    )
    out = g.select("id", "_start", window_fn("rows").alias("r"))
    return out.select(
        "id", F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_start") + width).alias("window_end"),
        F.col("r.n").alias("n"), F.col("r.temps").alias("temps"),
    )


def delayed_timer_echo(spark: SparkSession, folder: str, delay_ms: int = 2000) -> DataFrame:
    """Every reading passes through, and each sets a timer for its sensor at
    arrival (to the millisecond) plus the delay; equal timers collapse."""
    df = _arrivals(spark, folder, need_temp=False)
    rows = df.select(F.lit("row").alias("kind"), "seq", "id", F.col("pt").alias("at"))
    at = F.timestamp_millis(F.floor(F.col("_t") / 1000) + delay_ms)
    timers = df.select("id", at.alias("at")).distinct().select(
        F.lit("timer").alias("kind"), F.lit(None).cast("bigint").alias("seq"), "id", "at"
    )
    return rows.unionByName(timers)
