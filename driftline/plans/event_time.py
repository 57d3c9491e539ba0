"""Event-time windows with a bounded-disorder watermark and allowed lateness.

The watermark a reading sees is the highest event time among strictly
earlier arrivals of any sensor, minus the delay (2 s by default). A reading
counts in a window while that watermark is below the window's end; with
allowed lateness ``L`` it is still accepted (``late_accepted``) until the
watermark reaches ``end + L`` and is ``too_late`` after that. The batch jobs
below compute exactly what a record-at-a-time stream would produce, for any
partitioning: the watermark is a bucketed prefix maximum (no single-task
global sort), window assignment is a fixed-size explode, and the aggregates
are partial/final hash aggregates, so a hot sensor is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftline.operators.arrival import micros
from driftline.operators.event_time import (
    LATE_ACCEPTED,
    ON_TIME,
    TOO_LATE,
    counts_in_window,
    explode_windows,
    lateness_class,
    with_feed_watermarks,
    with_watermark,
)
from driftline.operators.windows import first_by, sessionize
from driftline.plans.queue import MESSAGE_ID, distinct_messages, parse_messages
from driftline.session import configure, new_work_dir
from driftline.sources.tables import sensor_lines, sensor_readings

FEEDS = ["gw-a", "gw-b", "gw-c"]


def _readings(spark: SparkSession, folder: str, need_temp: bool = False) -> DataFrame:
    configure(spark)
    df = sensor_readings(spark, folder).filter(F.col("id").isNotNull())
    if need_temp:
        df = df.filter(F.col("temp").isNotNull())
    return df


def _window_bounds() -> list:
    return [
        F.timestamp_seconds("w_start").alias("window_start"),
        F.timestamp_seconds("w_end").alias("window_end"),
    ]


def windowed_max(df: DataFrame, size: int, slide: int, delay: int = 2, arrival_col: str = "pt",
                 tiebreak: list[str] | None = None, bounds: DataFrame | None = None) -> DataFrame:
    """Highest temp and count per (id, window) over readings that count."""
    d = with_watermark(df, delay, arrival_col=arrival_col, tiebreak=tiebreak, bounds=bounds)
    d = explode_windows(d, size, slide).filter(counts_in_window(F.col("wm"), F.col("w_end")))
    g = d.groupBy("id", "w_start", "w_end").agg(F.max("temp").alias("max_temp"), F.count(F.lit(1)).alias("n"))
    return g.select("id", *_window_bounds(), "max_temp", "n")


def windowed_count(df: DataFrame, size: int, slide: int, delay: int = 2) -> DataFrame:
    d = with_watermark(df, delay)
    d = explode_windows(d, size, slide).filter(counts_in_window(F.col("wm"), F.col("w_end")))
    g = d.groupBy("id", "w_start", "w_end").agg(F.count(F.lit(1)).alias("n"))
    return g.select("id", *_window_bounds(), "n")


def event_time_watermark(spark: SparkSession, folder: str, delay: int = 2) -> DataFrame:
    """Every reading with the watermark it sees at arrival and whether it is behind it."""
    configure(spark)
    d = with_watermark(sensor_readings(spark, folder).select("seq", "ts", "pt"), delay)
    return d.select("seq", "ts", "wm", (F.col("wm").isNotNull() & (F.col("ts") < F.col("wm"))).alias("behind"))


def sliding_max_temp(spark: SparkSession, folder: str, size: int = 30, slide: int = 5, delay: int = 2) -> DataFrame:
    """Highest temperature per sensor in 30 s windows sliding by 5 s of event time."""
    return windowed_max(_readings(spark, folder, need_temp=True), size, slide, delay)


def tumble_event_count(spark: SparkSession, folder: str, size: int = 5, delay: int = 2) -> DataFrame:
    """Readings per sensor in tumbling event-time windows."""
    return windowed_count(_readings(spark, folder), size, size, delay)


def slide_event_count(spark: SparkSession, folder: str, size: int = 10, slide: int = 5, delay: int = 2) -> DataFrame:
    """Readings per sensor in sliding event-time windows."""
    return windowed_count(_readings(spark, folder), size, slide, delay)


def tumble_event_max(spark: SparkSession, folder: str, size: int = 5, delay: int = 2) -> DataFrame:
    """Highest temp per sensor and tumbling window, with ts of the window's
    earliest-arriving counted reading."""
    d = with_watermark(_readings(spark, folder, need_temp=True), delay).withColumn("_t", micros("pt"))
    d = explode_windows(d, size, size).filter(counts_in_window(F.col("wm"), F.col("w_end")))
    g = d.groupBy("id", "w_start", "w_end").agg(
        first_by(["_t", "seq"], "ts").alias("ts"), F.max("temp").alias("max_temp")
    )
    return g.select("id", *_window_bounds(), "ts", "max_temp")


def session_event_count(spark: SparkSession, folder: str, gap: int = 5, delay: int = 2) -> DataFrame:
    """Event-time sessions per sensor (gap 5 s) over readings not dropped as
    late; a reading is late when its own session would already have closed
    behind the watermark (``ts + gap <= wm``)."""
    readings = _readings(spark, folder)
    d = with_watermark(readings, delay)
    d = d.filter(F.col("wm").isNull() | (F.col("ts") + gap > F.col("wm"))).withColumn("_t", micros("pt"))
    s = sessionize(d, ["id"], "ts", gap, tiebreak=["_t", "seq"], bounds=readings.select("ts"))
    g = s.groupBy("id", "session_start").agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("_last"))
    return g.select(
        "id", F.timestamp_seconds("session_start").alias("window_start"),
        F.timestamp_seconds(F.col("_last") + gap).alias("window_end"), "n",
    )


def classify_lateness(df: DataFrame, size: int, slide: int, delay: int = 2, lateness: int = 2) -> DataFrame:
    """One row per (reading, window) with its class: on_time, late_accepted or too_late."""
    d = explode_windows(with_watermark(df, delay), size, slide)
    return d.withColumn("cls", lateness_class(F.col("wm"), F.col("w_end"), lateness))


def late_window_totals(df: DataFrame, size: int, slide: int, delay: int = 2, lateness: int = 2) -> DataFrame:
    """Final totals per (id, window): counted readings and how many were late."""
    d = classify_lateness(df, size, slide, delay, lateness).filter(F.col("cls") != TOO_LATE)
    g = d.groupBy("id", "w_start", "w_end").agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("cls") == LATE_ACCEPTED).cast("bigint")).alias("late_n")
    )
    return g.select("id", *_window_bounds(), "n", "late_n")


def allowed_lateness_tumble(
    spark: SparkSession, folder: str, size: int = 5, delay: int = 2, lateness: int = 2, out_dir: str | None = None
) -> DataFrame:
    """Tumbling-window counts with 2 s of allowed lateness.

    The window firings (the on-time total, then an updated total each time a
    late reading is accepted) are written to ``<out_dir>/firings`` as the
    emitted changelog; the returned final totals are its fold: the last
    firing of every window, whose number is the count of late readings.
    """
    out_dir = out_dir or new_work_dir(spark, "late_windows")
    firings = late_window_firings(_readings(spark, folder), size, size, delay, lateness)
    firings.write.mode("append").parquet(f"{out_dir}/firings")
    emitted = spark.read.parquet(f"{out_dir}/firings")
    last = F.max_by(F.struct("n", "firing_no"), "firing_no")
    return emitted.groupBy("id", "window_start", "window_end").agg(last.alias("l")).select(
        "id", "window_start", "window_end", F.col("l.n").alias("n"), F.col("l.firing_no").alias("late_n")
    )


def late_window_firings(df: DataFrame, size: int, slide: int, delay: int = 2, lateness: int = 2) -> DataFrame:
    """Every firing of every window, as a changelog of totals.

    A window first fires once the watermark passes its end, with the count
    of its on-time readings (firing 0, when it has any); each accepted late
    reading then fires it again with the updated total (firings 1, 2, ...
    in arrival order, ``trigger_seq`` naming the late reading). The last
    firing of a window equals its final total.
    """
    d = classify_lateness(df, size, slide, delay, lateness).filter(F.col("cls") != TOO_LATE)
    # One window pass per (id, window): on-time readings rank first in arrival
    # order, then the late ones; a group is one sensor's window (bounded by
    # the window and the lateness), never its history. The first on-time
    # reading carries the first firing, every late reading one refiring.
    per_window = Window.partitionBy("id", "w_start")
    ranked = per_window.orderBy((F.col("cls") != ON_TIME), micros("pt"), "seq")
    d = d.withColumn("n0", F.sum((F.col("cls") == ON_TIME).cast("bigint")).over(per_window)).withColumn(
        "rk", F.row_number().over(ranked).cast("bigint")
    )
    firing = "struct<firing_no:bigint,n:bigint,trigger_seq:bigint>"
    first = F.struct(F.lit(0).cast("bigint").alias("firing_no"), F.col("n0").alias("n"),
                     F.lit(None).cast("bigint").alias("trigger_seq"))
    refire = F.struct((F.col("rk") - F.col("n0")).alias("firing_no"), F.col("rk").alias("n"),
                      F.col("seq").alias("trigger_seq"))
    events = (
        F.when((F.col("cls") == ON_TIME) & (F.col("rk") == 1), F.array(first))
        .when(F.col("cls") == LATE_ACCEPTED, F.array(refire))
        .otherwise(F.array().cast(f"array<{firing}>"))
    )
    out = d.select("id", "w_start", "w_end", F.explode(events).alias("f"))
    return out.select("id", *_window_bounds(), "f.firing_no", "f.n", "f.trigger_seq")


def allowed_lateness_firings(spark: SparkSession, folder: str, size: int = 5, delay: int = 2, lateness: int = 2) -> DataFrame:
    """Firings of 5 s tumbling windows with 2 s of allowed lateness: the
    on-time firing and one updated total per accepted late reading."""
    return late_window_firings(_readings(spark, folder), size, size, delay, lateness)


def allowed_lateness_slide(
    spark: SparkSession, folder: str, size: int = 30, slide: int = 5, delay: int = 2, lateness: int = 2
) -> DataFrame:
    """Sliding-window counts with lateness decided per window (final totals)."""
    return late_window_totals(_readings(spark, folder), size, slide, delay, lateness)


def late_rows_side_output(
    spark: SparkSession, folder: str, size: int = 5, delay: int = 2, lateness: int = 2, out_dir: str | None = None
) -> DataFrame:
    """Readings that no tumbling window accepts any more (the late side output).

    The classified readings feed two outputs written beside each other: the
    window totals (``<out_dir>/totals``) and the late rows
    (``<out_dir>/late``). Returns the late rows, read back.
    """
    out_dir = out_dir or new_work_dir(spark, "late_rows")
    classified = classify_lateness(_readings(spark, folder), size, size, delay, lateness).persist()
    try:
        counted = classified.filter(F.col("cls") != TOO_LATE)
        totals = counted.groupBy("id", "w_start", "w_end").agg(
            F.count(F.lit(1)).alias("n"), F.sum((F.col("cls") == LATE_ACCEPTED).cast("bigint")).alias("late_n")
        )
        totals.select("id", *_window_bounds(), "n", "late_n").write.mode("append").parquet(f"{out_dir}/totals")
        late = classified.filter(F.col("cls") == TOO_LATE).select("seq", "id", "ts", "wm")
        late.write.mode("append").parquet(f"{out_dir}/late")
    finally:
        classified.unpersist()
    return spark.read.parquet(f"{out_dir}/late").select("seq", "id", "ts", "wm")


def late_row_rate_per_sensor(spark: SparkSession, folder: str, size: int = 5, delay: int = 2, lateness: int = 2) -> DataFrame:
    """Per sensor: readings on time, accepted late and too late."""
    d = classify_lateness(_readings(spark, folder), size, size, delay, lateness)
    return d.groupBy("id").agg(
        *[F.sum((F.col("cls") == c).cast("bigint")).alias(c) for c in (ON_TIME, LATE_ACCEPTED, TOO_LATE)]
    )


def multi_feed_tumble_count(
    spark: SparkSession, folder: str, size: int = 5, delay: int = 2, feeds: list[str] | None = None
) -> DataFrame:
    """Tumbling-window counts when several feeds advance at different speeds;
    the slowest feed holds the combined watermark."""
    d = with_feed_watermarks(_readings(spark, folder), feeds or FEEDS, delay)
    d = explode_windows(d, size, size).filter(counts_in_window(F.col("wm"), F.col("w_end")))
    g = d.groupBy("id", "w_start", "w_end").agg(F.count(F.lit(1)).alias("n"))
    return g.select("id", *_window_bounds(), "n")


def raw_lines_to_sliding_max(
    spark: SparkSession, folder: str, size: int = 30, slide: int = 5, delay: int = 2, out_dir: str | None = None
) -> DataFrame:
    """From raw queue lines (parsed, bad lines set aside, copies dropped) to
    the sliding-window maximum, arrival order (arrived, topic, slot, offset).

    Distinct messages are parsed once into the new folder ``out_dir``: readings into
    ``ok=true`` and lines that are none, as they came, into ``ok=false``.
    """
    configure(spark)
    out_dir = out_dir or new_work_dir(spark, "parsed_lines")
    parsed = parse_messages(distinct_messages(sensor_lines(spark, folder)))
    parsed.select(*MESSAGE_ID, "arrived", "id", "ts", "temp", F.when(~F.col("ok"), F.col("line")).alias("line"), "ok").write.partitionBy("ok").parquet(out_dir)
    valid = spark.read.schema(parsed.schema).parquet(out_dir).where("ok")
    return windowed_max(valid, size, slide, delay, arrival_col="arrived", tiebreak=MESSAGE_ID)
