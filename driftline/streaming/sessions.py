"""Activity sessions of sensors, announced while the stream runs, each as soon as it is over.

Open sessions are intervals in keyed state; a reading that touches several of them merges
them. A session is over once the watermark has reached its end. Whether it has depends on
the readings of all sensors, also of those that come long after the sensor's last one. So
each micro-batch appends the sensor's open sessions as they stand, besides those that are
over, and the few readings that moved the watermark tell when each of them closed.

Most readings only extend the session of the sensor's reading before. Such a row of
readings makes one span, and the keyed state takes spans instead of single readings.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from driftline.operators.arrival import BUCKET, bucket_width, with_bucket
from driftline.sinks.parts import write_part_once
from driftline.streaming.keyed_state import FILES_PER_BATCH
from driftline.streaming.runner import run_available_now
from driftline.streaming.stamped import STAMPED, stamp_readings

_OPEN = "start bigint, end bigint, n bigint"
_EVENTS = f"id string, version bigint, {_OPEN}"
_SPANS = "id string, clock bigint, seq bigint, wm bigint, first bigint, last bigint, n bigint"


def session_spans(readings: DataFrame, gap: int) -> DataFrame:
    """Successive readings of a sensor that surely belong to one session, as one row each.

    readings have id, ts, clock, seq and wm. Clock, seq and wm of a span are those of its first
    reading, first and last its lowest and highest ts. A reading goes on with the span if the
    one before, near enough, still holds the session open. It must also be newer than that
    one or the watermark: then it touches no session that was closed during the span.
    """
    width, origin = bucket_width(readings, "clock")
    arrivals = Window.partitionBy("id", BUCKET).orderBy("clock", "seq")
    before, ts, wm = F.col("before"), F.col("ts"), F.col("wm")
    goes_on = (before + gap > wm) & (F.abs(ts - before) <= gap) & ((ts > wm) | (ts >= before))
    placed = with_bucket(readings, "clock", width, origin).withColumn("before", F.lag("ts").over(arrivals))
    begun = placed.withColumn("begins", F.when(goes_on, 0).otherwise(1))
    spans = begun.withColumn("span", F.sum("begins").over(arrivals.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return spans.groupBy("id", BUCKET, "span").agg(
        F.min("clock").alias("clock"), F.min(F.when(F.col("begins") == 1, F.col("seq"))).alias("seq"), F.min("wm").alias("wm"),
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n"),
    ).drop(BUCKET, "span")


class SessionTracker(StatefulProcessor):
    """Per sensor the open sessions (start, end, number of readings).

    Rows without a version are sessions that are over; rows with one are the open sessions
    after that many micro-batches, or a single row without a session.
    """

    def __init__(self, gap: int):
        self.gap = gap
        self.open_schema, self.version_schema = StructType.fromDDL(_OPEN), StructType.fromDDL("n bigint")

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.open = handle.getListState("open", self.open_schema)
        self.version = handle.getValueState("version", self.version_schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values(["clock", "seq"], kind="stable")
        sessions = [tuple(s) for s in self.open.get()] if self.open.exists() else []
        version = (self.version.get()[0] if self.version.exists() else 0) + 1
        out = []
        for first, last, n, wm in zip(*(pdf[c].tolist() for c in ("first", "last", "n", "wm"))):
            if any(end <= wm for _, end, _ in sessions):
                out += [(None, *s) for s in sessions if s[1] <= wm]
                sessions = [s for s in sessions if s[1] > wm]
            end = last + self.gap
            touched = [s for s in sessions if s[0] <= end and s[1] >= first]
            if touched:
                merged = min(first, *(s[0] for s in touched)), max(end, *(s[1] for s in touched)), n + sum(s[2] for s in touched)
                sessions = [s for s in sessions if s not in touched] + [merged]
            elif not end <= wm:
                sessions.append((first, end, n))
        self.version.update((version,))
        self.open.clear()
        if sessions:
            self.open.put(sessions)
        out += [(version, *s) for s in sessions or [(None, None, None)]]
        yield pd.DataFrame(out, columns=["version", "start", "end", "n"], dtype="Int64").assign(id=key[0])[["id", "version", "start", "end", "n"]]

    def close(self) -> None:
        pass


def closed_sessions(events: DataFrame, stamped: DataFrame, delay: int) -> DataFrame:
    """The sessions that are over, with the arrival that closed each.

    stamped are the readings so far. Those above all earlier event times are at most one per
    second of event time, and so are the ends to look up, so one task can line them up.
    """
    newest = F.max("version").over(Window.partitionBy("id"))
    standing = events.where("version IS NOT NULL").withColumn("newest", newest).where("version = newest AND start IS NOT NULL")
    sessions = events.where("version IS NULL").unionByName(standing.drop("newest")).drop("version")
    moves = stamped.where(F.col("wm").isNull() | (F.col("ts") > F.col("wm") + delay)).groupBy("ts").agg(F.min("pt").alias("pt"))
    ends = sessions.select((F.col("end") + delay).alias("ts"), F.lit(None).cast("timestamp").alias("pt")).distinct()
    onward = Window.orderBy(F.desc("ts")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    closing = moves.unionByName(ends).withColumn("closed_at", F.min("pt").over(onward)).select((F.col("ts") - delay).alias("end"), "closed_at").distinct()
    return sessions.join(closing.where("closed_at IS NOT NULL"), "end").select("id", "start", "end", "n", "closed_at")


def stream_closed_sessions(
    spark: SparkSession, source_dir: str, work_dir: str, gap: int = 5, delay: int = 2, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Run (or resume) the sessions over reading files landed in arrival order; returns those that are over.

    Columns: id, window_start, window_end, n and closed_at. A reading covers the ``gap``
    seconds after it. A late one only counts if it touches an open session.
    """
    stamped = stamp_readings(spark, source_dir, work_dir, delay, files_per_batch, need_temp=False)
    # no watermark yet is one before all times, no place in the arrival order one after all others
    last_of_all = F.lit(1 << 62)
    clock, seq = F.coalesce(F.unix_micros("pt"), last_of_all).alias("clock"), F.coalesce("seq", last_of_all).alias("seq")
    rows = stamped.select("id", "ts", clock, seq, F.coalesce("wm", F.lit(-(1 << 62))).alias("wm"))

    def join_up(batch: DataFrame, batch_id: int) -> None:
        write_part_once(spark, session_spans(batch, gap), f"{work_dir}/spans/batch={batch_id}")

    run_available_now(rows.writeStream.foreachBatch(join_up), f"{work_dir}/_checkpoint_spans")
    spans = spark.readStream.schema(_SPANS).option("recursiveFileLookup", "true").parquet(f"{work_dir}/spans")
    events = spans.groupBy("id").transformWithStateInPandas(SessionTracker(gap), StructType.fromDDL(_EVENTS), "Append", "None")
    run_available_now(events.writeStream.format("parquet").option("path", f"{work_dir}/sessions"), f"{work_dir}/_checkpoint_sessions")
    over = closed_sessions(spark.read.schema(_EVENTS).parquet(f"{work_dir}/sessions"), spark.read.schema(STAMPED).parquet(f"{work_dir}/stamped"), delay)
    times = [F.timestamp_seconds(c).alias(name) for c, name in (("start", "window_start"), ("end", "window_end"))]
    return over.select("id", *times, "n", "closed_at")
