"""A live log of sensor outages: when a sensor fell silent, for how long it had been up, when it came back.

Keyed state holds the current spell of each sensor: its first and last reading and
their number. Every micro-batch in which a sensor sends appends its spell as it
stands, and each outage that a reading ended. No timer is needed: the latest spells
also tell the time, since the newest reading of all sensors is one of theirs. So
whoever reads the log sees every silence that has lasted too long by then, exact to the
unit of the clock, wherever the stream was cut or stopped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from driftline.session import configure
from driftline.streaming.keyed_state import FILES_PER_BATCH, readings_stream
from driftline.streaming.runner import run_available_now, use_rocksdb_state

_SPELL = "up_since bigint, last_seen bigint, n bigint"
_EVENTS = f"id string, {_SPELL}, back_at bigint"


class SpellTracker(StatefulProcessor):
    """Per sensor the spell without an outage that its last reading belongs to."""

    def __init__(self, limit: int):
        self.limit = limit
        self.schema = StructType.fromDDL(_SPELL)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.spell = handle.getValueState("spell", self.schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        # only the clocks of a busy sensor are gathered, at eight bytes each
        clocks = np.sort(np.concatenate([frame["clock"].to_numpy(np.int64) for frame in rows]))
        before = 0
        if self.spell.exists():
            up_since, last_seen, before = self.spell.get()
            # the held spell stands in front as one reading, which counts as all of its own
            clocks = np.append(last_seen, clocks)
        ends = np.append(np.flatnonzero(np.diff(clocks) > self.limit), len(clocks) - 1)
        firsts = np.append(0, ends[:-1] + 1)
        since, n = clocks[firsts], ends - firsts + 1
        if before:
            since[0], n[0] = up_since, n[0] + before - 1
        self.spell.update((int(since[-1]), int(clocks[-1]), int(n[-1])))
        back_at = pd.array([*clocks[firsts[1:]].tolist(), None], dtype="Int64")
        yield pd.DataFrame({"id": [key[0]] * len(ends), "up_since": since, "last_seen": clocks[ends], "n": n, "back_at": back_at})

    def close(self) -> None:
        pass


def outages(events: DataFrame, limit: int) -> DataFrame:
    """The outages that the appended spells tell of: id, up_since, last_seen, n, back_at.

    A silence that goes on has no back_at; it is an outage once some sensor has sent
    more than ``limit`` later.
    """
    latest = events.where("back_at IS NULL").groupBy("id").agg(F.max(F.struct("last_seen", "n", "up_since")).alias("s"))
    # one number: the newest reading of all
    now = latest.agg(F.max("s.last_seen").alias("now"))
    silent = latest.join(F.broadcast(now), F.col("now") > F.col("s.last_seen") + limit)
    silent = silent.select("id", "s.up_since", "s.last_seen", "s.n", F.lit(None).cast("bigint").alias("back_at"))
    return events.where("back_at IS NOT NULL").unionByName(silent)


def stream_sensor_outages(
    spark: SparkSession, source_dir: str, work_dir: str, seconds: int = 5, milliseconds: bool = False, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Run (or resume) the outage log over reading files landed in arrival order; returns the log so far.

    The clock is the arrival time in microseconds, or cut down to whole milliseconds.
    """
    configure(spark)
    use_rocksdb_state(spark)
    limit, clock, as_time = seconds * 1_000_000, F.unix_micros, F.timestamp_micros
    if milliseconds:
        limit, clock, as_time = seconds * 1000, F.unix_millis, F.timestamp_millis
    clocks = readings_stream(spark, source_dir, files_per_batch).select("id", clock("pt").alias("clock"))
    events = clocks.groupBy("id").transformWithStateInPandas(SpellTracker(limit), StructType.fromDDL(_EVENTS), "Append", "None")
    run_available_now(events.writeStream.format("parquet").option("path", f"{work_dir}/out").outputMode("append"), f"{work_dir}/_checkpoint")
    log = outages(spark.read.schema(_EVENTS).parquet(f"{work_dir}/out"), limit)
    return log.select("id", *(as_time(c).alias(c) for c in ("up_since", "last_seen")), "n", as_time("back_at").alias("back_at"))
