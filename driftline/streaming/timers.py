"""Callbacks a fixed time after each reading, with any number of timers per sensor at once.

A sensor's pending callbacks lie in keyed state, and one timer of Spark's stands for the next of
them, so a busy sensor costs one call per micro-batch. Timers run on the arrival clock, which the readings themselves move on, so the stream ends
when its input does. Those that the clock has not reached by then stay in the checkpoint
and fire in a later run. Timers of a sensor for the same millisecond are one timer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from driftline.session import configure
from driftline.streaming.keyed_state import FILES_PER_BATCH, readings_stream
from driftline.streaming.runner import run_available_now, use_rocksdb_state

_EVENTS = "kind string, seq bigint, id string, at timestamp"


class TimerEcho(StatefulProcessor):
    """Passes readings through and calls back ``delay_ms`` after each."""

    def __init__(self, delay_ms: int):
        self.delay_ms = delay_ms
        self.schema = StructType.fromDDL("at bigint")

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pending = handle.getListState("pending", self.schema)

    def _wait_for(self, at: int) -> None:
        # the watermark stays a millisecond behind the last arrival, and so does the timer
        self.handle.registerTimer(at - 1)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        at = [self._pending()]
        for frame in rows:
            arrived = frame["pt"].astype("datetime64[us]")
            at.append(np.unique(arrived.astype("int64") // 1000) + self.delay_ms)
            yield pd.DataFrame({"kind": "row", "seq": frame["seq"], "id": key[0], "at": arrived})
        # the sensor's own last reading has moved the clock on to its arrival
        pending = np.unique(np.concatenate(at))
        yield from self._call_back(key, pending, int(pending[-1]) - self.delay_ms)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._call_back(key, self._pending(), timerValues.getCurrentWatermarkInMs() + 1)

    def _pending(self) -> np.ndarray:
        return np.array([row[0] for row in self.pending.get()] if self.pending.exists() else [], dtype=np.int64)

    def _call_back(self, key, pending: np.ndarray, clock: int) -> Iterator[pd.DataFrame]:
        """Fire what the clock has reached; only the rest, no more than a delay's worth, stays in state."""
        due, later = pending[pending <= clock], pending[pending > clock]
        self.pending.clear()
        if len(later):
            self.pending.put([(int(t),) for t in later])
            self._wait_for(int(later[0]))
        if len(due):
            yield pd.DataFrame({"kind": "timer", "seq": pd.array([None] * len(due), dtype="Int64"), "id": key[0], "at": pd.to_datetime(due, unit="ms")})

    def close(self) -> None:
        pass


def stream_timer_echo(
    spark: SparkSession, source_dir: str, work_dir: str, delay_ms: int = 2000, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Run (or resume) over reading files landed in arrival order; returns all rows and fired timers so far."""
    configure(spark)
    use_rocksdb_state(spark)
    readings = readings_stream(spark, source_dir, files_per_batch).select("id", "seq", "pt").withWatermark("pt", "1 millisecond")
    events = readings.groupBy("id").transformWithStateInPandas(TimerEcho(delay_ms), StructType.fromDDL(_EVENTS), "Append", "EventTime")
    run_available_now(events.writeStream.format("parquet").option("path", f"{work_dir}/out"), f"{work_dir}/_checkpoint")
    return spark.read.schema(_EVENTS).parquet(f"{work_dir}/out")
