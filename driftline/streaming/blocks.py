"""Averages of consecutive readings per sensor, kept across micro-batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

BLOCK_OUT = StructType(
    [
        StructField("id", StringType()),
        StructField("block_no", LongType()),
        StructField("first_arrived", TimestampType()),
        StructField("last_arrived", TimestampType()),
        StructField("min_temp", DoubleType()),
        StructField("max_temp", DoubleType()),
        StructField("avg_temp", DoubleType()),
    ]
)


class BlockAverages(StatefulProcessor):
    """Per sensor: the number of blocks emitted and the readings of the open one."""

    def __init__(self, size: int, order: list[str]):
        self.size = size
        self.order = order

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.blocks = handle.getValueState("blocks", StructType([StructField("n", LongType())]))
        self.open = handle.getListState("open", StructType([StructField("clock", LongType()), StructField("temp", DoubleType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values(self.order, kind="stable")
        first = self.blocks.get()[0] if self.blocks.exists() else 0
        held = list(self.open.get()) if self.open.exists() else []
        clocks = np.concatenate([np.array([h[0] for h in held], dtype=np.int64), pdf["clock"].to_numpy(np.int64)])
        temps = np.concatenate([np.array([h[1] for h in held], dtype=np.float64), pdf["temp"].to_numpy(np.float64)])
        full = len(clocks) // self.size
        done = full * self.size
        self.blocks.update((int(first + full),))
        if done < len(clocks):
            self.open.put(list(zip(clocks[done:].tolist(), temps[done:].tolist())))
        elif held:
            self.open.clear()
        if full:
            at, temp = clocks[:done].reshape(full, -1), temps[:done].reshape(full, -1)
            yield pd.DataFrame(
                {
                    "id": pd.Series([key[0]] * full, dtype="object"),
                    "block_no": np.arange(first, first + full),
                    "first_arrived": pd.to_datetime(at[:, 0], unit="us"),
                    "last_arrived": pd.to_datetime(at[:, -1], unit="us"),
                    "min_temp": temp.min(axis=1),
                    "max_temp": temp.max(axis=1),
                    "avg_temp": temp.mean(axis=1),
                }
            )

    def close(self) -> None:
        pass


def block_averages(readings: DataFrame, order: list[str], size: int = 5) -> DataFrame:
    """One row for every ``size`` consecutive readings of a sensor.

    readings is a stream with id, temp, ``clock`` (arrival in µs) and the columns of
    ``order``, the arrival order; micro-batches must follow it. Readings of an unfinished
    block wait in the state store, also while the stream is stopped.
    """
    return readings.groupBy("id").transformWithStateInPandas(BlockAverages(size, order), BLOCK_OUT, "Append", "None")
