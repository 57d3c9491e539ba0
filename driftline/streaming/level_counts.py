"""How many sensors stand at each lowest temperature, kept from a changelog that takes values back.

Two keyed operators in one stream. The first holds each sensor's lowest temperature and
emits its changelog: the old one is withdrawn, the new one added. The second never sees a
reading: per temperature it adds up what the changelog adds and withdraws.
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

_CHANGES = "clock bigint, seq bigint, min_temp double, change bigint"
_COUNTS = "seq bigint, min_temp double, sensors bigint"


class LowestTempChanges(StatefulProcessor):
    """Per sensor: each new lowest temperature as a withdrawal of the old one and an addition."""

    def __init__(self) -> None:
        self.schema = StructType.fromDDL("temp double")

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.lowest = handle.getValueState("lowest", self.schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values(["clock", "seq"], kind="stable")
        held = self.lowest.get()[0] if self.lowest.exists() else np.inf
        temps = pdf["temp"].to_numpy()
        before = np.minimum.accumulate(np.append(held, temps))[:-1]
        new = pdf.loc[temps < before, ["clock", "seq", "temp"]].rename(columns={"temp": "min_temp"})
        if len(new):
            self.lowest.update((float(new["min_temp"].iloc[-1]),))
            gone = new.assign(min_temp=before[temps < before], change=-1)
            yield pd.concat([new.assign(change=1), gone[gone["min_temp"] < np.inf]])

    def close(self) -> None:
        pass


class LevelCounter(StatefulProcessor):
    """Per temperature: the number of sensors there after each change."""

    def __init__(self) -> None:
        self.schema = StructType.fromDDL("n bigint")

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.sensors = handle.getValueState("sensors", self.schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values(["clock", "seq"], kind="stable")
        n = pdf["change"].cumsum().to_numpy() + (self.sensors.get()[0] if self.sensors.exists() else 0)
        self.sensors.update((int(n[-1]),))
        yield pd.DataFrame({"seq": pdf["seq"].to_numpy(), "min_temp": float(key[0]), "sensors": n})

    def close(self) -> None:
        pass


def stream_sensors_per_lowest_temp(spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Run (or resume) the counts over reading files landed in arrival order; returns all changed counts so far."""
    configure(spark)
    use_rocksdb_state(spark)
    # adding zero makes -0.0 and 0.0 one level
    readings = readings_stream(spark, source_dir, files_per_batch).where("temp IS NOT NULL")
    readings = readings.select("id", F.unix_micros("pt").alias("clock"), "seq", (F.col("temp") + 0.0).alias("temp"))
    changes = readings.groupBy("id").transformWithStateInPandas(LowestTempChanges(), StructType.fromDDL(_CHANGES), "Append", "None")
    counts = changes.groupBy("min_temp").transformWithStateInPandas(LevelCounter(), StructType.fromDDL(_COUNTS), "Append", "None")
    run_available_now(counts.writeStream.format("parquet").option("path", f"{work_dir}/out").outputMode("append"), f"{work_dir}/_checkpoint")
    return spark.read.schema(_COUNTS).parquet(f"{work_dir}/out")
