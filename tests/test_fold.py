"""Running folds with a user's combiner equal a row-by-row fold."""

import random
from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.sql import functions as F
from driftline.plans.readings import largest_climb_so_far

PRIME = 1_000_003


def follow(earlier, later):
    """Joins digits in order, so swapping two rows changes the result."""
    return {"digits": (earlier["digits"] * later["scale"] + later["digits"]) % PRIME, "scale": earlier["scale"] * later["scale"] % PRIME}


@contextmanager
def arrow_rows(spark, n):
    """Hand rows to Python in batches of n, so that groups go on over batches."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, n)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def readings(spark, folder, rows):
    """Made-up readings (id, pt in seconds, temp) as a table in folder."""
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "seq long, id string, s double, temp double")
    df = df.select("seq", "id", F.col("s").cast("long").alias("ts"), "temp", F.timestamp_micros((F.col("s") * 1_000_000).cast("long")).alias("pt"), F.lit("gw-a").alias("feed"))
    df.write.parquet(f"{folder}/sensor_readings.parquet")
    return str(folder)


def test_largest_climb_by_hand(spark, tmp_path):
    temps = [20.0, 15.0, 22.0, 10.0, 16.0]
    folder = readings(spark, tmp_path, [("a", 10.0 + i, t) for i, t in enumerate(temps)] + [("b", 11.0, -3.0), (None, 12.0, 1.0), ("b", 13.0, 0.0)])
    got = {r["seq"]: r["climb"] for r in largest_climb_so_far(spark, folder).collect()}
    assert got == {0: 0.0, 1: 0.0, 2: 7.0, 3: 7.0, 4: 7.0, 5: 0.0, 7: 3.0}
