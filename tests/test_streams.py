"""Streams over reading files landed in arrival order equal the batch jobs,
also when the stream is stopped and resumed between landings."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

PARTS = 3


def land(spark, folder, dest, parts):
    """Write the readings as PARTS files cut by arrival time, parts listed."""
    df = spark.read.parquet(f"{folder}/sensor_readings.parquet").withColumn("_t", F.unix_micros("pt"))
    lo, hi = df.agg(F.min("_t"), F.max("_t")).first()
    width = (hi - lo) // PARTS + 1
    for p in parts:
        df.filter(F.floor((F.col("_t") - lo) / width) == p).drop("_t").coalesce(1).write.mode("overwrite").parquet(
            f"{dest}/part={p}"
        )
        for root, _, names in os.walk(f"{dest}/part={p}"):
            for n in names:
                os.utime(os.path.join(root, n), (1_700_000_000 + 10 * p, 1_700_000_000 + 10 * p))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_arrival_window_stream_equals_batch(spark, request, which):
    from driftline.plans.readings import slide_proc_count, tumble_proc_count
    from driftline.streaming.window_stream import arrival_window_counts_stream

    folder = request.getfixturevalue(which)
    dest = tempfile.mkdtemp(dir="/tmp")
    tumble, slide = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    land(spark, folder, dest, [0])
    arrival_window_counts_stream(spark, dest, tumble, 10)
    arrival_window_counts_stream(spark, dest, slide, 15, 5)
    land(spark, folder, dest, range(1, PARTS))
    got = sorted(map(tuple, arrival_window_counts_stream(spark, dest, tumble, 10).collect()))
    assert got == sorted(map(tuple, tumble_proc_count(spark, folder).collect()))
    got = sorted(map(tuple, arrival_window_counts_stream(spark, dest, slide, 15, 5).collect()))
    assert got == sorted(map(tuple, slide_proc_count(spark, folder).collect()))


def test_bounded_redelivery_state_gives_the_same_messages(spark, small):
    from driftline.plans.queue import dedup_redelivered_messages

    exact = sorted(map(tuple, dedup_redelivered_messages(spark, small).collect()))
    bounded = sorted(map(tuple, dedup_redelivered_messages(spark, small, redelivery_bound="1 hour").collect()))
    assert bounded == exact


@pytest.mark.parametrize("which", ["small", "odd"])
def test_late_window_stream_equals_batch_across_restarts(spark, request, which):
    from driftline.plans.event_time import allowed_lateness_tumble, late_rows_side_output
    from driftline.streaming.window_stream import late_window_stream

    folder = request.getfixturevalue(which)
    dest, work = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    for p in range(PARTS):
        land(spark, folder, dest, [p])
        totals, late = late_window_stream(spark, dest, work)
    assert sorted(map(tuple, totals.collect())) == sorted(map(tuple, allowed_lateness_tumble(spark, folder).collect()))
    assert sorted(map(tuple, late.collect())) == sorted(map(tuple, late_rows_side_output(spark, folder).collect()))
    assert late.count() > 0


def test_many_landed_files_take_one_micro_batch(spark, tmp_path):
    from driftline.streaming.window_stream import late_window_stream, sliding_max_stream
    from tests.landing import land_readings

    for i in range(4):
        land_readings(spark, f"{tmp_path}/in/{i}", [("a", 100 + 10 * i + k, 20.0) for k in range(10)], 10 * i)
    assert sliding_max_stream(spark, f"{tmp_path}/in", f"{tmp_path}/max", size=5).count() == 8
    assert late_window_stream(spark, f"{tmp_path}/in", f"{tmp_path}/late")[0].count() == 8
    for job in ("max", "late"):
        assert os.listdir(tmp_path / job / "stamped") == ["batch=0"]
