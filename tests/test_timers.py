"""Timers fire once each, up to the last arrival, wherever the stream stops."""

import random

from pyspark.sql import functions as F

from driftline.streaming.timers import stream_timer_echo


def test_timers_at_every_stop(spark, tmp_path):
    rng = random.Random(5)
    # made-up arrivals in microseconds; many fall into the same millisecond
    rows = [(0, "a", 0), (1, "a", 999), (2, "b", 1_999_999), (3, "b", 2_000_000)]
    rows += [(i, rng.choice("abc"), 2_000_000 + i * 20_000 + rng.randrange(1500)) for i in range(4, 300)]
    rows = [(seq, i, us + 1_000_000_000) for seq, i, us in rows]
    for stop, (first, last) in enumerate([(0, 3), (3, 4), (4, 200), (200, 300)]):
        df = spark.createDataFrame(rows[first:last], "seq long, id string, us long")
        df = df.select("seq", "id", F.lit(0).cast("long").alias("ts"), F.lit(1.0).alias("temp"), F.timestamp_micros("us").alias("pt"), F.lit("gw-a").alias("feed"))
        df.coalesce(1).write.parquet(f"{tmp_path}/in/{stop}")
        out = stream_timer_echo(spark, f"{tmp_path}/in", f"{tmp_path}/work")
        got = sorted((r["kind"], r["seq"] or 0, r["id"], r["us"]) for r in out.withColumn("us", F.unix_micros("at")).collect())
        timers = {(i, us // 1000 + 2000) for _, i, us in rows[:last]}
        now = rows[last - 1][2] // 1000
        want = [("row", seq, i, us) for seq, i, us in rows[:last]] + [("timer", 0, i, ms * 1000) for i, ms in timers if ms <= now]
        assert got == sorted(want)
