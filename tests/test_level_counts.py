"""Counts kept from the changelog equal a recount of all readings, at every stop."""

import random
from collections import Counter

from pyspark.sql import functions as F

from driftline.streaming.level_counts import stream_sensors_per_lowest_temp


def recount(rows):
    """Changed counts after each reading (id, temp), all counted anew."""
    out, level = [], {}
    for seq, (sensor, temp) in enumerate(rows):
        before = Counter(level.values())
        level[sensor] = min(level.get(sensor, temp), temp)
        after = Counter(level.values())
        out += [(seq, t, after[t]) for t in {*before, *after} if before[t] != after[t]]
    return sorted(out)


def test_counts_at_every_stop(spark, tmp_path):
    rng = random.Random(9)
    rows = [("a", 20.0), ("b", 20.0), ("a", 15.0), ("c", 0.0), ("d", -0.0)]
    rows += [(f"s{rng.randrange(12)}", rng.randrange(-8, 40) / 2) for _ in range(300)]
    for stop, (a, b) in enumerate([(0, 3), (3, 160), (160, len(rows))]):
        df = spark.createDataFrame([(i, *rows[i]) for i in range(a, b)], "seq long, id string, temp double")
        # several readings share an arrival time, so their order is that of seq
        df = df.select("seq", "id", F.lit(0).cast("long").alias("ts"), "temp", F.timestamp_micros(F.floor(F.col("seq") / 3)).alias("pt"), F.lit("gw-a").alias("feed"))
        df.repartition(3).write.parquet(f"{tmp_path}/in/{stop}")
        got = stream_sensors_per_lowest_temp(spark, f"{tmp_path}/in", f"{tmp_path}/work").collect()
        assert sorted(map(tuple, got)) == recount(rows[:b])
