"""The minute report equals a replay of all readings, and a silent gateway holds minutes open."""

import random

from pyspark.sql import functions as F

from driftline.streaming.fleet import stream_fleet_minutes

FEEDS = ("gw-a", "gw-b", "gw-c")


def replay(rows):
    """Published minutes of (id, ts, temp, feed) in arrival order; row i arrives at second i // 2."""
    out = []
    for start in sorted({ts // 60 * 60 for _, ts, _, _ in rows}):
        passed = [next((i for i, r in enumerate(rows) if r[3] == f and r[1] >= start + 62), None) for f in FEEDS]
        if None not in passed:
            last = max(passed)
            counted = [r for r in rows[:last] if r[1] // 60 * 60 == start]
            if counted:
                temps = [r[2] for r in counted]
                out.append((start, len(counted), len({r[0] for r in counted}), max(temps), sum(temps) / len(temps), last // 2, rows[last][3]))
    return out


def test_report_at_every_stop(spark, tmp_path):
    rng = random.Random(3)
    rows = [(rng.choice("abcd"), 6000 + 2 * i - rng.choice([0, 0, 1, 2, 30, 70]), rng.randrange(80) / 4, rng.choice(FEEDS[: 2 if i < 150 else 3])) for i in range(400)]
    found = []
    for stop, (first, last) in enumerate([(0, 150), (150, 151), (151, 290), (290, 400)]):
        df = spark.createDataFrame([(i, *rows[i]) for i in range(first, last)], "seq long, id string, ts long, temp double, feed string")
        df.withColumn("pt", F.timestamp_seconds(F.floor(F.col("seq") / 2))).repartition(2).write.parquet(f"{tmp_path}/in/{stop}")
        report = stream_fleet_minutes(spark, f"{tmp_path}/in", f"{tmp_path}/work")
        times = {c: F.unix_seconds(c) for c in ("minute_start", "published_at")}
        assert sorted(map(tuple, report.withColumns(times).collect())) == replay(rows[:last])
        found.append(report.count())
    assert found[0] == 0 and found[-1] > 5
