"""The outage log equals a replay of all readings, wherever the stream stops."""

import random

import pytest
from pyspark.sql import functions as F

from driftline.streaming.outages import stream_sensor_outages


def replay(rows, limit):
    """Outages of (id, clock) rows, one sensor at a time."""
    now, found = max(clock for _, clock in rows), []
    for sensor in {r[0] for r in rows}:
        clocks = sorted(clock for s, clock in rows if s == sensor)
        start = 0
        for i, clock in enumerate(clocks):
            following = clocks[i + 1] if i + 1 < len(clocks) else None
            if (following or now) > clock + limit:
                found.append((sensor, clocks[start], clock, i + 1 - start, following))
                start = i + 1
    return sorted(found, key=repr)


def land(spark, rows, folder):
    """Made-up readings as a landed file."""
    df = spark.createDataFrame([(i, s, c) for i, (s, c) in enumerate(rows)], "seq long, id string, us long")
    df = df.select("seq", "id", F.lit(0).cast("long").alias("ts"), F.lit(None).cast("double").alias("temp"), F.timestamp_micros("us").alias("pt"), F.lit("gw-a").alias("feed"))
    df.coalesce(1).write.parquet(folder)


@pytest.mark.parametrize("milliseconds", [False, True])
def test_log_at_every_stop(spark, tmp_path, milliseconds):
    rng = random.Random(4)
    rows = [("a", 0), ("a", 5_000_000), ("a", 10_000_001), ("b", 100), ("b", 5_000_900)]
    rows += [(rng.choice(["a", "b", "busy", "busy", "gone"]) if i < 150 else "busy", i * 250_000 + rng.randrange(250_000)) for i in range(60, 250)]
    rows.sort(key=lambda r: r[1])
    unit = 1000 if milliseconds else 1
    for stop, (a, b) in enumerate([(0, 3), (3, 90), (90, 91), (91, len(rows))]):
        land(spark, rows[a:b], f"{tmp_path}/in/{stop}")
        log = stream_sensor_outages(spark, f"{tmp_path}/in", f"{tmp_path}/work", milliseconds=milliseconds)
        columns = [F.unix_micros(c).alias(c) if c in ("up_since", "last_seen", "back_at") else c for c in log.columns]
        got = sorted((tuple(r) for r in log.select(*columns).collect()), key=repr)
        seen = [(s, c // unit) for s, c in rows[:b]]
        want = [(s, u * unit, last * unit, n, back and back * unit) for s, u, last, n, back in replay(seen, 5_000_000 // unit)]
        assert got == sorted(want, key=repr)
    assert any(r[4] is None for r in got) and any(r[4] for r in got)
