"""Sessions announced by the stream equal a replay of all readings, at every stop."""

import datetime as dt
import random

from pyspark.sql import functions as F

from driftline.streaming.sessions import session_spans, stream_closed_sessions
from tests.landing import land_readings


def replay(rows, gap, delay):
    """(id, start, end, n, closed_at) of (id, ts, temp) in arrival order."""
    highest, sessions = None, []
    for sensor, ts, _ in rows:
        wm = float("-inf") if highest is None else highest - delay
        touched = [s for s in sessions if s[0] == sensor and s[2] > wm and s[1] <= ts + gap and s[2] >= ts]
        if touched or ts + gap > wm:
            sessions = [s for s in sessions if s not in touched]
            sessions.append((sensor, min([ts, *(s[1] for s in touched)]), max([ts + gap, *(s[2] for s in touched)]), 1 + sum(s[3] for s in touched)))
        highest = ts if highest is None else max(highest, ts)
    out = []
    for sensor, start, end, n in sessions:
        closing = next((i // 2 for i, row in enumerate(rows) if row[1] >= end + delay), None)
        if closing is not None:
            out.append((sensor, *(dt.datetime.fromtimestamp(t, dt.UTC).replace(tzinfo=None) for t in (start, end)), n, dt.datetime.fromtimestamp(closing, dt.UTC).replace(tzinfo=None)))
    return sorted(out)


def test_sessions_at_every_stop(spark, tmp_path):
    rng = random.Random(7)
    rows = [("a", ts, 0.0) for ts in (100, 107, 104, 120)]
    rows += [(rng.choice("abcdddd") if i < 200 else "d", 125 + i - rng.choice([0, 0, 0, 2, 5, 8, 20]), 0.0) for i in range(280)]
    for stop, (a, b) in enumerate([(0, 4), (4, 150), (150, 151), (151, len(rows))]):
        land_readings(spark, f"{tmp_path}/in/{stop}", rows[a:b], a)
        got = sorted(map(tuple, stream_closed_sessions(spark, f"{tmp_path}/in", f"{tmp_path}/work").collect()))
        assert got == replay(rows[:b], 5, 2)
    assert len(got) > 40 and max(r[3] for r in got) > 5


def test_steady_readings_make_few_spans(spark):
    """A sensor that keeps sending gives the keyed state a row per stretch of arrivals, not one per reading."""
    ts = F.col("clock").cast("bigint").alias("ts")
    readings = spark.range(20000).withColumnRenamed("id", "clock").select(F.lit("a").alias("id"), ts, "clock", F.col("clock").alias("seq"), (ts - 3).alias("wm"))
    spans = session_spans(readings, 5).collect()
    assert len(spans) < 100
    assert sum(s["n"] for s in spans) == 20000 and (min(s["first"] for s in spans), max(s["last"] for s in spans)) == (0, 19999)
