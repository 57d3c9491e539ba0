"""Bucketed prefix operators equal a direct replay, whatever the data.

Rows are generated: a few keys with one hot key, times drawn from a small
range so that ties and empty buckets occur, and values with repeats and
nulls. Results are compared with a plain pandas replay of the definition.
"""

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from driftline.operators.arrival import Running, keyed_running, prior_max
from driftline.operators.windows import keyed_range_count, sessionize

ROWS = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "a", "b"]),
        st.integers(min_value=0, max_value=400),
        st.one_of(st.none(), st.integers(min_value=-5, max_value=5).map(float)),
    ),
    min_size=1,
    max_size=120,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, rows):
    data = [(i, k, t, v) for i, (k, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, k string, t long, v double").repartition(3)


@SETTINGS
@given(rows=ROWS)
def test_keyed_running_equals_replay(spark, rows):
    df = frame(spark, rows)
    out = keyed_running(
        df, ["k"], ["t", "seq"], "t",
        [Running("n", "count"), Running("mx", "max", F.col("v")), Running("first", "min", F.struct("t", "seq", "v"))],
    )
    got = {r["seq"]: (r["n"], r["mx"], r["first"]["seq"]) for r in out.collect()}
    pdf = pd.DataFrame([(i, k, t, v) for i, (k, t, v) in enumerate(rows)], columns=["seq", "k", "t", "v"])
    for key, g in pdf.sort_values(["t", "seq"]).groupby("k"):
        seen, mx = [], None
        for rec in g.itertuples():
            seen.append(rec.seq)
            if rec.v == rec.v and rec.v is not None:
                mx = rec.v if mx is None else max(mx, rec.v)
            assert got[rec.seq] == (len(seen), mx, seen[0])


@SETTINGS
@given(rows=ROWS)
def test_prior_max_equals_replay(spark, rows):
    out = prior_max(frame(spark, rows), {"wm": F.col("t")}, ["t", "seq"], "t")
    got = {r["seq"]: r["wm"] for r in out.collect()}
    order = sorted(range(len(rows)), key=lambda i: (rows[i][1], i))
    best = None
    for i in order:
        assert got[i] == best
        best = rows[i][1] if best is None else max(best, rows[i][1])


@SETTINGS
@given(rows=ROWS)
def test_range_count_and_sessions_equal_replay(spark, rows):
    df = frame(spark, rows)
    counts = {r["seq"]: r["n"] for r in keyed_range_count(df, ["k"], "t", 10).collect()}
    starts = {r["seq"]: r["session_start"] for r in sessionize(df, ["k"], "t", 5).collect()}
    for i, (k, t, _) in enumerate(rows):
        assert counts[i] == sum(1 for k2, t2, _ in rows if k2 == k and t - 10 <= t2 <= t)
    for key in {k for k, _, _ in rows}:
        times = sorted((t, i) for i, (k, t, _) in enumerate(rows) if k == key)
        start = None
        prev = None
        for t, i in times:
            if prev is None or t - prev > 5:
                start = t
            assert starts[i] == start
            prev = t


READINGS = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "a"]),
        st.integers(min_value=0, max_value=120),
        st.integers(min_value=-3, max_value=3).map(float),
    ),
    min_size=1,
    max_size=80,
)


def test_hot_key_is_spread_over_buckets(spark):
    """One key holds a third of the rows (made-up readings, one per
    millisecond); no (key, bucket) group of the running aggregate holds more
    than a few percent of that key, and results are still exact."""
    from driftline.operators.arrival import BUCKET, bucket_width, with_bucket

    n = 30_000
    df = spark.range(n).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 97).cast("string"))).alias("k"),
        (F.col("id") * 1000).alias("t"),
    )
    width, origin = bucket_width(df, "t")
    groups = with_bucket(df, "t", width, origin).groupBy("k", BUCKET).count()
    largest_hot = groups.filter("k = 'hot'").agg(F.max("count")).first()[0]
    assert largest_hot <= (n // 3) * 0.05
    out = keyed_running(df, ["k"], ["t", "seq"], "t", [Running("n", "count")])
    last_hot = out.filter("k = 'hot'").agg(F.max("n")).first()[0]
    assert last_hot == n // 3


def test_stray_times_do_not_fill_one_bucket(spark):
    """A clock that was wrong for a few of the made-up readings leaves the others
    spread over many buckets, and running results stay exact."""
    from driftline.operators.arrival import BUCKET, bucket_width, with_bucket

    n, base = 20_000, 1_700_000_000_000_000
    strays = {0: 0, 1: 7, 2: 2 * base, 3: 4 * base}
    time = F.lit(base) + F.col("id") * 1000
    for seq, t in strays.items():
        time = F.when(F.col("id") == seq, F.lit(t)).otherwise(time)
    df = spark.range(n).select(F.col("id").alias("seq"), F.lit("hot").alias("k"), time.alias("t"))
    sizes = with_bucket(df, "t", *bucket_width(df, "t")).groupBy(BUCKET).agg(F.count(F.lit(1)).alias("n"), F.min("t").alias("lo"), F.max("t").alias("hi"))
    sizes = sizes.orderBy(BUCKET).collect()
    assert max(r["n"] for r in sizes) <= 0.05 * n
    assert all(a["hi"] < b["lo"] for a, b in zip(sizes, sizes[1:]))
    out = keyed_running(df, ["k"], ["t", "seq"], "t", [Running("n", "count")])
    assert [r["n"] for r in out.where("seq < 5").orderBy("seq").collect()] == [1, 2, n - 1, n, 3]


ARRIVALS = st.lists(
    st.tuples(st.integers(min_value=0, max_value=30), st.integers(min_value=100, max_value=140)),
    min_size=1,
    max_size=60,
)


@SETTINGS
@given(rows=ARRIVALS)
def test_watermark_equals_replay(spark, rows):
    import datetime as dt

    from driftline.operators.event_time import with_watermark

    base = dt.datetime(2025, 6, 14, 8, 0, 0, tzinfo=dt.timezone.utc)
    data = [(i, "s", ts, base + dt.timedelta(seconds=pt)) for i, (pt, ts) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, id string, ts long, pt timestamp").repartition(3)
    got = {r["seq"]: r["wm"] for r in with_watermark(df, 2).collect()}
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0], i))
    best = None
    for i in order:
        assert got[i] == (None if best is None else best - 2)
        best = rows[i][1] if best is None else max(best, rows[i][1])
