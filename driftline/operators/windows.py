"""Sessions, bounded range counts and count windows per key.

All of them avoid ``Window.partitionBy(key)`` over a key's whole history, so
a hot key is spread over arrival buckets like everything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.operators.arrival import BUCKET, Running, bucket_width, keyed_running, time_cell


def sessionize(
    df: DataFrame, keys: list[str], t_col: str, gap: int, tiebreak: list[str] | None = None,
    out: str = "session_start", bounds: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: the time of the first row of the row's session.

    Rows of a key sorted by ``t_col`` (an integer time) form sessions; a new
    session starts when the gap to the previous row's time exceeds ``gap``,
    so rows exactly ``gap`` apart share one. Two bucketed prefix passes: the
    previous time is the maximum over earlier rows, and the session start is
    the running maximum of the times that start a session.
    """
    tiebreak = tiebreak or ["seq"]
    order = [t_col, *tiebreak]
    # both passes bucket the same times: take the statistics once, from the input
    bounds = bounds if bounds is not None else df.select(t_col)
    d = keyed_running(df, keys, order, t_col, [Running("_prev_t", "max", F.col(t_col))], inclusive=False,
                      bounds=bounds)
    d = d.withColumn(
        "_starts", F.when(F.col("_prev_t").isNull() | (F.col(t_col) - F.col("_prev_t") > gap), F.col(t_col))
    )
    d = keyed_running(d, keys, order, t_col, [Running(out, "max", F.col("_starts"))], inclusive=True,
                      bounds=bounds)
    return d.drop("_prev_t", "_starts")


def keyed_range_count(df: DataFrame, keys: list[str], t_col: str, width: int, out: str = "n") -> DataFrame:
    """Add ``out``: rows of the same key with time in ``[t - width, t]``.

    Rows are cut into time buckets at least ``width`` wide; rows near the end
    of a bucket are copied into the next one as halo rows, so every frame is
    complete inside one (key, bucket) group. Halo rows are removed afterwards.

    The count is that of all rows up to ``t`` less that of those before ``t - width``:
    both only grow along the group, so a busy key costs no more per row than others.
    """
    bw, origin = bucket_width(df, t_col, minimum=width)
    d = df.withColumn(BUCKET, time_cell(t_col, bw, origin)).withColumn("_halo", F.lit(False))
    next_start = (F.col(BUCKET) + 1) * F.lit(bw) + F.lit(origin)
    halo = (
        d.filter(F.col(t_col) >= next_start - F.lit(width))
        .withColumn(BUCKET, F.col(BUCKET) + 1)
        .withColumn("_halo", F.lit(True))
    )
    sorted_ = Window.partitionBy(*keys, BUCKET).orderBy(t_col)
    up_to, before = (F.count(F.lit(1)).over(sorted_.rangeBetween(Window.unboundedPreceding, end)) for end in (0, -width - 1))
    both = d.unionByName(halo).withColumn(out, up_to - before)
    return both.filter(~F.col("_halo")).drop(BUCKET, "_halo")


def arrival_number(
    df: DataFrame, keys: list[str], order: list[str], time_col: str, out: str = "k"
) -> DataFrame:
    """Add ``out``: 1-based position of the row in its key's arrival order."""
    return keyed_running(df, keys, order, time_col, [Running(out, "count")], inclusive=True)


def first_by(order: list[str], value: str) -> Column:
    """Aggregate: ``value`` of the earliest row in ``order``."""
    return F.min(F.struct(*order, F.col(value).alias("_v")))["_v"]
