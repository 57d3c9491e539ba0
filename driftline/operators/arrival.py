"""Prefix computations over an arrival order, split into time buckets.

Many results depend on what arrived *before* a row: a watermark is the highest
event time among earlier arrivals of any key, a running total is the count of
a key's earlier rows. A plain ``Window.orderBy`` over the whole input would run
on a single task, and ``Window.partitionBy(key)`` puts a hot key (one sensor
can hold a third of all rows) on one task. Instead the order column is cut into
buckets of arrival time:

1. every (key, bucket) is summarised by a partial aggregate (map-side combined),
2. the small table of summaries gets a prefix over earlier buckets per key,
3. that carry-in is joined back and finished with a window inside each
   (key, bucket) group.

Only associative aggregates are used (count, sum, max, min, and max/min over
structs for arg-max, first and last), so the split changes nothing in the
result. The bucket width is derived from the data so that the number of
buckets is bounded (the carry table for a global prefix is therefore safe to
broadcast) and each bucket holds a bounded number of rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"

# Target rows per bucket, lower bound of buckets per job and the upper bound
# that keeps a global carry table small enough to broadcast.
TARGET_ROWS_PER_BUCKET = 200_000
MIN_BUCKETS = 64
MAX_BUCKETS = 1 << 20


def bucket_width(df: DataFrame, time_col: str, minimum: int = 1) -> tuple[int, int]:
    """Width of a bucket of ``time_col`` (an integer column) and its origin.

    One small aggregate job returns three numbers; the width is chosen so that
    the times between the 1st and the 99th percentile fill at least
    ``MIN_BUCKETS`` buckets of about ``TARGET_ROWS_PER_BUCKET`` rows. A few
    stray times, however far away, therefore don't widen the buckets. ``df``
    may be any superset of the rows to be bucketed (e.g. a one-column scan of
    the source table): results are the same for every width and origin.
    """
    middle = F.percentile_approx(F.col(time_col).cast("bigint"), F.array(F.lit(0.01), F.lit(0.99)), F.lit(1000))
    row = df.agg(middle.alias("middle"), F.count(F.lit(1)).alias("n")).first()
    if row["middle"] is None:
        return max(minimum, 1), 0
    lo, hi = row["middle"]
    buckets = min(MAX_BUCKETS // 2, max(MIN_BUCKETS, math.ceil(row["n"] / TARGET_ROWS_PER_BUCKET)))
    width = max(minimum, 1, math.ceil((hi - lo + 1) / buckets))
    return width, lo


def time_cell(time_col: str, width: int, origin: int) -> Column:
    """Number of the cell of ``width`` that holds the time, counted from
    ``origin``; negative before it."""
    since = f"(CAST(`{time_col}` AS BIGINT) - {int(origin)})"
    return F.expr(f"({since} - pmod({since}, {int(width)})) div {int(width)}")


def with_bucket(df: DataFrame, time_col: str, width: int, origin: int) -> DataFrame:
    """Add the bucket number, which never falls as the time rises.

    Each cell is a bucket, except far from the origin: there, buckets double in
    width, so that there are never more than about ``MAX_BUCKETS`` of them.
    """
    cell = time_cell(time_col, width, origin)
    first, last = -(MAX_BUCKETS // 4), 3 * (MAX_BUCKETS // 4)
    # the length of a binary number is its base-2 logarithm, rounded, and exact
    bucket = (
        F.when(cell < first, first - F.length(F.bin(first - cell)))
        .when(cell >= last, last + F.length(F.bin(cell - last + 1)))
        .otherwise(cell)
    )
    return df.withColumn(BUCKET, bucket.cast("bigint"))


def prior_max(
    df: DataFrame,
    values: dict[str, Column],
    order: list[str],
    time_col: str,
    inclusive: bool = False,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Add, per row, the maximum of each value over all rows earlier in ``order``.

    ``order`` must be a total order whose first column is ``time_col`` (an
    integer time, e.g. microseconds of arrival). With ``inclusive`` the row's
    own value counts too. Nulls are ignored; with no earlier value the result
    is null. ``bounds`` (with column ``time_col``) can supply the bucket
    statistics from a cheaper superset of the rows.
    """
    width, origin = bucket_width(df if bounds is None else bounds, time_col)
    tmp = {name: f"_v_{name}" for name in values}
    base = with_bucket(df, time_col, width, origin)
    for name, expr in values.items():
        base = base.withColumn(tmp[name], expr)

    summary = base.groupBy(BUCKET).agg(*[F.max(tmp[n]).alias(f"_m_{n}") for n in values])
    # One row per non-empty bucket, about MAX_BUCKETS rows at most: a single-task
    # prefix over it is cheap and the result is small enough to broadcast.
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        BUCKET, *[F.max(f"_m_{n}").over(before).alias(f"_c_{n}") for n in values]
    )
    joined = base.join(F.broadcast(carry), BUCKET, "left")

    end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    out = joined
    for n in values:
        out = out.withColumn(n, F.greatest(F.col(f"_c_{n}"), F.max(tmp[n]).over(within)))
    return out.drop(BUCKET, *tmp.values(), *[f"_c_{n}" for n in values])


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` is count, sum, max or min over ``expr``.

    ``count`` with ``expr=None`` counts rows. ``max``/``min`` accept structs,
    which gives arg-max (``max(struct(value, ...))``), first (``min`` of a
    struct led by the order) and last (``max`` of it).
    """

    name: str
    kind: str
    expr: Column | None = None


_MERGE = {"count": F.sum, "sum": F.sum, "max": F.max, "min": F.min}


def _summary(r: Running, col: str) -> Column:
    if r.kind == "count":
        return F.count(F.col(col) if r.expr is not None else F.lit(1))
    return {"sum": F.sum, "max": F.max, "min": F.min}[r.kind](col)


def _combine(r: Running, carry: Column, within: Column) -> Column:
    if r.kind in ("count", "sum"):
        if r.kind == "count":
            return F.coalesce(carry, F.lit(0)) + F.coalesce(within, F.lit(0))
        return F.when(carry.isNull(), within).when(within.isNull(), carry).otherwise(carry + within)
    if r.kind == "max":
        return F.greatest(carry, within)
    return F.least(carry, within)


def keyed_running(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    time_col: str,
    aggs: list[Running],
    inclusive: bool = True,
    ties: bool = False,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates per key over the order ``order``.

    ``keys`` must be non-null. With ``inclusive`` the row itself is included
    (frame up to the current row), otherwise only earlier rows. With ``ties``
    the frame is a RANGE frame on the single column ``order[0]``, so rows with
    equal order values share one result (SQL's default frame). ``bounds``
    (with column ``time_col``) can supply the bucket statistics from a cheaper
    superset of the rows.
    """
    width, origin = bucket_width(df if bounds is None else bounds, time_col)
    base = with_bucket(df, time_col, width, origin)
    tmp = {r.name: f"_v_{r.name}" for r in aggs}
    for r in aggs:
        base = base.withColumn(tmp[r.name], r.expr if r.expr is not None else F.lit(1))

    group = [*keys, BUCKET]
    summary = base.groupBy(*group).agg(*[_summary(r, tmp[r.name]).alias(f"_s_{r.name}") for r in aggs])
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *group, *[_MERGE[r.kind](f"_s_{r.name}").over(before).alias(f"_c_{r.name}") for r in aggs]
    )
    # Both sides are clustered on (keys, bucket); the window below reuses that
    # partitioning, so the input is shuffled once.
    joined = base.join(carry, group, "left")

    if ties:
        w = Window.partitionBy(*group).orderBy(order[0])
        frame = w.rangeBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    else:
        w = Window.partitionBy(*group).orderBy(*order)
        frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    out = joined
    for r in aggs:
        if r.kind == "count":
            within = F.count(F.col(tmp[r.name]) if r.expr is not None else F.lit(1)).over(frame)
        else:
            within = {"sum": F.sum, "max": F.max, "min": F.min}[r.kind](tmp[r.name]).over(frame)
        out = out.withColumn(r.name, _combine(r, F.col(f"_c_{r.name}"), within))
    return out.drop(BUCKET, *tmp.values(), *[f"_c_{r.name}" for r in aggs])


def micros(col: str | Column) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)
