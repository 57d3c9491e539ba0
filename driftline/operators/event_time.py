"""Event time, watermarks, window assignment and lateness classes.

The watermark seen by a row is the highest event time among *strictly
earlier arrivals of any key*, minus a fixed delay. It is a prefix maximum over
the arrival order and is computed with ``arrival.prior_max`` so that no step
puts the whole input on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.operators.arrival import micros, prior_max

ON_TIME = "on_time"
LATE_ACCEPTED = "late_accepted"
TOO_LATE = "too_late"


def with_watermark(
    df: DataFrame,
    delay: int = 2,
    ts_col: str = "ts",
    arrival_col: str = "pt",
    tiebreak: list[str] | None = None,
    out: str = "wm",
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: highest ``ts_col`` among earlier arrivals minus ``delay``.

    Arrival order is ``arrival_col`` then the ``tiebreak`` columns (``seq`` by
    default). The first arrival has no watermark (null). ``bounds`` is an
    optional cheap superset of the arrivals (with ``arrival_col``) for the
    bucket statistics.
    """
    tiebreak = tiebreak or ["seq"]
    t = "_arrival_us"
    d = df.withColumn(t, micros(arrival_col))
    b = None if bounds is None else bounds.select(micros(arrival_col).alias(t))
    d = prior_max(d, {"_prior_ts": F.col(ts_col)}, order=[t, *tiebreak], time_col=t, bounds=b)
    return d.withColumn(out, F.col("_prior_ts") - F.lit(delay)).drop("_prior_ts", t)


def with_feed_watermarks(
    df: DataFrame,
    feeds: list[str],
    delay: int = 2,
    ts_col: str = "ts",
    feed_col: str = "feed",
    arrival_col: str = "pt",
    tiebreak: list[str] | None = None,
    out: str = "wm",
    before: dict[str, int] | None = None,
) -> DataFrame:
    """Combined watermark of several feeds: the minimum of per-feed watermarks.

    Each feed's watermark is the highest ``ts`` among that feed's earlier
    arrivals minus ``delay``; the combined one exists only once every feed has
    delivered a row, so a slow feed holds it back. ``before`` gives the highest ``ts``
    of feeds that delivered before the first row.
    """
    tiebreak = tiebreak or ["seq"]
    t = "_arrival_us"
    names = {f: f"_prior_{i}" for i, f in enumerate(feeds)}
    d = df.withColumn(t, micros(arrival_col))
    d = prior_max(
        d,
        {names[f]: F.when(F.col(feed_col) == f, F.col(ts_col)) for f in feeds},
        order=[t, *tiebreak],
        time_col=t,
    )
    per_feed = [F.greatest(F.col(c), F.lit((before or {}).get(f)).cast("bigint")) for f, c in names.items()]
    any_missing = F.lit(False)
    for c in per_feed:
        any_missing = any_missing | c.isNull()
    combined = F.when(~any_missing, F.least(*per_feed) - F.lit(delay))
    return d.withColumn(out, combined).drop(t, *names.values())


def window_starts(ts: Column, size: int, slide: int) -> Column:
    """Array of the starts of every window ``[start, start + size)`` holding ``ts``.

    Starts are multiples of ``slide`` since the epoch; ``size`` must be a
    multiple of ``slide``, so each row lies in ``size // slide`` windows.
    """
    last = F.floor(ts / F.lit(slide)) * F.lit(slide)
    return F.sequence(last - F.lit(size - slide), last, F.lit(slide))


def explode_windows(df: DataFrame, size: int, slide: int | None = None, ts_col: str = "ts") -> DataFrame:
    """One row per (row, window) with integer ``w_start`` and ``w_end`` (seconds)."""
    slide = slide or size
    out = df.withColumn("w_start", F.explode(window_starts(F.col(ts_col), size, slide)))
    return out.withColumn("w_end", F.col("w_start") + F.lit(size))


def lateness_class(wm: Column, w_end: Column, lateness: int) -> Column:
    """on_time when there is no watermark or it is before the window's end,
    late_accepted within the allowed lateness after it, too_late beyond."""
    return (
        F.when(wm.isNull() | (wm < w_end), F.lit(ON_TIME))
        .when(wm < w_end + F.lit(lateness), F.lit(LATE_ACCEPTED))
        .otherwise(F.lit(TOO_LATE))
    )


def counts_in_window(wm: Column, w_end: Column) -> Column:
    """A row counts in a window while it has no watermark or the watermark is
    below the window's end (zero allowed lateness)."""
    return wm.isNull() | (wm < w_end)


def seconds_ts(c: Column | str) -> Column:
    return F.timestamp_seconds(F.col(c) if isinstance(c, str) else c)


def with_processing_time(df: DataFrame, out: str = "pt") -> DataFrame:
    """Add the processing time: the wall clock when the (micro-)batch runs.

    Every row of one micro-batch gets the same value. Replays and tests use a
    recorded arrival column instead, since the wall clock cannot be repeated.
    """
    return df.withColumn(out, F.current_timestamp())
