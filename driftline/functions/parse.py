"""The validity rule for raw sensor messages ``id,ts,temp``.

A line is split at commas and is valid when it has at least three fields, the
first (the id, kept exactly as sent) is non-empty, the second is an integer of
epoch seconds inside ``[min_ts, max_ts)`` and the third is a finite decimal
number; the last two may carry surrounding spaces, tabs, CR and LF. Extra
fields are ignored. Units are never guessed, so millisecond times fall out of
range. Everything is a native expression, so parsing stays inside generated
code and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default accepted event-time range: 2000-01-01 to 2100-01-01, in epoch seconds.
MIN_TS = 946684800
MAX_TS = 4102444800

_EDGE_SPACE = "^[ \\t\\r\\n]+|[ \\t\\r\\n]+$"
_INTEGER = "^[+-]?[0-9]+$"
_DECIMAL = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _trim_edges(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def reading_struct(line: Column | str, min_ts: int = MIN_TS, max_ts: int = MAX_TS) -> Column:
    """Struct ``(ok, id, ts, temp)``; id, ts and temp are null unless ok."""
    line = F.col(line) if isinstance(line, str) else line
    parts = F.split(line, ",", -1)
    n = F.size(parts)
    raw_id = F.try_element_at(parts, F.lit(1))
    ts_txt = _trim_edges(F.try_element_at(parts, F.lit(2)))
    temp_txt = _trim_edges(F.try_element_at(parts, F.lit(3)))
    ts = F.when(ts_txt.rlike(_INTEGER), ts_txt.try_cast("bigint"))
    temp = F.when(temp_txt.rlike(_DECIMAL), temp_txt.try_cast("double"))
    ok = (
        line.isNotNull()
        & (n >= 3)
        & (raw_id != "")
        & ts.isNotNull()
        & (ts >= F.lit(min_ts))
        & (ts < F.lit(max_ts))
        & temp.isNotNull()
        & (F.abs(temp) < F.lit(float("inf")))
    )
    ok = F.coalesce(ok, F.lit(False))
    return F.struct(
        ok.alias("ok"),
        F.when(ok, raw_id).alias("id"),
        F.when(ok, ts).alias("ts"),
        F.when(ok, temp).alias("temp"),
    )


def first_field(line: Column | str) -> Column:
    """Text before the first comma, or the whole line when it has none."""
    line = F.col(line) if isinstance(line, str) else line
    return F.substring_index(line, ",", 1)


def double_text(value: Column | str) -> Column:
    """Shortest decimal text that reads back as the same double ('30.0', '-5.5', '2.0E23').

    From 1e7 up and below 1e-3 there is an exponent, as in Spark's own text. That text is the
    shortest if it has 15 digits or fewer, as no two such numbers are the same double. Longer
    ones can have digits to spare, so they give way to fewer digits that still read back.
    """
    value = F.col(value) if isinstance(value, str) else value
    own = value.cast("string")
    # half a unit may have been rounded up once too often, hence 16 digits minus one unit
    shorter = [_rounded_text(value, digits, less) for digits, less in ((15, 0), (16, 0), (16, 1), (17, 0))]
    return F.when(F.length(own) <= 16, own).otherwise(F.coalesce(*shorter, own))


def _rounded_text(value: Column, digits: int, less: int) -> Column:
    """The value with that many significant digits, null if it reads back as another double.

    The last digit is lowered by `less`.
    """
    parts = F.split(F.format_string(f"%.{digits - 1}E", F.abs(value)), "E")
    number = parts[0].cast(f"decimal({digits},{digits - 1})") - F.lit(f"{less}E-{digits - 1}").cast(f"decimal({digits},{digits - 1})")
    mantissa = F.regexp_replace(number.cast("string"), "(?<=[.][0-9]{1,20})0+$", "")
    scientific = F.concat_ws("E", mantissa, parts[1].cast("int").cast("string"))
    plain = F.regexp_replace(scientific.try_cast("decimal(38,20)").cast("string"), "(?<=[.][0-9]{1,20})0+$", "")
    text = F.when((F.abs(value) >= 1e-3) & (F.abs(value) < 1e7), plain).otherwise(scientific)
    return F.when(scientific.try_cast("double") == F.abs(value), F.concat(F.when(value < 0, "-").otherwise(""), text))
