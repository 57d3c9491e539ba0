"""User-function surface: scalar, table, aggregate and per-task functions.

These let users plug their own logic into SQL and DataFrame jobs. The built-in
jobs use them where the job *is* the user function; otherwise native
expressions are preferred (they stay in generated JVM code).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf, udtf
from pyspark.sql.types import IntegerType


def java_split(text: str, sep: str) -> list[str]:
    """Split at every ``sep``; drop trailing empty tokens; '' gives ['']."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pandas_udf(IntegerType())
def str_len(s: pd.Series) -> pd.Series:
    """Length in Unicode code points (Arrow-batched, not row at a time)."""
    return s.str.len().astype("Int32")


@pandas_udf(IntegerType())
def str_len_utf16(s: pd.Series) -> pd.Series:
    """Length in UTF-16 code units, as Java strings count it."""
    return s.map(lambda v: None if v is None else len(v.encode("utf-16-le")) // 2).astype("Int32")


def register_str_len(spark: SparkSession, name: str = "strLen", utf16: bool = False) -> None:
    """Register the string-length function for SQL under ``name``."""
    spark.udf.register(name, str_len_utf16 if utf16 else str_len)


@udtf(returnType="pos: int, part: string, len: int")
class SplitParts:
    """Table function: the parts of a string split at underscores, with lengths."""

    def eval(self, text: str | None):
        if text is None:
            return
        for pos, part in enumerate(java_split(text, "_")):
            yield pos, part, len(part)


# SQL body of the native table function: split at underscores, drop trailing
# empty parts, '' gives one empty part; len counts code points.
_SPLIT_PARTS_SQL = r"""
CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING)
RETURNS TABLE (pos INT, part STRING, len INT)
RETURN SELECT pos, part, char_length(part) FROM (
  SELECT posexplode(
    CASE WHEN s <> '' AND regexp_replace(s, '_+\\z', '') = '' THEN array()
         ELSE split(regexp_replace(s, '_+\\z', ''), '_', -1) END) AS (pos, part))
"""


def register_split_parts(spark: SparkSession, name: str = "split_parts", native: bool = True) -> None:
    """Register the underscore-splitting table function for SQL under ``name``.

    The native form is a SQL table function that Spark inlines into the plan
    (it runs in generated code); ``native=False`` registers the Python UDTF.
    """
    if native:
        spark.sql(_SPLIT_PARTS_SQL.format(name=name))
    else:
        spark.udtf.register(name, SplitParts)


def per_task_flat_map(
    setup: Callable[[], object],
    process: Callable[[object, pd.DataFrame], pd.DataFrame],
    cleanup: Callable[[object], None],
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Wrap a flat-map into a ``mapInPandas`` function with a task lifecycle.

    ``setup`` runs once per task before its first batch, ``process`` maps each
    Arrow batch to any number of output rows, and ``cleanup`` runs after the
    last batch, also when processing fails.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = setup()
        try:
            for batch in batches:
                yield process(state, batch)
        finally:
            cleanup(state)

    return run



class TempAverage:
    """User-defined average with a (sum, count) accumulator.

    ``create`` makes an empty accumulator, ``accumulate`` folds a batch of
    values into it, ``merge`` combines two partial accumulators and ``finish``
    turns one into the result. Nulls are skipped; no values give null.
    """

    acc_schema = "acc_sum double, acc_n bigint"
    result_schema = "avg_temp double, n bigint"

    @staticmethod
    def create() -> tuple[float, int]:
        return 0.0, 0

    @staticmethod
    def accumulate(acc: tuple[float, int], values: pd.Series) -> tuple[float, int]:
        values = values.dropna()
        return acc[0] + float(values.sum()), acc[1] + int(values.count())

    @staticmethod
    def merge(a: tuple[float, int], b: tuple[float, int]) -> tuple[float, int]:
        return a[0] + b[0], a[1] + b[1]

    @staticmethod
    def finish(acc: tuple[float, int]) -> tuple[float | None, int]:
        return (acc[0] / acc[1] if acc[1] else None), acc[1]


def aggregate_with(df, key: str, value: str, agg):
    """Run a user-defined aggregate per ``key`` in two phases.

    Phase one folds each task's rows into one accumulator per key
    (``mapInPandas``), so a hot key is pre-aggregated where it lies. Phase two
    merges the few partial accumulators of each key (``applyInPandas``) and
    finishes them. No group ever holds more rows than there are tasks.
    """
    acc_cols = [c.strip().split(" ")[0] for c in agg.acc_schema.split(",")]
    out_cols = [c.strip().split(" ")[0] for c in agg.result_schema.split(",")]
    key_type = dict(df.dtypes)[key]
    partial_schema = f"{key} {key_type}, {agg.acc_schema}"

    def partial(batches):
        accs: dict = {}
        for batch in batches:
            for k, values in batch.groupby(key, sort=False)[value]:
                accs[k] = agg.accumulate(accs.get(k, agg.create()), values)
        keys = list(accs)
        frame = {key: pd.Series(keys, dtype="object")}
        for i, c in enumerate(acc_cols):
            frame[c] = pd.Series([accs[k][i] for k in keys])
        yield pd.DataFrame(frame)

    def final(group: pd.DataFrame) -> pd.DataFrame:
        acc = agg.create()
        for rec in group[acc_cols].itertuples(index=False, name=None):
            acc = agg.merge(acc, tuple(rec))
        result = agg.finish(acc)
        frame = {key: [group[key].iloc[0]]}
        for name, v in zip(out_cols, result):
            frame[name] = [v]
        return pd.DataFrame(frame)

    partials = df.select(key, value).mapInPandas(partial, partial_schema)
    return partials.groupBy(key).applyInPandas(final, f"{key} {key_type}, {agg.result_schema}")


class TopTwo:
    """Table aggregate: the two largest values of a group with their ranks.

    The accumulator holds the two largest values seen (counted with
    repetition); ``emit`` turns it into up to two ``(rnk, value)`` rows, so a
    repeated maximum takes both places and a one-value group emits one row.
    """

    acc_schema = "first double, second double"
    emit_schema = "rnk int, temp double"

    @staticmethod
    def create() -> tuple:
        return None, None

    @staticmethod
    def accumulate(acc: tuple, values: pd.Series) -> tuple:
        top = sorted([v for v in acc if v is not None] + values.dropna().nlargest(2).tolist(), reverse=True)[:2]
        return (top + [None, None])[0], (top + [None, None])[1]

    @staticmethod
    def merge(a: tuple, b: tuple) -> tuple:
        top = sorted([v for v in (*a, *b) if v is not None], reverse=True)[:2]
        return (top + [None, None])[0], (top + [None, None])[1]

    @staticmethod
    def emit(acc: tuple) -> list[tuple]:
        return [(i + 1, v) for i, v in enumerate(acc) if v is not None]


def _joined(batches: Iterator[pd.DataFrame], rows: int = 500_000) -> Iterator[pd.DataFrame]:
    """Batches put together to about ``rows`` rows, so that user code is called less often per key."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pd.concat(held, ignore_index=True)
            held = []
    if held:
        yield pd.concat(held, ignore_index=True)


def flat_aggregate_with(df, key: str, value: str, agg):
    """Run a table aggregate per ``key``: many rows in, many rows out.

    Like ``aggregate_with``, the first phase folds each task's rows into one
    accumulator per key and the second merges those few partial
    accumulators; ``agg.emit`` then yields any number of rows per key.
    """
    acc_cols = [c.strip().split(" ")[0] for c in agg.acc_schema.split(",")]
    out_cols = [c.strip().split(" ")[0] for c in agg.emit_schema.split(",")]
    key_type = dict(df.dtypes)[key]

    def partial(batches):
        accs: dict = {}
        for rows in _joined(batches):
            for k, values in rows.groupby(key, sort=False)[value]:
                accs[k] = agg.accumulate(accs.get(k, agg.create()), values)
        keys = list(accs)
        frame = {key: pd.Series(keys, dtype="object")}
        for i, c in enumerate(acc_cols):
            frame[c] = pd.Series([accs[k][i] for k in keys], dtype="object")
        yield pd.DataFrame(frame)

    def final(group: pd.DataFrame) -> pd.DataFrame:
        acc = agg.create()
        for rec in group[acc_cols].itertuples(index=False, name=None):
            acc = agg.merge(acc, tuple(None if v is None or v != v else v for v in rec))
        rows = agg.emit(acc)
        frame = {key: pd.Series([group[key].iloc[0]] * len(rows), dtype="object")}
        for i, c in enumerate(out_cols):
            frame[c] = pd.Series([r[i] for r in rows], dtype="object")
        return pd.DataFrame(frame)

    partials = df.select(key, value).mapInPandas(partial, f"{key} {key_type}, {agg.acc_schema}")
    return partials.groupBy(key).applyInPandas(final, f"{key} {key_type}, {agg.emit_schema}")
