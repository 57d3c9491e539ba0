"""Stretches of a text that repeat with a fixed period, found on a grammar of the text.

A run is a stretch of consecutive words in which words a period apart are equal, long
enough to hold the period several times, and which no neighbouring word extends.

Recompression turns the words of many texts into one run-length grammar: passes
alternately replace blocks of one repeated symbol and pairs of different symbols by new
symbols. Where a pass cuts depends on the two symbols beside the cut only, so equal
stretches get the same symbols but at their edges, and two positions are extended
against each other in a few steps per pass. For each period, a run covers several
positions of the grid of its multiples; grid points that hold the same word several
times in a row are the candidates, and the grammar extends them exactly in both
directions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftline.llm.batches import text_slices, utf8
from driftline.llm.scratch import Scratch

_GRID_POINTS = 1 << 20
_RESULT = "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


@dataclass
class Level:
    """One pass of the grammar.

    Symbol i stands for symbols parts[i] to parts[i + 1] of the level below, and
    parent[j] is the symbol that holds symbol j of the level below.
    """

    symbols: np.ndarray
    parts: np.ndarray
    parent: np.ndarray
    blocks: bool


def _replace(below: np.ndarray, begins: np.ndarray, second: np.ndarray, blocks: bool) -> Level:
    """The level whose symbols begin where begins is true and are told apart by second too."""
    starts = np.flatnonzero(begins)
    names = np.unique(below[starts] * (second.max() + 1) + second, return_inverse=True)[1]
    return Level(names, np.append(starts, len(below)), np.cumsum(begins) - 1, blocks)


def build_grammar(symbols: np.ndarray) -> list[Level]:
    """Levels from the given symbols (numbers from 0 on) up to a single one."""
    rng = np.random.default_rng(7)
    levels = [Level(symbols, np.zeros(0, np.int64), np.zeros(0, np.int64), False)]
    while len(symbols) > 1:
        begins = np.append(True, symbols[1:] != symbols[:-1])
        if not begins.all():
            levels.append(_replace(symbols, begins, np.diff(np.append(np.flatnonzero(begins), len(symbols))), True))
            symbols = levels[-1].symbols
        side = rng.integers(0, 2, symbols.max() + 1).astype(bool)[symbols]
        paired = max(side[:-1] & ~side[1:], ~side[:-1] & side[1:], key=np.count_nonzero)
        if paired.any():
            begins = np.append(True, ~paired)
            second = np.where(np.append(paired, False), np.append(symbols[1:], 0) + 1, 0)[begins]
            levels.append(_replace(symbols, begins, second, False))
            symbols = levels[-1].symbols
    return levels


def mirrored(levels: list[Level]) -> list[Level]:
    """The grammar of the reversed symbols."""
    return [
        Level(level.symbols[::-1], (level.parts[-1:] - level.parts)[::-1], (len(level.symbols) - 1 - level.parent)[::-1], level.blocks)
        for level in levels
    ]


def common_extension(levels: list[Level], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many symbols are equal from left[i] and right[i] on.

    left[i] and right[i] differ, and the last symbol of the grammar occurs nowhere else.
    """
    begin, left, right = left, left.copy(), right.copy()
    height = np.zeros(len(left), dtype=np.int64)
    rising = np.arange(len(left))
    for k, level in enumerate(levels[1:], 1):
        below, parts = levels[k - 1].symbols, level.parts
        rising = rising[below[left[rising]] == below[right[rising]]]
        if not len(rising):
            break
        a, b = left[rising], right[rising]
        over_a, over_b = level.parent[a], level.parent[b]
        aligned = (parts[over_a] == a) & (parts[over_b] == b)
        rest_a, rest_b = parts[over_a + 1] - a, parts[over_b + 1] - b
        # unless both begin a symbol above, what is left of both symbols is equal as far as the shorter goes
        step = np.minimum(rest_a, rest_b)
        up = aligned | (rest_a == rest_b)
        left[rising] = np.where(up, over_a + ~aligned, a + step)
        right[rising] = np.where(up, over_b + ~aligned, b + step)
        rising = rising[up]
        height[rising] = k
    for k in range(len(levels) - 1, 0, -1):
        at = np.flatnonzero(height == k)
        if len(at):
            below, parts = levels[k - 1].symbols, levels[k].parts
            a, b = left[at], right[at]
            shared = np.minimum(parts[a + 1] - parts[a], parts[b + 1] - parts[b]) if levels[k].blocks else 1
            a, b = parts[a], parts[b]
            step = np.where(below[a] == below[b], shared, 0)
            left[at], right[at], height[at] = a + step, b + step, k - 1
    return left - begin


def _grid_candidates(symbols: np.ndarray, longest: int, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and periods at which `repeats` grid points in a row hold the same symbol."""
    low, n = 1, len(symbols)
    while low <= longest // repeats:
        high = min(longest // repeats, max(low, int(low * np.exp(min(20, _GRID_POINTS / n)))))
        periods = np.arange(low, high + 1)
        points = np.maximum(0, (n - 1) // periods - repeats + 2)
        period = np.repeat(periods, points)
        at = (np.arange(len(period)) - np.repeat(np.cumsum(points) - points, points)) * period
        for step in range(1, repeats):
            same = symbols[at] == symbols[at + step * period]
            at, period = at[same], period[same]
        yield at, period
        low = high + 1


def find_runs(texts: list[np.ndarray], repeats: int, min_words: int) -> np.ndarray:
    """Rows (text, start, length, period), sorted, of all runs in texts of numbered words.

    A run holds its smallest period at least `repeats` times and has min_words words.
    """
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    bounds = np.cumsum(np.append(1, lengths + 1))
    names = 1 + max((int(t.max()) for t in texts if len(t)), default=0)
    # a symbol of its own before, between and after the texts ends every extension
    symbols = np.insert(np.concatenate([np.zeros(0, np.int64), *texts]), np.append(0, np.cumsum(lengths)), names + np.arange(len(texts) + 1))
    n, found, forward, backward = len(symbols), [np.zeros((0, 3), np.int64)], None, None
    for at, period in _grid_candidates(symbols, int(lengths.max(initial=0)), repeats):
        if not len(at):
            continue
        if forward is None:
            forward = build_grammar(symbols)
            backward = mirrored(forward)
        after = common_extension(forward, at, at + period)
        before = common_extension(backward, n - at, n - at - period)
        length = before + period + after
        long = length >= np.maximum(min_words, repeats * period)
        found.append(np.unique(np.stack([at - before, length, period], axis=1)[long], axis=0))
    # a stretch with a smaller period also has its multiples: sorted, the smallest comes first
    runs = np.unique(np.concatenate(found), axis=0)
    first = np.ones(len(runs), dtype=bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    text = np.searchsorted(bounds, runs[:, 0], side="right") - 1
    runs = np.column_stack([text, runs[:, 0] - bounds[text], runs[:, 1:]])
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _beyond_first_period(n: int, runs: np.ndarray) -> np.ndarray:
    """For each of n words whether a run covers it after the run's first period."""
    edges = np.zeros(n + 1, dtype=np.int64)
    np.add.at(edges, runs[:, 1] + runs[:, 3], 1)
    np.subtract.at(edges, runs[:, 1] + runs[:, 2], 1)
    return np.cumsum(edges[:n]) > 0


def _analyse(repeats: int, min_words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            for start, stop in text_slices(texts):
                numbers = defaultdict(count().__next__)
                split = [text.split() for text in utf8(texts.slice(start, stop - start))]
                found = find_runs([np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in split], repeats, min_words)
                edges = np.searchsorted(found[:, 0], np.arange(len(split) + 1))
                collapsed = []
                for words, a, b in zip(split, edges[:-1], edges[1:]):
                    kept = compress(words, ~_beyond_first_period(len(words), found[a:b])) if b > a else words
                    collapsed.append(b" ".join(kept).decode())
                runs = pa.StructArray.from_arrays([pa.array(c) for c in found[:, 1:].T], ["start", "length", "period"])
                columns = pa.array(map(len, split), pa.int64()), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), runs), pa.array(collapsed, pa.string())
                yield pa.RecordBatch.from_arrays([ids.slice(start, stop - start), *columns], ["doc_id", "n_words", "runs", "collapsed"])

    return rows


def periodic_runs(docs: DataFrame, repeats: int = 4, min_words: int = 6, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_words, runs and collapsed, one row per input row.

    runs lists start (a word number from 0), length and smallest period of every run that
    holds its period at least `repeats` times (2 or more) and has min_words words, by start
    and period. collapsed is the text with each run cut to its first period, its words
    joined by one space. Null and empty texts have no words and no runs. Each row is
    judged alone, so repeated rows and null ids need no care.
    """
    if repeats < 2:
        raise ValueError("a run holds its period at least twice")
    Scratch(docs.sparkSession, "periodic-runs")
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return named.mapInArrow(_analyse(repeats, min_words), StructType([named.schema["doc_id"], *StructType.fromDDL(_RESULT)]))


def _longest(runs: Column) -> Column:
    """The run of greatest length; ties go to the smallest start, then period. Null without runs."""
    keys = F.transform(runs, lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period")))
    return F.array_min(keys)


def run_digests(found: DataFrame) -> DataFrame:
    """n_runs, the longest run and digests of all runs and of the collapsed text, per row of periodic_runs()."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    best = found.withColumns({"best": _longest(F.col("runs")), "lines": F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))})
    length = -F.col("best.shorter")
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("best.start").alias("start"),
        length.alias("length"),
        F.col("best.period").alias("period"),
        F.floor(1000 * length / F.col("best.period")).alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
    )
