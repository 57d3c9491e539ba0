"""Removal of passages that an earlier document already holds.

Seed and extend: of every run of min_words words the least k-gram hash is its anchor
(winnowing), so two equal runs always have the same anchor, and a text has few distinct
ones. Anchors that several documents share are the seeds. Each is extended both ways over
all runs it is the anchor of; the words of these runs make a span. A span equal to that of
the seed's first holder repeats as a whole, as inside every repeated passage. Only where the
spans differ, as at the ends of a passage, are their runs compared one by one. Overlapping
repeats make one maximal repeat. A document loses the words of those whose runs also begin
in a document with a smaller id.

Documents are never paired with each other: a span or run shared by any number of documents
costs one row per document, and the first holder is found by a minimum that Spark combines
before the shuffle. All large joins are merge joins, so the job works alike at every size.

Spans and runs are compared by 64-bit hashes of their words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from driftline.llm.batches import text_slices, utf8
from driftline.llm.hashing import Words, hash_words, mix, sliding_minimum, span_hashes, window_hashes
from driftline.llm.scratch import Scratch


def _runs(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the runs that lie in one text, and the text of each."""
    text = words.texts()
    count = max(0, len(text) - min_words + 1)
    at = np.flatnonzero(text[:count] == text[min_words - 1 :][:count])
    return at, text[at]


@dataclass
class Spans:
    """All runs of some texts, grouped by neighbouring runs with the same anchor.

    at and text hold the first word and the text of each run, first marks the first run of
    each span, and anchors and hashes hold one value per span.
    """

    at: np.ndarray
    text: np.ndarray
    first: np.ndarray
    anchors: np.ndarray
    hashes: np.ndarray

    def per_run(self, values: np.ndarray) -> np.ndarray:
        return values[np.cumsum(self.first) - 1]


def _spans(words: Words, min_words: int) -> Spans:
    k = max(1, min_words // 2)
    at, text = _runs(words, min_words)
    anchors = sliding_minimum(window_hashes(words.hashes, k), min_words - k + 1)[at]
    first = np.ones(len(at), dtype=bool)
    first[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
    last = np.append(first[1:], True)[: len(first)]
    return Spans(at, text, first, anchors[first], span_hashes(words.hashes, at[first], at[last] + min_words))


def _as_long(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _span_rows(min_words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            for start, stop in text_slices(texts):
                spans = _spans(hash_words(texts.slice(start, stop - start)), min_words)
                owner = ids.take(pa.array(spans.text[spans.first] + start))
                yield pa.RecordBatch.from_arrays([_as_long(spans.anchors), _as_long(spans.hashes), owner], ["anchor", "span", "doc_id"])

    return rows


def _run_rows(min_words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, seeds = (batch.column(c) for c in ("doc_id", "text", "seeds"))
            for start, stop in text_slices(texts):
                words = hash_words(texts.slice(start, stop - start))
                spans = _spans(words, min_words)
                seeded = _among(spans.per_run(spans.hashes), spans.text, seeds.slice(start, stop - start))
                runs, text = window_hashes(words.hashes, min_words)[spans.at][seeded], spans.text[seeded]
                _, once = np.unique(runs ^ mix(text.astype(np.uint64)), return_index=True)
                owner = ids.take(pa.array(text[once] + start))
                yield pa.RecordBatch.from_arrays([_as_long(runs[once]), owner], ["run", "doc_id"])

    return rows


def repeated_runs(docs: DataFrame, min_words: int, scratch: Scratch) -> DataFrame:
    """What each document repeats: doc_id, spans and runs (hashes).

    docs has doc_id and text. Documents that repeat nothing have no row.
    """
    docs = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    id_field = StructField("doc_id", docs.schema["doc_id"].dataType)
    span_fields = StructType([StructField("anchor", LongType()), StructField("span", LongType()), id_field])
    spans = scratch.save(docs.mapInArrow(_span_rows(min_words), span_fields))
    # plain minima keep the rows of this shuffle small: there is one for every few words of the corpus
    firsts = (
        spans.groupBy("anchor")
        .agg(F.min("doc_id").alias("first"), F.min_by("span", "doc_id").alias("first_span"), F.max("doc_id").alias("last"))
        .where("first < last")
        .select("anchor", "first", "first_span")
    )
    held = spans.join(firsts.hint("merge"), "anchor")
    # where spans differ, the runs of both are compared
    pair = F.array(F.struct("doc_id", "span", F.lit(False).alias("whole")), F.struct(F.col("first").alias("doc_id"), F.col("first_span").alias("span"), F.lit(False).alias("whole")))
    repeat = F.array(F.struct("doc_id", "span", F.lit(True).alias("whole")))
    marked = F.when(F.col("span") != F.col("first_span"), pair).when(F.col("doc_id") > F.col("first"), repeat)
    found = scratch.save(
        held.select(F.explode(marked).alias("m"))
        .select("m.*")
        .groupBy("doc_id")
        .agg(F.collect_set(F.when(F.col("whole"), F.col("span"))).alias("spans"), F.collect_set(F.when(~F.col("whole"), F.col("span"))).alias("seeds"))
    )
    scratch.drop(spans)

    seeds = found.where(F.size("seeds") > 0).select("doc_id", "seeds")
    seeded = docs.join(seeds.hint("merge"), "doc_id").select("doc_id", "text", "seeds")
    runs = scratch.save(seeded.mapInArrow(_run_rows(min_words), StructType([StructField("run", LongType()), id_field])))
    owners = runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    later = runs.join(owners.hint("merge"), "run").where("doc_id > first").groupBy("doc_id").agg(F.collect_set("run").alias("runs"))
    whole = found.where(F.size("spans") > 0).select("doc_id", "spans")
    return scratch.save(whole.join(later.hint("merge"), "doc_id", "full"))


def _among(values: np.ndarray, text: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each value is in the list of its text."""
    row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    listed = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    if not len(listed):
        return np.zeros(len(values), dtype=bool)
    return np.isin(values ^ mix(text.astype(np.uint64)), listed ^ mix(row.astype(np.uint64)))


def _repeated_words(words: Words, whole: pa.Array, runs: pa.Array, min_words: int) -> np.ndarray:
    """For each word whether a repeated run covers it.

    whole and runs list the repeated spans and single runs of each text.
    """
    n, spans = len(words.hashes), _spans(words, min_words)
    hit = _among(spans.per_run(spans.hashes), spans.text, whole)
    hit |= _among(window_hashes(words.hashes, min_words)[spans.at], spans.text, runs)
    edges = np.zeros(n + 1, dtype=np.int64)
    edges[spans.at[hit]] += 1
    np.subtract.at(edges, spans.at[hit] + min_words, 1)
    return np.cumsum(edges[:n]) > 0


def _digest_udf(min_words: int):
    def digest(texts: pa.Array, spans: pa.Array, runs: pa.Array) -> pa.Array:
        total, removed, kept = [], [], []
        for start, stop in text_slices(texts):
            part = texts.slice(start, stop - start)
            words = hash_words(part)
            gone = _repeated_words(words, _lists(spans, start, stop), _lists(runs, start, stop), min_words)
            for i, text in enumerate(utf8(part)):
                mask = gone[words.bounds[i] : words.bounds[i + 1]]
                rest = text.split()
                total.append(len(rest))
                removed.append(int(mask.sum()))
                if removed[-1]:
                    rest = compress(rest, ~mask)
                kept.append(hashlib.sha256(b" ".join(rest)).hexdigest())
        return pa.StructArray.from_arrays(
            [pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            ["n_words", "n_removed", "kept_sha256"],
        )

    return F.arrow_udf(digest, "struct<n_words:bigint,n_removed:bigint,kept_sha256:string>")


def _cut_udf(min_words: int):
    def cut(texts: pa.Array, spans: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for start, stop in text_slices(texts):
            part = texts.slice(start, stop - start)
            words = hash_words(part)
            gone = _repeated_words(words, _lists(spans, start, stop), _lists(runs, start, stop), min_words)
            begin = 0
            for i, text in enumerate(utf8(part)):
                a, b = words.bounds[i], words.bounds[i + 1]
                mask = gone[a:b]
                if mask.any():
                    starts = np.append(words.starts[a:b] - begin, len(text))
                    change = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])).astype(np.int8)))
                    cuts = starts[change]
                    ends = [0, *cuts[1::2]], [*cuts[0::2], len(text)]
                    rest = b"".join(text[x:y] for x, y in zip(*ends))
                    out.append(rest.decode("utf-8"))
                else:
                    out.append(part[i].as_py())
                begin += len(text)
        return pa.array(out, pa.string())

    # nondeterministic: a filter on the result must not cut every text a second time
    return F.arrow_udf(cut, "string").asNondeterministic()


def _lists(lists: pa.Array, start: int, stop: int) -> pa.Array:
    """Rows start to stop of a list column, null as empty."""
    part = lists.slice(start, stop - start)
    return pa.array([x or [] for x in part.to_pylist()], pa.list_(pa.int64())) if part.null_count else part


def _with_repeats(docs: DataFrame, doc_id: str, text: str, min_words: int) -> tuple[DataFrame, list[Column]]:
    """docs as a struct column "row", joined with what each document repeats."""
    scratch = Scratch(docs.sparkSession, "substring-dedup")
    found = repeated_runs(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), min_words, scratch)
    rows = docs.select(F.struct(*(F.col(c) for c in docs.columns)).alias("row"), F.col(doc_id).alias("_id"))
    joined = rows.join(found.hint("merge"), F.col("_id") == found["doc_id"], "left")
    return joined, [F.col("row")[text], F.col("spans"), F.col("runs")]


def repeat_digests(docs: DataFrame, min_words: int = 13, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_words, n_removed and the SHA-256 of the words kept, joined by one space.

    One row per input row. Null and empty texts have no words. A null doc_id is never
    earlier than another document and loses nothing; rows that share a doc_id take
    nothing from each other.
    """
    joined, inputs = _with_repeats(docs, doc_id, text, min_words)
    return joined.select(F.col("_id").alias("doc_id"), _digest_udf(min_words)(*inputs).alias("d")).select("doc_id", "d.*")


def remove_repeats(docs: DataFrame, min_words: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """docs with the repeated passages cut out of their texts; other columns stay.

    The rest of a text keeps its white space. A null text stays null; rows whose text
    was one repeat end up with an empty or blank text.
    """
    joined, inputs = _with_repeats(docs, doc_id, text, min_words)
    cut = joined.select("row", _cut_udf(min_words)(*inputs).alias("_cut"))
    return cut.select(*(F.col("_cut").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))
