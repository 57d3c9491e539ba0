"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A text's set holds its distinct runs of shingle_words words. Its signature has
CHUNKS * CHUNK_SIZE components of 16 bits; each equals that of another text with
a probability of their Jaccard similarity. Signatures are cut into chunks. Two
signatures that differ in at most CHUNKS * (CHUNK_ERRORS + 1) - 1 = 21 components
agree, by the pigeonhole principle, in all but CHUNK_ERRORS components of some
chunk. Each chunk is therefore indexed once for every choice of components left
out, and all pairs within that distance meet under a common key.

Pairs further apart, up to MOST_DIFFERENT, are accepted if they meet, and nearly all
do: their differences would have to be spread over all chunks. Of pairs with a
similarity of exactly 0.8, 4.5 % differ in more than 21 components, and about 1 in
13,000 of all shares no key and is missed; more similar pairs are missed less often.

Texts with equal sets form one node. Within a key, nodes are first compared with
the smallest one only. Once these links have joined the copies into components, only
groups that still hold several components are compared further, block by block,
and a block returns no more links than it has nodes. Every link is confirmed on
the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.batches import consecutive_groups, text_slices
from driftline.llm.components import connected_components
from driftline.llm.hashing import hash_words, mix, window_hashes
from driftline.llm.scratch import Scratch

CHUNKS = 11
CHUNK_SIZE = 7
CHUNK_ERRORS = 1
MOST_DIFFERENT = 34
BLOCK_ROWS = 1000
_BLOCK = ["centre", "i", "j"]


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; A-Z count as a-z.

    A text of fewer words has one shingle, the whole of it; without words, none.
    """
    for start, stop in text_slices(texts):
        words = hash_words(texts.slice(start, stop - start), lower=True)
        for a, b in zip(words.bounds[:-1], words.bounds[1:]):
            yield np.unique(window_hashes(words.hashes[a:b], min(shingle_words, b - a))) if b > a else words.hashes[:0]


def _seeds(n: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """16-bit MinHash components of non-empty sets, one row per set."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    items = np.concatenate(sets)
    out = np.empty((len(sets), CHUNKS * CHUNK_SIZE), dtype=np.uint16)
    for i, seed in enumerate(_seeds(out.shape[1])):
        least = np.minimum.reduceat((items ^ seed) * (seed | np.uint64(1)), starts)
        out[:, i] = mix(least).astype(np.uint16)
    return out


def _set_rows(shingle_words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sets = batch.column("doc_id"), list(shingle_sets(batch.column("text"), shingle_words))
            for at in range(0, len(sets), 1000):
                part = sets[at : at + 1000]
                full = [i for i, s in enumerate(part) if len(s)]
                keys = [b""] * len(part)
                marks = [None] * len(part)
                if full:
                    some = [part[i] for i in full]
                    starts = np.cumsum([0, *map(len, some[:-1])])
                    items = np.concatenate(some)
                    sums = np.stack([np.add.reduceat(mix(items ^ seed), starts) for seed in _seeds(2)], axis=1)
                    for i, key, mark in zip(full, sums, signatures(some)):
                        keys[i], marks[i] = key.tobytes(), mark.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(at, len(part)), pa.array([len(s) for s in part], pa.int64()), pa.array(keys, pa.binary()), pa.array(marks, pa.binary())],
                    ["doc_id", "n_shingles", "set_key", "signature"],
                )

    return rows


def _index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node, chunk and choice of components left out."""
    kept = list(combinations(range(CHUNK_SIZE), CHUNK_SIZE - CHUNK_ERRORS))
    for batch in batches:
        marks = np.frombuffer(b"".join(batch.column("signature").to_pylist()), dtype=np.uint16).astype(np.uint64)
        marks = marks.reshape(-1, CHUNKS, CHUNK_SIZE)
        for chunk in range(CHUNKS):
            for number, choice in enumerate(kept):
                key = np.full(len(marks), chunk * len(kept) + number + 1, dtype=np.uint64)
                for component in choice:
                    key = mix(key) ^ marks[:, chunk, component]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mix(key).view(np.int64)), batch.column("node"), batch.column("n")], ["key", "node", "n"]
                )


def _similar_udf(percent: int):
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for i in range(len(left)):
            a, b = (np.asarray(x[i].values) for x in (left, right))
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * both >= percent * (len(a) + len(b) - both))
        return pa.array(out, pa.bool_())

    return F.arrow_udf(similar, "boolean")


def _sets_udf(shingle_words: int):
    def sets(texts: pa.Array) -> pa.Array:
        return pa.array([s.view(np.int64) for s in shingle_sets(texts, shingle_words)], pa.list_(pa.int64()))

    return F.arrow_udf(sets, "array<bigint>")


def _full_sets(ids: DataFrame, docs: DataFrame, shingle_words: int, scratch: Scratch) -> DataFrame:
    """doc_id and shingles of the documents listed in ids."""
    texts = docs.join(scratch.save(ids.distinct()), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return scratch.save(texts.select("doc_id", _sets_udf(shingle_words)(F.col("text")).alias("shingles")))


def _close(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether two signatures differ in at most MOST_DIFFERENT components."""
    a, b = (np.frombuffer(b"".join(x.to_pylist()), dtype=np.uint16).reshape(len(x), -1) for x in (left, right))
    return pa.array((a != b).sum(axis=1) <= MOST_DIFFERENT)


def _confirm(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, shingle_words: int, percent: int, scratch: Scratch) -> DataFrame:
    """The pairs (a, b) that are similar enough: by signature first, then on full sets."""
    marks = nodes.select(F.col("node").alias("a"), F.col("signature").alias("ma")), nodes.select(F.col("node").alias("b"), F.col("signature").alias("mb"))
    near = pairs.join(marks[1], "b").join(marks[0], "a").where(F.arrow_udf(_close, "boolean")("ma", "mb"))
    pairs = scratch.save(near.select("a", "b"))
    sets = _full_sets(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")), docs, shingle_words, scratch)
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb"))
    links = scratch.save(pairs.join(right, "b").join(left, "a").where(_similar_udf(percent)("sa", "sb")).select("a", "b"))
    scratch.drop(pairs, sets)
    return links


def _apart(table: pa.Table) -> np.ndarray:
    """For each two members whether their components differ."""
    component = table.column("component").to_numpy()
    return component[:, None] != component[None, :]


def _near_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members with a close signature in another component of their block."""
    for table in consecutive_groups(batches, _BLOCK):
        marks = np.frombuffer(b"".join(table.column("signature").to_pylist()), dtype=np.uint16).reshape(table.num_rows, -1)
        apart = _apart(table)
        near = np.zeros(len(marks), dtype=bool)
        for at in range(0, len(marks), 32):
            differ = (marks[at : at + 32, None, :] != marks[None, :, :]).sum(axis=2)
            near[at : at + 32] = ((differ <= MOST_DIFFERENT) & apart[at : at + 32]).any(axis=1)
        yield from table.drop_columns(["signature"]).filter(pa.array(near)).combine_chunks().to_batches()


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of each two sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, item, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(count > 1) - 1
    owner, item = owner[count[item] > 1], number[item[count[item] > 1]]
    order = np.argsort(item, kind="stable")
    owner, item = owner[order], item[order]
    out = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 1024
    for first in range(0, int(item[-1]) + 1 if len(item) else 0, width):
        a, b = np.searchsorted(item, [first, first + width])
        held = np.zeros((len(sets), width), dtype=np.float32)
        held[owner[a:b], item[a:b] - first] = 1
        out += held @ held.T
    return out


def _spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect whatever the matrix connects, fewer than it has rows."""
    seen, out = np.zeros(len(linked), dtype=bool), []
    for start in np.flatnonzero(linked.any(axis=1)):
        stack = [] if seen[start] else [start]
        seen[start] = True
        while stack:
            node = stack.pop()
            new = np.flatnonzero(linked[node] & ~seen)
            seen[new] = True
            out += [(node, other) for other in new]
            stack += new.tolist()
    return out


def _member_links(percent: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in consecutive_groups(batches, _BLOCK):
            sets = [np.asarray(x.values) for x in table.column("shingles")]
            size = np.array([len(s) for s in sets], dtype=np.float64)
            both = _common(sets).astype(np.float64)
            found = _spanning_links((100 * both >= percent * (size[:, None] + size[None, :] - both)) & _apart(table))
            if found:
                a, b = (table.column("node").take(pa.array(x)).combine_chunks() for x in zip(*found))
                yield pa.RecordBatch.from_arrays([a, b], ["a", "b"])

    return links


def _links_among_members(
    stars: DataFrame, found: DataFrame, nodes: DataFrame, docs: DataFrame, shingle_words: int, percent: int, scratch: Scratch
) -> DataFrame:
    """Links between nodes that met the same smallest node and are still apart.

    Nodes that share a key share its smallest node, so every pair that met is among
    these. Groups are cut into blocks of about BLOCK_ROWS nodes, and each two blocks of a
    group are compared by one task, which returns only links that join components.
    """
    members = stars.join(found, F.col("b") == F.col("node"), "left").select(
        F.col("a").alias("centre"), F.col("b").alias("node"), F.coalesce("component", "b").alias("component")
    )
    members = scratch.save(members)
    groups = members.groupBy("centre").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    placed = members.join(groups.where("low < high"), "centre").select(
        "centre", "node", "component", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    )
    placed = placed.select("centre", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "component")

    def by_block(df: DataFrame) -> DataFrame:
        return df.repartition(*_BLOCK).sortWithinPartitions(*_BLOCK)

    signed = by_block(placed.join(nodes.select("node", "signature"), "node").select(*_BLOCK, "node", "component", "signature"))
    near = scratch.save(signed.mapInArrow(_near_members, placed.schema))
    sets = _full_sets(near.select(F.col("node").alias("doc_id")), docs, shingle_words, scratch)
    full = near.join(sets, near["node"] == sets["doc_id"]).select(*_BLOCK, "node", "component", "shingles")
    links = scratch.save(by_block(full).mapInArrow(_member_links(percent), stars.schema))
    scratch.drop(members, near, sets)
    return links


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_shingles, component_id and kept, one row per input row.

    Two documents are linked if 100 * |A and B| >= percent * |A or B| over their sets
    of shingles. component_id is the smallest doc_id reachable over links, and kept
    marks that document. Null, empty and blank texts are linked with nothing. Rows
    with a null doc_id are kept, with a null component.
    """
    scratch = Scratch(docs.sparkSession, "near-dedup")
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = scratch.save(docs.mapInArrow(_set_rows(shingle_words), f"doc_id {id_type}, n_shingles bigint, set_key binary, signature binary"))
    linked = rows.where("n_shingles > 0 and doc_id is not null")
    nodes = scratch.save(
        linked.groupBy("set_key").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature"))
    )
    index = scratch.save(nodes.mapInArrow(_index_rows, f"key bigint, node {id_type}, n bigint"))
    meeting = index.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    met = index.join(meeting.select("key", "first"), "key").where("node > first")
    stars = scratch.save(met.select(F.col("first").alias("a"), F.col("node").alias("b")).distinct())
    scratch.drop(index)
    links = _confirm(stars, nodes, docs, shingle_words, percent, scratch)
    found = connected_components(links, scratch)

    more = _links_among_members(stars, found, nodes, docs, shingle_words, percent, scratch)
    found = connected_components(links.union(more), scratch)

    classes = scratch.save(
        nodes.join(found, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    )
    placed = rows.join(classes, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return placed.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
