"""Drawing the documents that are most like a target corpus.

Word features are hashed into a fixed array of buckets. A bucket's gain is the log of how
much more often the target uses it than the documents do; a document's weight is the mean
gain of its features. Gumbel noise on the weights turns "the highest scores" into a
weighted draw without replacement.

The draw never sorts the table. Quickselect narrows the place of the last score drawn:
random pivot keys split the rows still in question, and exact counts tell which part holds
it. Only the winners are sorted and ranked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import Row

from driftline.llm.batches import utf8
from driftline.llm.scratch import Scratch

PIVOTS = 63
_PART_BYTES = 1 << 20
#: Everything but 0-9, a-z and the bytes of non-ASCII characters separates words.
_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_WORD_BYTES = bytes(b if b in _KEPT else 32 for b in range(256))


def _words(text: bytes) -> Iterator[list[bytes]]:
    """Words of a text, A-Z lower-cased, in parts of about a megabyte."""
    text = text.lower().translate(_WORD_BYTES)
    start = 0
    while start < len(text):
        stop = text.find(b" ", start + _PART_BYTES)
        stop = len(text) if stop < 0 else stop
        yield text[start:stop].split()
        start = stop


def _features(text: bytes, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per part of a text its number of words and the buckets of all words and word pairs."""
    before = None
    for words in _words(text):
        single = list(map(crc32, words))
        # a checksum can go on from that of the word before and a space
        onward = map(crc32, repeat(b" "), single if before is None else [before, *single])
        pairs = list(map(crc32, words[1:] if before is None else words, onward))
        before = single[-1] if single else before
        yield len(words), np.array(single + pairs, dtype=np.int64) % buckets


def feature_counts(texts: DataFrame, buckets: int, text: str = "text") -> DataFrame:
    """bucket and n: how often features of the whole table fall into each bucket that has any."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in utf8(batch.column(0)):
                for _, found in _features(text, buckets):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return texts.select(text).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of the target's share to the documents' share, per bucket."""
    docs, target = docs.astype(np.float64), target.astype(np.float64)
    size = len(docs)
    ratio = ((target + 1) * (docs.sum() + size)) / ((docs + 1) * (target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _count_array(counts: DataFrame, buckets: int) -> np.ndarray:
    """Counts as an array; there is at most one row per bucket."""
    found = np.zeros(buckets, dtype=np.int64)
    for bucket, n in counts.collect():
        found[bucket] = n
    return found


def _weigher(gains: np.ndarray):
    def weigh(texts: pa.Array) -> pa.Array:
        rows = []
        for text in utf8(texts):
            words = features = total = 0
            for n, found in _features(text, len(gains)):
                words, features, total = words + n, features + len(found), total + int(gains[found].sum())
            rows.append((words, features, total // features if features else 0))
        columns = zip(*rows) if rows else [[]] * 3
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n_words", "n_features", "weight"])

    # nondeterministic: several uses of the result must not weigh every text again
    return F.arrow_udf(weigh, "struct<n_words:bigint,n_features:bigint,weight:bigint>").asNondeterministic()


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise that depends on the id and the seed only."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / F.lit(float(1 << 32)))))


def kth_key(rows: DataFrame, keys: list[str], k: int, seed: int = 0) -> Row | None:
    """The k-th smallest key (from 1) of rows whose keys are unique and not null; None if there are fewer.

    Each pass draws PIVOTS random keys of the rows still in question and counts the rows
    between them, so a pass leaves about a part in PIVOTS of them.
    """
    key = F.struct(*keys)
    left, number = rows.select(key.alias("key")), 0
    while k > 0:
        number += 1
        drawn = left.orderBy(F.xxhash64("key", F.lit(seed + number))).limit(PIVOTS).collect()
        pivots = sorted(row["key"] for row in drawn)
        if not pivots:
            return None
        literals = [F.struct(*(F.lit(v).cast(rows.schema[c].dataType).alias(c) for c, v in zip(keys, p))) for p in pivots]
        below = at = F.lit(0)
        for pivot in literals:
            below, at = below + (F.col("key") > pivot).cast("int"), at + (F.col("key") == pivot).cast("int")
        # part 2i lies between pivots i - 1 and i, part 2i + 1 is pivot i itself
        sizes = dict(left.groupBy((2 * below + at).alias("part")).count().collect())
        part = 0
        while part <= 2 * len(pivots) and k > sizes.get(part, 0):
            k, part = k - sizes.get(part, 0), part + 1
        if part > 2 * len(pivots):
            return None
        if part % 2:
            return pivots[part // 2]
        if part:
            left = left.where(F.col("key") > literals[part // 2 - 1])
        if part < 2 * len(pivots):
            left = left.where(F.col("key") < literals[part // 2])
    return None


def ranked(rows: DataFrame, keys: list[str], scratch: Scratch) -> DataFrame:
    """rows with their rank (from 1) by keys, counted per sorted part and not in one task."""
    placed = scratch.save(rows.orderBy(*keys).withColumn("_place", F.monotonically_increasing_id()))
    part, within = F.shiftright("_place", 33), F.col("_place").bitwiseAND((1 << 33) - 1)
    # one row per part of the sort
    sizes = dict(placed.groupBy(part.alias("part")).count().collect())
    before, offsets = 0, []
    for number in range(max(sizes, default=-1) + 1):
        offsets.append(before)
        before += sizes.get(number, 0)
    first = F.element_at(F.array(*map(F.lit, offsets or [0])).cast("array<bigint>"), (part + 1).cast("int"))
    return placed.withColumn("rank", first + within + 1).drop("_place")


def resample_to_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    buckets: int = 10_000,
    seed: int = 7,
    doc_id: str = "doc_id",
    text: str = "text",
    target_text: str = "text",
) -> DataFrame:
    """doc_id, n_features, weight, score and rank, one row per input row.

    Of the documents with at least min_words words, `percent` in a hundred are drawn: those
    with the highest scores, ties to the smaller doc_id. rank counts them from 1; it is null
    for all others. Null and empty texts have no features and weight 0. Null ids come last
    among ties. Rows that share an id are drawn one by one. Without a target text, the
    documents' rarest features weigh most; an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "target-sampling")
    gains = bucket_gains(_count_array(feature_counts(docs, buckets, text), buckets), _count_array(feature_counts(target, buckets, target_text), buckets))
    facts = docs.select(F.col(doc_id).alias("doc_id"), _weigher(gains)(F.col(text)).alias("facts")).select("doc_id", "facts.*")
    scored = facts.withColumns(
        {
            "score": F.col("weight") + gumbel_noise(F.col("doc_id"), seed),
            "_no_id": F.col("doc_id").isNull(),
            "_row": F.monotonically_increasing_id(),
        }
    )
    scored = scratch.save(scored.withColumns({"_low": -F.col("score"), "_id": F.coalesce("doc_id", F.lit(0).cast(docs.schema[doc_id].dataType))}))
    keys = ["_low", "_no_id", "_id", "_row"]
    long_enough = scored.where(F.col("n_words") >= min_words)
    last = kth_key(long_enough, keys, long_enough.count() * percent // 100, seed)
    limit = F.struct(*(F.lit(v).cast(scored.schema[c].dataType).alias(c) for c, v in zip(keys, last))) if last else None
    won = (F.col("n_words") >= min_words) & (F.struct(*keys) <= limit) if last else F.lit(False)
    output = ["doc_id", "n_features", "weight", "score", "rank"]
    winners = ranked(scored.where(won), keys, scratch)
    return winners.select(*output).unionByName(scored.where(~won).withColumn("rank", F.lit(None).cast("bigint")).select(*output))
