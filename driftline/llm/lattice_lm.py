"""Document likelihood from a lattice of subword segmentations.

The pieces of an existing subword vocabulary span a lattice over each word. Their
scores start from the vocabulary's own ranking and are then fitted to all distinct
training words by expected counts; every piece keeps some weight. A forward recursion sums over all segmentations, so a word
gets its marginal probability, whether or not it was seen in training. Seen words
add an edge over the whole word, weighted by discounted training counts; what the
discount frees goes to the subword lattice. A text is scored under the statistics
of each language of the training part and of all together, and its probability is
their mixture; its own language label is not used.

Word counts cover the whole training part. Words with a large share of all tokens
(there are provably few) are sent to every task; the others are joined.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.llm.batches import text_slices, utf8
from driftline.llm.scratch import Scratch

#: A word is frequent if it makes up at least this share of the tokens, so there
#: cannot be more than a million such words.
FREQUENT = 1e-6
FIT_PASSES = 6
#: Share of the vocabulary's own ranking in the fitted scores, so that a piece no
#: training word needs can still spell a new one.
RANKING = 0.01
#: Prior weight of the statistics over all languages.
GENERAL = 0.01
_START = "▁"
_TINY = 1e-12
#: Counts held by a task before it passes them on.
_FLUSH = 2_000_000


class PieceLattice:
    """Probabilities of pieces, and the marginal probability of words under them."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.longest = max(map(len, pieces), default=1)

    def _forward(self, text: str) -> tuple[list[float], float]:
        """Scaled sums over the segmentations of each prefix, and the log of the scale."""
        n, get, longest = len(text), self.pieces.get, self.longest
        sums, log_scale = [1.0] + [0.0] * n, 0.0
        for i in range(n):
            here = sums[i]
            sums[i + 1] += here * _TINY  # any character, also one that no piece holds
            for j in range(i + 1, min(n, i + longest) + 1):
                p = get(text[i:j])
                if p:
                    sums[j] += here * p
            if here < 1e-150:
                top = max(sums[i + 1 : i + longest + 1])
                for j in range(i + 1, min(n, i + longest) + 1):
                    sums[j] /= top
                log_scale += math.log(top)
        return sums, log_scale

    def log_probability(self, word: str) -> float:
        """Natural logarithm of the word's marginal probability."""
        sums, log_scale = self._forward(_START + word)
        return math.log(sums[-1]) + log_scale


def spell(words: list[str], numbers: dict[str, int]) -> pa.Array:
    """Lattice of each word: its edges as pairs of 32-bit numbers, end and piece, by end.

    A character that is no piece gets an edge with the number after the last piece.
    """
    longest, unknown, get = max(map(len, numbers), default=1), len(numbers), numbers.get
    edges: list[int] = []
    stops = [0]
    for word in words:
        text = _START + word
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - longest), end - 1):
                piece = get(text[start:end])
                if piece is not None:
                    edges += end, piece
            edges += end, get(text[end - 1], unknown)
        stops.append(4 * len(edges))
    buffers = [None, pa.py_buffer(np.array(stops, dtype=np.int64)), pa.py_buffer(np.array(edges, dtype=np.int32))]
    return pa.Array.from_buffers(pa.large_binary(), len(words), buffers).cast(pa.binary())


def expected_uses(lattices: pa.Array, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expected number of uses of each piece over all segmentations of the words.

    scores are logarithms of probabilities. All words advance together, by one
    character at a time.
    """
    lattices = lattices.cast(pa.large_binary())
    stops = np.frombuffer(lattices.buffers()[1], dtype=np.int64)[lattices.offset : lattices.offset + len(lattices) + 1]
    if stops[0] == stops[-1]:
        return np.zeros(len(scores))
    end, piece = np.frombuffer(lattices.buffers()[2], dtype=np.int32)[stops[0] // 4 : stops[-1] // 4].reshape(-1, 2).T
    stops = (stops - stops[0]) // 8
    last = np.cumsum(end[stops[1:] - 1] + 1, dtype=np.int64) - 1  # where each word is complete
    target = np.repeat(last - end[stops[1:] - 1], np.diff(stops)) + end
    order = np.argsort(end, kind="stable")
    end, piece, target = end[order], piece[order], target[order]
    origin, score = target - lengths[piece], scores[piece]
    cuts = np.searchsorted(end, np.arange(1, end[-1] + 2)).tolist()
    steps = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
    sums = np.zeros(last[-1] + 1)
    for step in steps:
        first = np.flatnonzero(np.diff(target[step], prepend=-1))
        sums[target[step][first]] = np.logaddexp.reduceat(sums[origin[step]] + score[step], first)
    uses = np.exp(sums[origin] + score - sums[target])
    passed = np.zeros(len(sums))
    passed[last] = 1
    for step in reversed(steps):
        uses[step] *= passed[target[step]]
        passed[origin[step]] += uses[step]  # edges with one end begin at different places
    return np.bincount(piece, uses, len(scores))


def read_pieces(model: str) -> dict[str, float]:
    """Pieces of a SentencePiece vocabulary file, weighted by their rank.

    The file ranks pieces by falling score; frequencies fall about as fast as ranks rise.
    """
    from sentencepiece import SentencePieceProcessor

    vocabulary = SentencePieceProcessor(model_file=model)
    plain = [i for i in range(len(vocabulary)) if not (vocabulary.IsControl(i) or vocabulary.IsUnknown(i) or vocabulary.IsByte(i))]
    ranked = sorted(plain, key=vocabulary.GetScore, reverse=True)
    weights = {vocabulary.IdToPiece(i): 1 / (rank + 50) for rank, i in enumerate(ranked)}
    for piece in [p for p in weights if len(p) == 1]:
        weights[piece] = 1 / 100
    weights.setdefault(_START, 1 / 100)
    total = sum(weights.values())
    return {piece: weight / total for piece, weight in weights.items()}


def _fit_pieces(words: DataFrame, pieces: dict[str, float], scratch: Scratch) -> PieceLattice:
    """Fit piece probabilities to all distinct training words."""
    numbers = {piece: i for i, piece in enumerate(pieces)}
    lengths, ranking = np.array([*map(len, pieces), 1]), np.array(list(pieces.values()))

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("word")
            for start, stop in text_slices(column, 1 << 17):
                yield pa.RecordBatch.from_arrays([spell(column.slice(start, stop - start).to_pylist(), numbers)], ["lattice"])

    lattices = scratch.save(words.where("n > 0").select("word").mapInArrow(spelled, "lattice binary"))
    fitted = ranking
    for _ in range(FIT_PASSES):
        scores = np.log([*fitted, _TINY])

        def expected(batches: Iterator[pa.RecordBatch], scores: np.ndarray = scores) -> Iterator[pa.RecordBatch]:
            uses = np.zeros(len(scores))
            for batch in batches:
                uses += expected_uses(batch.column("lattice"), scores, lengths)
            used = np.flatnonzero(uses[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used])], ["piece", "uses"])

        found = lattices.mapInArrow(expected, "piece bigint, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).collect()
        if not found:
            break
        uses = np.zeros(len(ranking))
        uses[[row["piece"] for row in found]] = [row["uses"] for row in found]
        fitted = (1 - RANKING) * uses / uses.sum() + RANKING * ranking
    scratch.drop(lattices)
    return PieceLattice(dict(zip(pieces, fitted.tolist())))


def _word_rows(languages: int):
    """Words of all texts with their number in training texts, in all and per language."""
    names = ["word", *(f"n{i}" for i in range(languages + 1))]

    def rows(words: dict[bytes, list[int]]) -> pa.RecordBatch:
        counts = zip(*words.values()) if words else [[]] * (languages + 1)
        return pa.RecordBatch.from_arrays([pa.array([w.decode() for w in words], pa.string()), *(pa.array(c, pa.int64()) for c in counts)], names)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[bytes, list[int]] = {}
        for batch in batches:
            for text, place in zip(utf8(batch.column("text")), batch.column("place").to_pylist()):
                for word, times in Counter(text.lower().split()).items():
                    counts = words.get(word)
                    if counts is None:
                        counts = words[word] = [0] * (languages + 1)
                    if place is not None:  # part of the training texts
                        counts[0] += times
                        if place:
                            counts[place] += times
                if len(words) * (languages + 1) > _FLUSH:
                    yield rows(words)
                    words = {}
        yield rows(words)

    return count_words


def _word_key(word: bytes) -> int:
    """The value of Spark's xxhash64 for a string."""
    key = xxhash.xxh64_intdigest(word, seed=42)
    return key - (1 << 64) if key >> 63 else key


def score_documents(
    docs: DataFrame, pieces: str, held_out: str = "held_out", doc_id: str = "doc_id", text: str = "text", lang: str = "lang"
) -> DataFrame:
    """Log10 probability of each whole text, beside that of an add-one word model.

    Rows whose boolean held_out column is true are scored but not learned from (null
    counts as false). pieces is the path of a SentencePiece vocabulary, read by the
    driver only. Texts are sequences of words with A-Z in lower case, followed by one
    end token. Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and
    score, one row per input row; a null or empty text is the end token alone.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "lattice-lm")
    docs = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"), F.coalesce(F.col(held_out), F.lit(False)).alias("held_out")
    )
    training = docs.where(~F.col("held_out"))
    ends = training.count()
    common = training.where("lang is not null").groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    shares = [GENERAL, *((1 - GENERAL) * row["count"] / sum(r["count"] for r in common) for row in common)] if common else [1.0]
    models = range(len(shares))

    place = F.lit(0)
    for i, row in enumerate(common, 1):
        place = F.when(F.col("lang") == row["lang"], i).otherwise(place)
    counted = docs.select("text", F.when(~F.col("held_out"), place).alias("place")).mapInArrow(
        _word_rows(len(common)), "word string, " + ", ".join(f"n{i} bigint" for i in models)
    )
    words = scratch.save(counted.groupBy("word").agg(*(F.sum(f"n{i}").alias(f"n{i}") for i in models)).withColumnRenamed("n0", "n"))
    each = ["n", *(f"n{i}" for i in models[1:])]
    once, twice, *sums = words.agg(
        F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2), *(F.coalesce(F.sum(c), F.lit(0)) for c in each), *(F.count_if(F.col(c) > 0) for c in each)
    ).first()
    totals, types = np.array(sums[: len(each)], dtype=float), np.array(sums[len(each) :], dtype=float)
    tokens, distinct = sums[0] + ends, int(types[0]) + (ends > 0)
    discount = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
    freed = np.where(types > 0, discount * types / np.maximum(totals, 1), 1.0)
    going_on = (sums[0] + 1) / (tokens + 2)  # the chance that a token is a word, not the end
    lattice = spark.sparkContext.broadcast(_fit_pieces(words, read_pieces(pieces), scratch))
    base_total = math.log10(tokens + distinct + 1)
    names = [f"s{i}" for i in models]

    def word_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_probability = lattice.value.log_probability
        for batch in batches:
            spelled = np.array([log_probability(word) for word in batch.column("word").to_pylist()]) + math.log(freed[0])
            counts = np.stack([batch.column(c).to_numpy() for c in each], axis=1)
            seen = np.maximum(counts - discount, 0) / np.maximum(totals, 1)
            with np.errstate(divide="ignore"):
                general = np.logaddexp(np.log(seen[:, 0]), spelled)
                scores = np.logaddexp(np.log(seen), np.log(freed) + general[:, None])
            scores[:, 0] = general
            scores = (scores + math.log(going_on)) / math.log(10)
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), *(pa.array(c) for c in scores.T)], ["word", "n", *names])

    base = F.log10(F.col("n") + 1) - base_total
    scored = words.mapInArrow(word_scores, "word string, n bigint, " + ", ".join(f"{c} double" for c in names)).withColumn("base", base)
    scored = scratch.save(scored)
    frequent = F.col("n") >= FREQUENT * max(1, len(models) / 13) * tokens + 1  # with more columns, fewer words
    columns = ["base", *names]
    top = {row[0].encode(): row[1:] for row in scored.where(frequent).select("word", *columns).toLocalIterator()}
    head = spark.sparkContext.broadcast(({word: i for i, word in enumerate(top)}, np.array(list(top.values())).reshape(-1, len(columns))))
    del top
    end_scores = np.array([math.log10(ends + 1) - base_total, *[math.log10(1 - going_on)] * len(names)])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values = head.value
        numbers = count(TaskContext.get().partitionId() << 40)
        for batch in batches:
            sizes, sums, rare = [], [], ([], [], [])
            for text in utf8(batch.column("text")):
                number, found = next(numbers), text.lower().split()
                hits = [known[word] for word in found if word in known]
                if len(hits) < len(found):
                    others = Counter([word for word in found if word not in known])
                    rare[0].extend([number] * len(others))
                    rare[1].extend(map(_word_key, others))
                    rare[2].extend(others.values())
                sizes.append((number, len(found) + 1, len(hits) + (ends > 0)))
                sums.append(values[hits].sum(axis=0) + end_scores)
            more = len(rare[0])
            sizes, sums = np.array(sizes, dtype=np.int64).reshape(-1, 3), np.array(sums).reshape(-1, len(columns))

            def padded(column: pa.Array, missing: int = more) -> pa.Array:
                return pa.concat_arrays([column, pa.nulls(missing, column.type)])

            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([sizes[:, 0], np.array(rare[0], dtype=np.int64)])),
                    *(padded(batch.column(c)) for c in ("doc_id", "held_out")),
                    *(padded(pa.array(c)) for c in (*sizes[:, 1:].T, *sums.T)),
                    *(pa.concat_arrays([pa.nulls(len(sizes), pa.int64()), pa.array(c, pa.int64())]) for c in rare[1:]),
                ],
                ["row", "doc_id", "held_out", "n_tokens", "n_known", *columns, "word", "times"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    doubles = ", ".join(f"{c} double" for c in columns)
    parts = scratch.save(
        docs.select("doc_id", "held_out", "text").mapInArrow(
            rows, f"row bigint, doc_id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, {doubles}, word bigint, times bigint"
        )
    )
    rare = (
        parts.where("word is not null")
        .select("row", "word", "times")
        .join(scored.where(~frequent).select(F.xxhash64("word").alias("word"), "n", *columns), "word")
        .groupBy("row")
        .agg(F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("known"), *(F.sum(F.col("times") * F.col(c)).alias(f"rare_{c}") for c in columns))
    )
    whole = parts.where("word is null").join(rare, "row", "left")

    def total(c: str) -> Column:
        return F.col(c) + F.coalesce(f"rare_{c}", F.lit(0.0))

    mixed = [total(c) + math.log10(share) for c, share in zip(names, shares)]
    best = F.greatest(*mixed) if len(mixed) > 1 else mixed[0]
    return whole.withColumn("best", best).select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        total("base").alias("base_score"),
        (F.col("best") + F.log10(sum(F.pow(F.lit(10.0), m - F.col("best")) for m in mixed))).alias("score"),
    )
