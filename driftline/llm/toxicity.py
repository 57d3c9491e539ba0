"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

The examples are a bounded sample of distinct labelled texts; copies count once.
Their terms are all those whose presence differs between the two labels by more
than chance (chi-squared), so that a single telling word in a long text counts. An inverted index over the examples is cut
into blocks, with the largest weight of each term per block: blocks are scored in
order of the bound this gives, until no other block can hold a nearer example, so
the neighbours are exact. They vote with weights by similarity, and a logistic
curve fitted on the examples themselves, each without its own vote, turns votes
into calibrated scores. The neighbours come with the score as evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.scratch import Scratch

#: Labelled texts in the index.
MAX_EXAMPLES = 12_000
#: Chi-squared above which a term is telling: chance alone exceeds it once in 10 million terms.
TELLING = 28.0
NEIGHBOURS = 15
BLOCK_ROWS = 128
#: Weight of the share of toxic examples among the votes.
PRIOR = 0.5
_TERM = re.compile(r"[^\W\d_]+")


def text_terms(text: str | None) -> Counter:
    """Words of letters, in lower case, with their numbers."""
    return Counter(_TERM.findall(text.lower())) if text else Counter()


def term_frequencies(text: str | None, terms: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Places of the terms that a text holds, in order, and their frequencies by logarithm."""
    found = text_terms(text)
    held = sorted((terms[t], found[t]) for t in found.keys() & terms.keys())
    places, counts = np.array(held, dtype=np.int64).reshape(-1, 2).T
    return places, 1 + np.log(counts)


@dataclass
class ExampleIndex:
    """Block-max inverted index of labelled examples.

    columns lists the terms that occur in each block, weights their weights by row.
    """

    terms: dict[str, int]
    idf: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    columns: list[np.ndarray]
    weights: list[np.ndarray]
    bounds: np.ndarray
    slope: float = 4.0
    shift: float = -2.0

    @staticmethod
    def build(terms: list[str], examples: list[tuple[int, int, list[int], list[float]]]) -> ExampleIndex:
        """examples: id, label (0 or 1), places of the terms that occur and their frequencies."""
        examples = sorted(examples, key=lambda e: (e[2], e[0]))  # like texts share blocks, which tightens bounds
        holders = np.bincount([place for e in examples for place in e[2]], minlength=len(terms))
        idf = np.log((1 + len(examples)) / (1 + holders)) + 1
        columns, weights = [], []
        bounds = np.zeros((len(terms), -(-len(examples) // BLOCK_ROWS)), dtype=np.float32)
        for block in range(bounds.shape[1]):
            part = examples[block * BLOCK_ROWS : (block + 1) * BLOCK_ROWS]
            present = np.array(sorted({place for e in part for place in e[2]}), dtype=np.int64)
            held = np.zeros((len(part), len(present)), dtype=np.float32)
            for i, (_, _, places, frequencies) in enumerate(part):
                held[i, np.searchsorted(present, places)] = frequencies
            held *= idf[present]
            held /= np.maximum(np.linalg.norm(held, axis=1, keepdims=True), 1e-9)
            bounds[present, block] = held.max(axis=0)
            columns.append(present)
            weights.append(held)
        ids, labels = (np.array([e[i] for e in examples], dtype=np.int64) for i in (0, 1))
        return ExampleIndex({t: i for i, t in enumerate(terms)}, idf, ids, labels, columns, weights, bounds)

    def nearest(self, places: np.ndarray, values: np.ndarray, k: int, leave_out: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the k nearest examples that share a term; ties to the earlier row.

        values are the TF-IDF weights of the terms at places.
        """
        if not len(places) or not self.weights:
            return np.zeros(0, dtype=np.int64), np.zeros(0)
        query = values / np.linalg.norm(values)
        bounds = self.bounds[places]
        most = query @ bounds
        rows, scores = np.zeros(0, dtype=np.int64), np.zeros(0)
        for block in np.argsort(-most, kind="stable"):
            if most[block] <= 0 or len(rows) == k and most[block] < scores[-1] - 1e-6:
                break
            here = np.flatnonzero(bounds[:, block])
            found = self.weights[block][:, np.searchsorted(self.columns[block], places[here])] @ query[here]
            new = np.flatnonzero(found > (scores[-1] - 1e-6 if len(rows) == k else 0))
            rows, scores = np.append(rows, new + block * BLOCK_ROWS), np.append(scores, found[new])
            if leave_out is not None:
                scores, rows = scores[rows != leave_out], rows[rows != leave_out]
            best = np.lexsort([rows, -np.round(scores, 6)])[:k]
            rows, scores = rows[best], scores[best]
        return rows, scores

    def vote(self, rows: np.ndarray, scores: np.ndarray) -> float:
        """Share of toxic neighbours by weight; farther ones weigh less, by the square of the cosine."""
        weight = np.square(scores)
        prior = self.labels.mean() if len(self.labels) else 0.0
        return float((weight @ self.labels[rows] + PRIOR * prior) / (weight.sum() + PRIOR))

    def calibrate(self) -> None:
        """Fit the logistic curve from votes to labels by Newton steps."""
        if len(set(self.labels.tolist())) < 2:
            return
        votes = []
        for row in range(len(self.ids)):
            values = self.weights[row // BLOCK_ROWS][row % BLOCK_ROWS]
            held = np.flatnonzero(values)
            votes.append(self.vote(*self.nearest(self.columns[row // BLOCK_ROWS][held], values[held], NEIGHBOURS, leave_out=row)))
        x = np.column_stack([np.array(votes), np.ones(len(votes))])
        w = np.array([self.slope, self.shift])
        for _ in range(25):
            p = 1 / (1 + np.exp(-x @ w))
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (self.labels - p) - 1e-3 * w)
            w = w + np.clip(step, -2, 2)
        self.slope, self.shift = w.tolist()

    def score(self, text: str | None) -> tuple[float, np.ndarray, np.ndarray]:
        """Calibrated score of a text, with the rows and cosines of its neighbours."""
        places, frequencies = term_frequencies(text, self.terms)
        rows, cosines = self.nearest(places, frequencies * self.idf[places], NEIGHBOURS)
        return 1 / (1 + np.exp(-self.slope * self.vote(rows, cosines) - self.shift)), rows, cosines


def _term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, labels = [], []
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            found = text_terms(text)
            terms += found
            labels += [label] * len(found)
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array(labels, pa.int64())], ["term", "label"])


def learn_examples(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", max_examples: int = MAX_EXAMPLES
) -> ExampleIndex:
    """Index of at most max_examples distinct texts of docs that labels marks 0 or 1.

    labels shares the id column with docs; other values and nulls are skipped, and an
    id or text labelled several times counts as toxic if any label says so. Terms and index
    are of bounded size, and only they reach the driver.
    """
    scratch = Scratch(docs.sparkSession, "toxicity")
    marked = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(doc_id).alias("id")).agg(F.max(F.col(label).cast("long")).alias("label"))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.unhex(F.md5(text)).alias("digest")).where("text is not null")
    distinct = texts.select("id", "digest").join(marked, "id").groupBy("digest").agg(F.min("id").alias("id"), F.max("label").alias("label"))
    chosen = scratch.save(distinct.orderBy(F.xxhash64("digest"), "digest").limit(max_examples))
    sample = scratch.save(texts.join(F.broadcast(chosen), ["id", "digest"]).dropDuplicates(["digest"]).drop("digest"))
    total, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    counts = sample.select("text", "label").mapInArrow(_term_rows, "term string, label bigint").groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("t"))
    n, t = F.col("n").cast("double"), F.col("t").cast("double")
    expected = n * toxic / max(total, 1)
    spread = expected * (1 - F.lit(toxic / max(total, 1))) * (1 - n / max(total, 1))
    telling = F.when(spread > 0, F.pow(F.greatest(F.abs(t - expected) - 0.5, F.lit(0.0)), 2) / spread)
    terms = sorted(row["term"] for row in counts.where(telling > TELLING).select("term").collect())
    places = {term: i for i, term in enumerate(terms)}

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [term_frequencies(text, places) for text in batch.column("text").to_pylist()]
            held, often = pa.array([f[0] for f in found], pa.list_(pa.int64())), pa.array([f[1] for f in found], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), held, often], ["id", "label", "places", "frequencies"])

    id_type = sample.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, label bigint, places array<bigint>, frequencies array<double>"
    examples = [tuple(row) for row in sample.select("id", "label", "text").mapInArrow(vectors, schema).collect()]
    index = ExampleIndex.build(terms, examples)
    index.calibrate()
    return index


def score_toxicity(docs: DataFrame, index: ExampleIndex, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, score (0 to 1), predicted (1 from 0.5 on) and evidence, one row per input row.

    evidence lists the nearest examples with their cosine. Texts that share no telling
    term with any example, null and empty ones among them, have none and get the score
    of the example average.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(index)
    evidence = pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            scores, near = [], []
            for body in batch.column("text").to_pylist():
                score, found, cosines = known.score(body)
                scores.append(float(score))
                near.append([{"doc_id": i, "cosine": c} for i, c in zip(known.ids[found].tolist(), cosines.tolist())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array([int(s >= 0.5) for s in scores], pa.int32()), pa.array(near, pa.list_(evidence))],
                ["doc_id", "score", "predicted", "evidence"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(rows, f"doc_id {id_type}, score double, predicted int, evidence array<struct<doc_id:bigint,cosine:double>>")
