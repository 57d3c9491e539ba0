"""Language identification by character language models.

Each language has an interpolated Kneser-Ney model over character n-grams within
words, fitted on a bounded sample of labelled texts. The n-grams of all languages
share one sorted array of hashes per order, with a column of weights for each
language, so a single binary search serves every model. A text gets the language
with the lowest cross-entropy per character; texts whose entropy is higher than
nearly all known texts reach under their own language are marked as rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftline.llm.batches import text_slices, utf8
from driftline.llm.hashing import mix
from driftline.llm.scratch import Scratch

ORDER = 4
DISCOUNT = 0.75
#: Labelled texts per language that a model is fitted on.
MAX_TEXTS = 800
#: Share of known texts that the rejection threshold lets pass.
ACCEPTED = 0.995
_CACHED_WORDS = 300_000


def _grams(codes: np.ndarray, order: int) -> np.ndarray:
    """Hash of the characters codes[i - order + 1 : i + 1], for every i.

    codes is padded with ORDER - 1 zeros in front.
    """
    n = len(codes) - ORDER + 1
    out = np.full(n, order, dtype=np.uint64)
    for back in range(order - 1, -1, -1):
        at = ORDER - 1 - back
        out = out * np.uint64(0x100000001B3) + codes[at : at + n]
    return mix(out)


def _word_codes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Characters of all words, each word padded in front and ended by a 1; word lengths."""
    pad = "\0" * (ORDER - 1)
    texts = [w.decode("utf-8", "replace").lower() for w in words]
    codes = np.frombuffer("".join([pad + t + "\1" for t in texts]).encode("utf-32-le", "replace"), dtype="<u4")
    return codes.astype(np.uint64), np.array([len(t) + 1 for t in texts])


def _positions(lengths: np.ndarray) -> np.ndarray:
    """Indexes of the characters that are predicted, among all padded ones but the first pad."""
    starts = np.cumsum(lengths + ORDER - 1) - lengths - (ORDER - 1)
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


@dataclass
class CharacterModels:
    """Sorted n-gram hashes per order, with the weights of each language."""

    languages: list[str]
    keys: list[np.ndarray]
    terms: list[np.ndarray]
    contexts: list[np.ndarray]
    shares: list[np.ndarray]
    floor: np.ndarray
    sharpness: float = 1.0
    most_entropy: float = np.inf

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Per word the natural log-probability under each language, then its characters."""
        codes, lengths = _word_codes(words)
        at = _positions(lengths)
        p = np.broadcast_to(self.floor, (len(at), len(self.languages)))
        for order in range(1, ORDER + 1):
            p = _look_up(self.keys[order - 1], self.terms[order - 1], _grams(codes, order)[at], 0.0) + p * (
                _look_up(self.contexts[order - 1], self.shares[order - 1], _grams(np.concatenate([codes[:1] * 0, codes[:-1]]), order - 1)[at], 1.0)
                if order > 1
                else self.shares[0][0]
            )
        sums = np.add.reduceat(np.log(p), np.cumsum(lengths) - lengths, axis=0) if len(words) else np.zeros((0, len(self.languages)))
        return np.column_stack([sums, lengths])


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = values[at]
    found[keys[at] != wanted] = missing
    return found


def fit_models(samples: dict[str, Counter]) -> CharacterModels:
    """Interpolated Kneser-Ney weights from word counts per language.

    The highest order uses counts; each lower one counts the distinct characters that
    precede an n-gram.
    """
    languages = sorted(samples)
    parts: list[dict] = [{} for _ in range(ORDER)]
    links: list[dict] = [{} for _ in range(ORDER)]
    alphabet = 1
    for column, language in enumerate(languages):
        codes, lengths = _word_codes(list(samples[language]))
        weight = np.repeat(np.fromiter(samples[language].values(), np.int64), lengths)
        at = _positions(lengths)
        before = np.concatenate([codes[:1] * 0, codes[:-1]])
        alphabet = max(alphabet, len(np.unique(codes)))
        longer = None
        for order in range(ORDER, 0, -1):
            gram, context = _grams(codes, order)[at], _grams(before, order - 1)[at]
            if longer is None:
                keys, first, inverse = np.unique(gram, return_index=True, return_inverse=True)
                counts = np.bincount(inverse, weights=weight)
            else:  # one for each distinct longer n-gram that ends in this one
                _, once = np.unique(longer, return_index=True)
                keys, first, inverse = np.unique(gram[once], return_index=True, return_inverse=True)
                counts, first = np.bincount(inverse).astype(float), once[first]
            places, inverse = np.unique(context[first], return_inverse=True)
            total, kinds = np.bincount(inverse, weights=counts), np.bincount(inverse)
            parts[order - 1][column] = keys, np.maximum(counts - DISCOUNT, 0) / total[inverse]
            links[order - 1][column] = places, DISCOUNT * kinds / total
            longer = gram

    def table(columns: dict, missing: float) -> tuple[np.ndarray, np.ndarray]:
        keys = np.unique(np.concatenate([k for k, _ in columns.values()]))
        values = np.full((len(keys), len(languages)), missing, dtype=np.float32)
        for column, (k, v) in columns.items():
            values[np.searchsorted(keys, k), column] = v
        return keys, values

    terms = [table(p, 0.0) for p in parts]
    shares = [table(p, 1.0) for p in links]
    floor = np.full(len(languages), 1.0 / (2 * alphabet + 1000), dtype=np.float32)
    return CharacterModels(languages, [t[0] for t in terms], [t[1] for t in terms], [s[0] for s in shares], [s[1] for s in shares], floor)


class _TextScorer:
    """Entropy per character of whole texts, with the words seen lately remembered."""

    def __init__(self, models: CharacterModels):
        self.models = models
        self._known: dict[bytes, int] = {}
        self._rows = np.zeros((0, len(models.languages) + 1))

    def entropies(self, texts: list[bytes]) -> np.ndarray:
        """One row per text, infinite where it has no word."""
        split = [text.split() for text in texts]
        words = set().union(*split)
        new = words.difference(self._known)
        if new:
            if len(self._known) + len(new) > _CACHED_WORDS:
                self._known, self._rows, new = {}, self._rows[:0], words
            new = list(new)
            self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))
            scores = [self.models.word_scores(new[i : i + 20_000]) for i in range(0, len(new), 20_000)]
            self._rows = np.concatenate([self._rows, *scores])
        known, out = self._known, np.full((len(texts), len(self.models.languages)), np.inf)
        for i, words in enumerate(split):
            if words:
                total = self._rows[[known[word] for word in words]].sum(axis=0)
                out[i] = -total[:-1] / total[-1]
        return out


def _calibrate(models: CharacterModels, texts: list[tuple[str, bytes]]) -> None:
    """Set how sharply entropies separate languages, and the rejection threshold, on texts not fitted."""
    entropies = _TextScorer(models).entropies([text for _, text in texts])
    own = np.array([models.languages.index(lang) for lang, _ in texts])
    known = np.isfinite(entropies[:, 0])
    entropies, own = entropies[known], own[known]
    if not len(own):
        return

    def loss(sharpness: float) -> float:
        scaled = -sharpness * (entropies - entropies.min(axis=1, keepdims=True))
        return float(np.mean(np.log(np.exp(scaled).sum(axis=1)) - scaled[np.arange(len(own)), own]))

    models.sharpness = min((0.5 * 2**i for i in range(9)), key=loss)
    models.most_entropy = float(np.quantile(entropies[np.arange(len(own)), own], ACCEPTED))


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode("utf-8", "replace")))


def train_language_models(
    labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", max_texts: int = MAX_TEXTS
) -> CharacterModels | None:
    """Models of every language in labelled, from max_texts whole texts of each.

    The sample is the same for the same rows. One text in five is held back to set
    the rejection threshold and the scale of the scores. Without any labelled text
    there is no model.
    """
    scratch = Scratch(labelled.sparkSession, "language-id")
    rows = labelled.where(F.col(lang).isNotNull() & (F.length(F.col(text)) > 0))
    keyed = rows.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), F.xxhash64(F.col(doc_id)).alias("draw"))
    draw = Window.partitionBy("lang").orderBy("draw", "doc_id")
    chosen = scratch.save(keyed.withColumn("place", F.row_number().over(draw)).where(F.col("place") <= max_texts).select("doc_id", "place"))
    sample = rows.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), F.col(text).alias("text")).join(chosen, "doc_id")

    def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for language, body in zip(batch.column("lang").to_pylist(), utf8(batch.column("text"))):
                counts.update((language, word) for word in set(body.split()))  # one text full of one word is one voice
            columns = [k[0] for k in counts], [k[1].decode() for k in counts], list(counts.values())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], ["lang", "word", "n"])

    fitted = sample.where("place % 5 != 0").select("lang", "text").mapInArrow(word_counts, "lang string, word string, n bigint")
    samples: dict[str, Counter] = {}
    for row in fitted.groupBy("lang", "word").agg(F.sum("n").alias("n")).toLocalIterator():
        samples.setdefault(row["lang"], Counter())[row["word"].encode()] = row["n"]
    if not samples:
        return None
    models = fit_models(samples)
    held = sample.where("place % 5 = 0").select("lang", "text").toLocalIterator()
    _calibrate(models, [(r["lang"], r["text"].encode()) for r in held if r["lang"] in samples])
    return models


def identify_languages(docs: DataFrame, models: CharacterModels | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, lang_pred, score (0 to 1), entropy and rejected, one row per input row.

    lang_pred is "und", with a score of 0, for texts that are null or have no letter, and
    for all if there is no model. rejected marks texts unlike any known language; their
    best guess stays in lang_pred.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _TextScorer(shared.value) if shared.value else None
        for batch in batches:
            texts, out = batch.column("text"), []
            for start, stop in text_slices(texts, 4 << 20):
                part = utf8(texts.slice(start, stop - start))
                entropies = scorer.entropies(part) if scorer else [None] * len(part)
                for body, entropy in zip(part, entropies):
                    if entropy is None or not _has_letter(body):
                        out.append(("und", 0.0, None, True))
                        continue
                    best = int(np.argmin(entropy))
                    odds = np.exp(-scorer.models.sharpness * (entropy - entropy[best])).sum()
                    out.append((scorer.models.languages[best], float(1 / odds), float(entropy[best]), bool(entropy[best] > scorer.models.most_entropy)))
            columns = zip(*out) if out else [[]] * 4
            types = pa.string(), pa.float64(), pa.float64(), pa.bool_()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))], ["doc_id", "lang_pred", "score", "entropy", "rejected"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(rows, f"doc_id {id_type}, lang_pred string, score double, entropy double, rejected boolean")
