"""Packing tokenised documents into training sequences by vector best fit.

Each sequence has three capacities: tokens, documents, and attention cost (the sum
of squared piece lengths). Pieces are placed longest first. Among the open
sequences that hold the piece under every capacity, the one is taken whose
residual vector suits it best: by largest weighted dot product of demand and
residual, or by smallest norm of what would be left.

Pieces are dealt by hash into groups of about GROUP_PIECES, and each group is
packed by one task: only the last sequences of a group can stay part empty.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.batches import text_slices, utf8
from driftline.llm.scratch import Scratch

GROUP_PIECES = 16_384
#: Half of the words that a Python worker remembers.
_CACHED_WORDS = 250_000
#: Punctuation that a tokeniser separates from the letters before it. The apostrophe
#: is not among them, as it can begin a contraction.
_CLOSING = b"!#$%&()*+,-./:;=?@[]^_`{}~\""
_PIECES = "piece int, start bigint, length bigint, ids_crc32 bigint"


class WordTokenizer:
    """Token ids of whole texts, made word by word.

    Only for byte-level vocabularies with word ends, whose tokens never cross white
    space. Known words are remembered in two generations: when the younger is full it replaces
    the older, from which words still in use are taken over. So frequent words are tokenised
    once per Python worker. Words that differ in case or in punctuation at their end share
    that work.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        suffix = json.loads(self._tokenizer.to_str())["model"]["end_of_word_suffix"]
        self._ends = np.zeros(self._tokenizer.get_vocab_size(), dtype=bool)
        self._ends[[i for token, i in self._tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self._known: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of UTF-8 texts as little-endian unsigned 32-bit numbers."""
        split = [text.split() for text in texts]
        words = set().union(*split)
        if len(self._known) > _CACHED_WORDS:
            self._known, self._older = {}, self._known
        known, older = self._known, self._older
        new = words.difference(known)
        used = new.intersection(older)
        known.update((word, older[word]) for word in used)
        self._learn(new - used)
        return [b"".join([known[word] for word in words]) for words in split]

    def _learn(self, words: set[bytes]) -> None:
        known, composed, whole = self._known, [], set()
        plain = {word for word in words if word.islower() and word.isalpha()}
        for word in words - plain:
            stem = word.rstrip(_CLOSING)
            # the vocabulary composes first, which splits some letters into a letter and a mark
            if stem.isalpha() or unicodedata.normalize("NFC", stem.decode()).lower().isalpha():
                composed.append((word, stem.lower(), word[len(stem) :]))
            else:
                whole.add(word)
        plain.update(stem for _, stem, _ in composed if stem not in known)
        self._learn_letters(list(plain))
        whole.update(tail for tail in {c[2] for c in composed} if tail and tail not in known)
        if whole:
            found = self._tokenizer.encode_batch_fast([w.decode() for w in whole], add_special_tokens=False)
            known.update((word, np.array(f.ids, dtype="<u4").tobytes()) for word, f in zip(whole, found))
        known.update((word, known[stem] + known[tail] if tail else known[stem]) for word, stem, tail in composed)

    def _learn_letters(self, words: list[bytes]) -> None:
        """Tokenise words of letters in one call; each ends where a word end stands."""
        for at in range(0, len(words), 20_000):
            part = words[at : at + 20_000]
            found = self._tokenizer.encode_batch_fast([b" ".join(part).decode()], add_special_tokens=False)[0]
            ids = np.array(found.ids, dtype="<u4")
            stops = (4 * (np.flatnonzero(self._ends[ids]) + 1)).tolist()
            data = ids.tobytes()
            self._known.update((word, data[a:b]) for word, a, b in zip(part, [0, *stops[:-1]], stops, strict=True))


@lru_cache(maxsize=1)
def _word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, so later tasks find the words of earlier ones."""
    return WordTokenizer(path)


def _piece_rows(tokenizer: str, end_id: int, max_tokens: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, end, width = _word_tokenizer(tokenizer), np.array([end_id], dtype="<u4").tobytes(), 4 * max_tokens
        for batch in batches:
            owner, out, texts = [], [], batch.column("text")
            for start, stop in text_slices(texts, 8 << 20):
                for i, ids in enumerate(encoder.encode(utf8(texts.slice(start, stop - start))), start):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), width)):
                        part = ids[at : at + width]
                        owner.append(i)
                        out.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*out) if out else [[]] * 4
            types = pa.int32(), pa.int64(), pa.int64(), pa.int64()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return rows


def tokenize_pieces(docs: DataFrame, tokenizer: str, max_tokens: int, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every document's token runs.

    A document is its ids followed by end_id, so a null or empty text has one token.
    Only documents of more than max_tokens are cut.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return docs.mapInArrow(_piece_rows(tokenizer, end_id, max_tokens), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_PIECES}")


def best_fit(lengths: np.ndarray, capacities: tuple[int, int, int], rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece.

    capacities are tokens, documents and attention cost per sequence. rule is "norm"
    or "dot". Ties go to the sequence opened first.
    """
    limit = np.array(capacities, dtype=np.float64)
    demand = np.stack([lengths, np.ones(len(lengths)), np.square(lengths.astype(np.float64))], axis=1)
    if len(lengths) and (demand.max(axis=0) > limit).any():
        raise ValueError("a piece exceeds a capacity of an empty sequence")
    weight = demand.mean(axis=0) / limit if len(lengths) else limit
    order = np.argsort(-lengths, kind="stable")
    least = demand[order[-1]] if len(order) else limit
    left = np.empty((len(lengths), 3))
    number = np.empty(len(lengths), dtype=np.int64)
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    used = opened = 0
    for i in order:
        need = demand[i]
        room = left[:used] - need
        fits = np.flatnonzero((room >= 0).all(axis=1))
        if len(fits):
            if rule == "dot":
                score = -((left[fits] / limit) * (need / limit) * weight).sum(axis=1)
            else:
                score = (np.square(room[fits] / limit) * weight).sum(axis=1)
            bin_ = fits[np.argmin(score)]
        else:
            bin_ = used
            left[bin_], number[bin_] = limit, opened
            used, opened = used + 1, opened + 1
        sequence[i], offset[i] = number[bin_], limit[0] - left[bin_, 0]
        left[bin_] -= need
        if (left[bin_] < least).any():  # closed: nothing that is still to come fits
            used -= 1
            left[bin_], number[bin_] = left[used], number[used]
    return sequence, offset


def _pack_group(capacities: tuple[int, int, int], rule: str):
    def pack(table: pa.Table) -> pa.Table:
        sequence, offset = best_fit(table.column("length").to_numpy(), capacities, rule)
        number = table.column("bucket").to_numpy() * (1 << 32) + sequence
        return table.drop_columns(["bucket"]).append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset))

    return pack


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    max_tokens: int = 4096,
    max_documents: int | None = None,
    max_attention: int | None = None,
    end_id: int = 1,
    rule: str = "norm",
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Where each piece of each document goes: its sequence_id and offset.

    tokenizer is the path of a vocabulary file for the tokenizers library, present on
    every executor. Without max_documents or max_attention, those capacities are such
    that the tokens decide alone. Repeated rows are packed as often as they occur; an
    empty table gives an empty result.
    """
    capacities = (max_tokens, max_documents or max_tokens, max_attention or max_tokens**2)
    scratch = Scratch(docs.sparkSession, "packing")
    pieces = scratch.save(tokenize_pieces(docs, tokenizer, max_tokens, end_id, doc_id, text))
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id bigint, offset bigint"
    return dealt.groupBy("bucket").applyInArrow(_pack_group(capacities, rule), schema)
