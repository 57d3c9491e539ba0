"""Conversations as token sequences with a loss mask.

Roles and texts are encoded apart from each other and from the marks between them, which
are reserved ids that no text can produce. So a text never changes the structure, however
it is worded, and the tokens of a text don't depend on what stands beside it. As the
sequences can also be read as plain text, strings in a role or text that look like a mark
are escaped by backslashes, which can be undone exactly.

Turns are encoded where they lie. Only then are they gathered by conversation, in order,
and cut into sequences as they pass by, so a conversation of any length needs no memory.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftline.llm.scratch import Scratch

#: What stands before a role, between role and text, and after the text.
MARKS = ("<turn>", "<text>", "</turn>")
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_LOOKALIKE = re.compile(r"(\\*)(" + "|".join(MARKS) + r"|\Z)")
_ROWS = 512


def escape(text: str) -> str:
    """text with each string that looks like a mark behind an odd number of backslashes.

    Backslashes right before such a string, or at the end, are doubled.
    """
    if text.endswith("\\") or any(mark in text for mark in MARKS):
        return _LOOKALIKE.sub(lambda m: m[1] * 2 + ("\\" + m[2] if m[2] else ""), text)
    return text


def unescape(text: str) -> str:
    """The text that escape() was given."""
    if "\\" in text:
        return _LOOKALIKE.sub(lambda m: m[1][: len(m[1]) // 2] + m[2], text)
    return text


class ChatVocabulary:
    """Ranks of a byte-level vocabulary, with ids for the marks after its last one."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._text = tiktoken.Encoding("text", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.begin, self.text, self.end = range(max(ranks.values()) + 1, max(ranks.values()) + 4)

    def encode(self, text: str) -> list[int]:
        return self._text.encode_ordinary(text)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids without marks."""
        return self._text.decode_bytes(ids.tolist()).decode()


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> ChatVocabulary:
    """One vocabulary per Python worker."""
    return ChatVocabulary(path)


def assemble(vocabulary: ChatVocabulary, turns: list[tuple[str, str]], learned: frozenset[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all turns in a row, whether each counts for the loss, and where each turn begins.

    turns are pairs of role and text; the texts of the roles in `learned` count.
    """
    ids: list[int] = []
    bounds, edges = [0], []
    for role, text in turns:
        ids += [vocabulary.begin, *vocabulary.encode(escape(role)), vocabulary.text]
        start = len(ids)
        ids += vocabulary.encode(escape(text))
        if role in learned:
            edges.append((start, len(ids)))
        ids.append(vocabulary.end)
        bounds.append(len(ids))
    change = np.zeros(len(ids) + 1, dtype=np.int64)
    for start, stop in edges:
        change[start] += 1
        change[stop] -= 1
    return np.array(ids, dtype=np.int32), np.cumsum(change[:-1]).astype(bool), np.array(bounds, dtype=np.int32)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def _encode_turns(vocabulary: str, learned: frozenset[str]):
    def encode(roles: pa.Array, texts: pa.Array) -> pa.Array:
        turns = list(zip(roles.fill_null("").to_pylist(), texts.fill_null("").to_pylist()))
        ids, loss, bounds = assemble(_vocabulary(vocabulary), turns, learned)
        return pa.StructArray.from_arrays([_lists(ids, bounds), _lists(loss, bounds)], ["ids", "loss"])

    return F.arrow_udf(encode, "struct<ids:array<int>,loss:array<boolean>>").asNondeterministic()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, np.ndarray, np.ndarray]]:
    """conv_id, ids and loss of each row; the arrays are views of the batch."""
    for batch in batches:
        ids, loss = batch.column("ids"), batch.column("loss")
        bounds, ids = ids.offsets.to_numpy(), ids.values.to_numpy()
        loss_bounds, loss = loss.offsets.to_numpy(), loss.values.to_numpy(zero_copy_only=False)
        for i, conversation in enumerate(batch.column("conv_id").to_pylist()):
            yield conversation, ids[bounds[i] : bounds[i + 1]], loss[loss_bounds[i] : loss_bounds[i + 1]]


def _cut(parts: Iterator[np.ndarray], width: int) -> Iterator[np.ndarray]:
    """The joined parts in pieces of width rows; the last may be shorter."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part)
        if size >= width:
            whole = np.concatenate(held)
            full = size - size % width
            yield from np.split(whole[:full], range(width, full, width))
            held, size = [whole[full:]], size - full
    if size:
        yield np.concatenate(held)


def _to_batches(rows: Iterator[tuple], schema: StructType) -> Iterator[pa.RecordBatch]:
    arrow = to_arrow_schema(schema)
    for part in batched(rows, _ROWS):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), arrow)], schema=arrow)


def format_conversations(
    turns: DataFrame,
    vocabulary: str,
    max_tokens: int = 4096,
    learned: tuple[str, ...] = ("assistant",),
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """conv_id, start, ids and loss: every conversation in pieces of at most max_tokens ids.

    start is the number of the conversation's ids before the piece, and loss marks the ids
    of the texts whose role is in `learned`. vocabulary is the path of a file of ranks for
    the tiktoken library, present on every executor. Turns are ordered by number, then by
    role and text; a null number comes first. Null roles and texts are empty. Repeated rows
    are turns of their own, and rows without a conv_id make one conversation. An empty table
    gives an empty result.
    """
    Scratch(turns.sparkSession, "chat-format")
    named = turns.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.col(role).alias("role"), _encode_turns(vocabulary, frozenset(learned))(role, text).alias("t")
    )
    schema = StructType([named.schema["conv_id"], *StructType.fromDDL("start bigint, ids array<int>, loss array<boolean>")])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, rows in groupby(_rows(batches), itemgetter(0)):
            pairs = (np.stack([ids, loss], axis=1) for _, ids, loss in rows)
            for number, piece in enumerate(_cut(pairs, max_tokens)):
                yield conversation, number * max_tokens, piece[:, 0], piece[:, 1].astype(bool)

    ordered = named.select("conv_id", "turn", "role", "t.*").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "ids")
    return ordered.select("conv_id", "ids", "loss").mapInArrow(lambda batches: _to_batches(pieces(batches), schema), schema)


def read_turn(vocabulary: ChatVocabulary, ids: np.ndarray, loss: np.ndarray) -> tuple[str, str, str | None, int]:
    """Role, text, text under the loss mask (null: none) and length as plain text of one turn's ids."""
    at = int(np.flatnonzero(ids == vocabulary.text)[0])
    role, text = vocabulary.decode(ids[1:at]), vocabulary.decode(ids[at + 1 : -1])
    learned = unescape(vocabulary.decode(ids[loss])) if loss.any() else None
    return unescape(role), unescape(text), learned, len(role) + len(text) + sum(map(len, MARKS))


def _turns(vocabulary: ChatVocabulary, rows: Iterator[tuple]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """ids and loss of each turn of a conversation, which pieces may cut anywhere."""
    held: list[np.ndarray] = []
    for _, ids, loss in rows:
        ends = np.flatnonzero(ids == vocabulary.end) + 1
        *whole, rest = np.split(np.stack([ids, loss], axis=1), ends)
        for part in whole:
            turn = np.concatenate([*held, part])
            held = []
            yield turn[:, 0], turn[:, 1].astype(bool)
        held.append(rest)


def conversation_digests(sequences: DataFrame, vocabulary: str) -> DataFrame:
    """What the sequences of format_conversations() say when read back, one row per conversation.

    turns_sha256 covers role and text of every turn, each followed by a line feed; loss_sha256
    the texts under the loss mask with nothing between them. formatted_chars is the length of
    the whole conversation as plain text, marks included. Turns are hashed as they pass by.
    """
    digest_fields = StructType.fromDDL("n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
    schema = StructType([sequences.schema["conv_id"], *digest_fields])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        marks = _vocabulary(vocabulary)
        for conversation, rows in groupby(_rows(batches), itemgetter(0)):
            whole, under_loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = 0
            for ids, loss in _turns(marks, rows):
                role, text, learned, length = read_turn(marks, ids, loss)
                whole.update(f"{role}\n{text}\n".encode())
                under_loss.update((learned or "").encode())
                n_turns, loss_chars, chars = n_turns + 1, loss_chars + len(learned or ""), chars + length
            yield conversation, n_turns, whole.hexdigest(), loss_chars, under_loss.hexdigest(), chars

    ordered = sequences.repartition("conv_id").sortWithinPartitions("conv_id", "start")
    return ordered.select("conv_id", "ids", "loss").mapInArrow(lambda batches: _to_batches(digests(batches), schema), schema)
