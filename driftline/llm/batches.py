"""Helpers for functions that Spark calls with Arrow data."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut an array of texts into runs [start, stop) of about limit bytes.

    A text longer than the limit makes a run of its own; none is cut.
    """
    start = size = 0
    for i, length in enumerate(byte_lengths(texts)):
        if i > start and size + length > limit:
            yield start, i
            start, size = i, 0
        size += length
    if start < len(texts):
        yield start, len(texts)


def byte_lengths(texts: pa.Array) -> list[int]:
    """UTF-8 length of each text, 0 for null."""
    return pc.fill_null(pc.binary_length(texts), 0).to_pylist()


def utf8(texts: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes, null as empty.

    bytes.split() splits at 0x20 and 0x09-0x0D only, and bytes.lower() changes
    A-Z only, whatever other white space or letters a text holds.
    """
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def consecutive_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal integer keys, also across batches.

    The input comes sorted by the keys, with all rows of a group in one task.
    """
    held: list[pa.RecordBatch] = []
    last: tuple | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys])
        starts = [0, *(np.flatnonzero((columns[:, 1:] != columns[:, :-1]).any(axis=0)) + 1).tolist()]
        for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
            key = tuple(columns[:, start].tolist())
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            last = key
            held.append(batch.slice(start, stop - start))
    if held:
        yield pa.Table.from_batches(held)
