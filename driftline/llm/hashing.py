"""Vectorised 64-bit hashes of words and word sequences.

Words are maximal runs of bytes other than the ASCII white space 0x20 and
0x09-0x0D. All texts of an Arrow batch are hashed together with array
arithmetic modulo 2**64, so no Python object is made per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_SEQUENCE = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_SEQUENCE_INVERSE = pow(_SEQUENCE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_codes(lower: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_SEQUENCE))
    if lower:
        codes[65:91] = codes[97:123]
    return codes


_CODES = {False: _byte_codes(False), True: _byte_codes(True)}
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = max(n, 1 << 16)
        factors = np.full(size, base & _MASK, dtype=np.uint64)
        factors[0] = 1
        table = np.multiply.accumulate(factors)
        if size <= 1 << 21:
            _powers[base] = table
    return table[:n]


@dataclass
class Words:
    """Hashed words of several texts.

    hashes holds one value per word; the words of text i are
    hashes[bounds[i]:bounds[i + 1]]. starts holds the byte at which each word
    begins, counted from the first text.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray

    def texts(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def hash_words(texts: pa.Array, lower: bool = False) -> Words:
    """Hash every word of every text; null texts have no words.

    With lower, A-Z count as a-z.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if n == 0:
        return Words(np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.int64))
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64, count=n + 1 + texts.offset)[texts.offset :]
    data = texts.buffers()[2]
    size = int(offsets[-1] - offsets[0])
    if size == 0 or data is None:
        return Words(np.zeros(0, np.uint64), np.zeros(n + 1, np.int64), np.zeros(0, np.int64))
    raw = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    inside = ~_SPACE[raw]
    first = np.ones(size, dtype=bool)
    first[1:] = ~inside[:-1]
    first[offsets[:-1][offsets[:-1] < size]] = True
    starts = np.flatnonzero(inside & first)
    last = np.ones(size, dtype=bool)
    last[:-1] = first[1:] | ~inside[1:]
    ends = np.flatnonzero(inside & last) + 1

    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_CODES[lower][raw] * _power_table(_MULTIPLIER, size), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power_table(_INVERSE, size)[starts]
    return Words(mix(hashes), np.searchsorted(starts, offsets), starts)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of length consecutive words; windows may cross texts."""
    n = len(hashes)
    if n < length:
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(hashes * _power_table(_SEQUENCE, n), out=sums[1:])
    count = n - length + 1
    return mix((sums[length:] - sums[:count]) * _power_table(_SEQUENCE_INVERSE, count))


def span_hashes(hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash of the words [starts[i], stops[i]), which tells spans of different length apart."""
    n = len(hashes)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(hashes * _power_table(_SEQUENCE, n), out=sums[1:])
    spans = (sums[stops] - sums[starts]) * _power_table(_SEQUENCE_INVERSE, n)[starts]
    return mix(spans + mix((stops - starts).astype(np.uint64)))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every width consecutive values; none if there are fewer."""
    if len(values) < width:
        return values[:0]
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[: len(values) - step], values[step:])
        have += step
    return values
