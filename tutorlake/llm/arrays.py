"""Words and word windows of many texts at once, as numpy arrays.

A batch of texts is handled as one array of bytes, so that splitting it into
words and hashing every word or window costs a few array passes instead of a
Python call for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Odd multipliers, so that each has an inverse modulo 2**64.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASES = (0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)
CHUNK_BYTES = 2_000_000

_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of a run of texts: their hashes, and for each text its first word's index.

    ``first`` has one more item than there are texts, the number of words.
    """

    hashes: np.ndarray
    first: np.ndarray


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n - 1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = 1 << max(12, int(n - 1).bit_length())
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread each value's information over all of its 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins; a null text is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    every = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return every[at[0]:at[-1]], at - at[0]


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``size`` bytes: index of the first text, bytes, begins."""
    if not len(column):
        return
    data, at = text_bytes(column)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + size, "right")) - 1)
        yield lo, data[at[lo]:at[hi]], at[lo:hi + 1] - at[lo]
        lo = hi


def word_kinds(data: np.ndarray) -> np.ndarray:
    """1 for each byte of a word, 0 for the space and the bytes 9 to 13 between words."""
    return ((data != 32) & ((data < 9) | (data > 13))).view(np.uint8)


def split(kinds: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of each run of one kind other than 0 within a text, and for each text its first run."""
    begin, end = np.ones(len(kinds), bool), np.ones(len(kinds), bool)
    begin[1:] = end[:-1] = kinds[1:] != kinds[:-1]
    begin[at[at < len(kinds)]] = True
    end[at[at > 0] - 1] = True
    begins = np.flatnonzero(begin & (kinds > 0))
    return begins, np.flatnonzero(end & (kinds > 0)) + 1, np.searchsorted(begins, at)


class SpanHashes:
    """Hashes of any spans of some bytes, 64 bits each."""

    def __init__(self, data: np.ndarray):
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BYTE_BASE, len(data)), out=self.total[1:])
        self.back = powers(inverse(BYTE_BASE), len(data))

    def of(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.total[ends] - self.total[begins]) * self.back[begins])


def hashed_words(data: np.ndarray, at: np.ndarray) -> Words:
    """A 64-bit hash of each word, a run of characters other than ASCII white space."""
    begins, ends, first = split(word_kinds(data), at)
    return Words(SpanHashes(data).of(begins, ends), first)


def window_hashes(words: np.ndarray, size: int, base: int = WORD_BASES[0]) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` words, whatever text they are of."""
    n = len(words) - size + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(base, len(words)), out=total[1:])
    return mixed((total[size:] - total[:n]) * powers(inverse(base), n))


def whole_windows(first: np.ndarray, size: int) -> np.ndarray:
    """For each run of ``size`` words, whether it lies within one text."""
    n = int(first[-1]) - size + 1
    if n < 1:
        return np.zeros(0, bool)
    inside = np.zeros(n + 1, np.int32)
    begins, ends = first[:-1], np.maximum(first[1:] - size + 1, first[:-1])
    np.add.at(inside, np.minimum(begins, n), 1)
    np.add.at(inside, np.minimum(ends, n), -1)
    return np.cumsum(inside[:n]) > 0
