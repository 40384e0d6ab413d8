"""Words of many texts at once, as arrays of 64-bit hashes.

A word is a run of bytes other than ASCII white space.  All texts of a slice
of an Arrow column are hashed together by numpy on the column's own bytes, so
no string is made per word.  Slices hold about 256 kB of text, or one longer
text, which bounds the memory of a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
TO_LOWER = np.arange(256, dtype=np.uint8)
TO_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Strings are hashed modulo a prime, with two bases.  Modulo a power of two, some different strings of a few hundred
#: bytes would have the same hash for every base.
_PRIME = np.uint64((1 << 31) - 1)
_BASES = (0x2545F491, 0x5851F42D)
_BYTE_VALUES = [mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(base)) % _PRIME for base in _BASES]
_powers = np.ones((4, 1), np.uint64)


def _modulo(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime, for products of two numbers below it and sums of up to 2**31 such numbers."""
    x = (x & _PRIME) + (x >> np.uint64(31))
    return np.where(x >= _PRIME, x - _PRIME, x)


def _powers_to(n: int) -> np.ndarray:
    """The first ``n`` powers of each base, then of their inverses."""
    global _powers
    while _powers.shape[1] < n:
        steps = [pow(b, sign * _powers.shape[1], int(_PRIME)) for sign in (1, -1) for b in _BASES]
        _powers = np.hstack([_powers, _modulo(_powers * np.array(steps, np.uint64)[:, None])])
    return _powers[:, :n]


def running_hash(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hash`` takes the hash of any part of ``data``, one row for each base."""
    sums = np.zeros((2, len(data) + 1), np.uint64)
    for k, powers in enumerate(_powers_to(len(data))[:2]):
        np.cumsum(_modulo(_BYTE_VALUES[k][data] * powers), out=sums[k, 1:])
    return sums


def span_hash(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 62-bit hash of each part data[begin:end], not yet spread evenly."""
    inverse = _powers_to(sums.shape[1])[2:]
    one, two = (_modulo(_modulo(sums[k][end] - sums[k][begin]) * inverse[k][begin]) for k in range(2))
    return (one << np.uint64(31)) | two


@dataclass
class TextSlice:
    """Texts ``first`` to ``first + len(starts) - 2`` of a column, as bytes with the start of each text."""

    first: int
    data: np.ndarray
    starts: np.ndarray  # one more than there are texts

    def __len__(self) -> int:
        return len(self.starts) - 1


def slices(column: pa.Array) -> Iterator[TextSlice]:
    """Cut a string column into slices; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield TextSlice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """Words of a slice in order: the text, the first byte, the end and the hash of each."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    count: np.ndarray  # words per text


def words_of(texts: TextSlice, lower: bool = False) -> Words:
    data = TO_LOWER[texts.data] if lower else texts.data
    inside = ~IS_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = texts.starts[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = running_hash(data)
    hashes = mix(span_hash(sums, start, end))
    before = np.searchsorted(start, texts.starts)
    count = np.diff(before)
    return Words(np.repeat(np.arange(len(texts)), count), start, end, hashes, count)


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words within one text, and the position of its first word."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(words.text[:n] == words.text[size - 1 :])
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words.hash[at + k]
    return mix(total), at


def by_batches(make, rows: int | None = None):
    """Turn a function from one record batch to one into a function for ``mapInArrow``.

    With ``rows``, batches are cut to so many rows, so that a task holds the results of few.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, rows or max(1, batch.num_rows)):
                yield make(batch.slice(first, rows))
            pa.default_memory_pool().release_unused()  # else each Python worker keeps the most it ever held

    return run
