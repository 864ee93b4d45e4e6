"""Words of Arrow text columns as arrays of 64-bit codes, without a Python object per word.

A code is a polynomial hash of the word's bytes modulo 2**64, followed by a
bijective mix.  Prefix sums give the hash of every word (and of every run of n
words) in a few passes over the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Both are 3 modulo 8, which keeps the powers' differences nearly odd.
BYTE_BASE = 0x9E3779B97F4A7C1B
WORD_BASE = 0xD1342543DE82EF9B
SLICE_BYTES = 256 << 10


def _table(in_word, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """For each byte: does it belong to a word, and its random 64-bit value."""
    member = np.array([in_word(b) for b in range(256)])
    values = np.random.PCG64(20240607).random_raw(256)
    if lower:
        values[65:91] = values[97:123]
    return member, values


def whitespace_words(lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Words are runs of anything but space, tab, line feed, vertical tab, form feed and return."""
    return _table(lambda b: not (b == 32 or 9 <= b <= 13), lower)


def alphanumeric_words() -> tuple[np.ndarray, np.ndarray]:
    """Words are runs of ASCII letters (case ignored), digits and non-ASCII characters."""
    return _table(lambda b: b >= 128 or chr(b).isalnum(), lower=True)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_known_powers: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    known = _known_powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 2), base, np.uint64)
        steps[0] = 1
        known = _known_powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


class Ranges:
    """Hashes of ranges [start, end) of an array, from one prefix sum."""

    def __init__(self, values: np.ndarray, base: int):
        self.inverse = _powers(pow(base, -1, 1 << 64), len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(base, len(values)), dtype=np.uint64, out=self.sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


@dataclass
class Words:
    """The words of some consecutive rows of a column."""

    first_row: int
    bounds: np.ndarray  # word number at which each row starts, and the number of words
    starts: np.ndarray  # byte range of each word in `data`
    ends: np.ndarray
    codes: np.ndarray
    data: np.ndarray
    offsets: np.ndarray  # byte at which each row starts, and the number of bytes

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def byte_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive rows of a text column: first row, their bytes, and row offsets in them.

    A slice ends before it exceeds `max_bytes`; a longer row is a slice of its own.
    Null is read as the empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, n + 1, column.offset * 8) if n else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def words_of(column: pa.Array, table: tuple[np.ndarray, np.ndarray],
             max_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """All words of a text column, in slices of about `max_bytes`."""
    member, values = table
    for row, data, offsets in byte_slices(column, max_bytes):
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = member[data]
        fresh = np.zeros(len(data) + 1, bool)  # a row starts here, or the text ends
        fresh[offsets] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | fresh))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | fresh))
        codes = np.empty(len(starts), np.uint64)
        # a long text is hashed in pieces, since a word's code does not depend on its place
        pieces = np.unique(np.searchsorted(starts, np.arange(0, len(data) + SLICE_BYTES, SLICE_BYTES))) if len(starts) else []
        for a, b in zip(pieces, pieces[1:], strict=False):
            low, high = starts[a], ends[b - 1]
            codes[a:b] = Ranges(values[data[low:high]], BYTE_BASE).hash(starts[a:b] - low, ends[a:b] - low)
        yield Words(row, np.searchsorted(starts, offsets), starts, ends, codes, data, offsets)


def run_hashes(codes: np.ndarray, length: int, base: int = WORD_BASE) -> np.ndarray:
    """Hash of each run of `length` consecutive codes; one value per possible start."""
    if len(codes) < length:
        return np.zeros(0, np.uint64)
    at = np.arange(len(codes) - length + 1)
    return Ranges(codes, base).hash(at, at + length)
