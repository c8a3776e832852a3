"""Whole texts as NumPy arrays: bytes, words and word hashes of many documents at once.

Operators that need Python receive Arrow batches from Spark. `text_blocks` cuts
a batch into blocks of a few megabytes (a longer text forms a block of its own,
it is never cut), and `Words` finds every word of a block and its 64-bit hash
with array operations, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21

# White space that separates words: blank and the control characters 9 to 13.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True

# A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_RANDOM = np.random.default_rng(20240229)
_BYTE_CODE = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1
_PLACE = _RANDOM.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, or the powers of its inverse."""
    size = max(BLOCK_BYTES, 1 << int(n).bit_length())
    return _powers(size, pow(_BASE, -1, 2**64) if inverse else _BASE)[:n]


class RollingHash:
    """Hashes of any byte ranges of one array, equal for equal bytes wherever they lie."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODE[data] * powers(len(data)), out=self.sums[1:])
        self.back = powers(len(data) + 1, inverse=True)

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))

    def windows(self, length: int) -> np.ndarray:
        """The hash of every range of `length` bytes, by its start."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[length:] - self.sums[:n]) * self.back[:n] + np.uint64(length))


@dataclass
class TextBlock:
    """Some rows of a batch; `bounds[i]:bounds[i + 1]` are the bytes of row i (none if null)."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray
    valid: np.ndarray

    def __len__(self) -> int:
        return self.rows.num_rows

    def column(self, name: str) -> pa.Array:
        return self.rows.column(self.rows.schema.get_field_index(name))


def text_blocks(
    batches: Iterable[pa.RecordBatch], text_col: str = "text", block_bytes: int = BLOCK_BYTES
) -> Iterator[TextBlock]:
    """Cut batches into blocks of about `block_bytes` of text, whole rows only."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        col = batch.column(batch.schema.get_field_index(text_col)).cast(pa.large_string())
        _, offsets, data = col.buffers()
        bounds = np.frombuffer(offsets, np.int64)[col.offset : col.offset + len(col) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        valid = np.asarray(col.is_valid())
        start = 0
        while start < len(col):
            end = int(np.searchsorted(bounds, bounds[start] + block_bytes, "right")) - 1
            end = min(max(end, start + 1), len(col))
            own = bounds[start : end + 1]
            yield TextBlock(
                batch.slice(start, end - start), raw[own[0] : own[-1]], own - own[0], valid[start:end]
            )
            start = end


class Words:
    """The words of a block: maximal runs of bytes that are not `gaps` (white space by default).

    `start`, `end` are byte positions, `doc` is the row of each word, and
    `first[i]:first[i + 1]` are the words of row i. `hash` holds one 64-bit hash
    per word with A-Z lower-cased.
    """

    def __init__(self, block: TextBlock, gaps: np.ndarray = IS_SPACE):
        data, bounds = block.data, block.bounds
        inside = ~gaps[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        before = np.zeros(len(data), bool)
        before[1:] = inside[:-1]
        self.start = np.flatnonzero(inside & (~before | edge[:-1]))
        after = np.zeros(len(data), bool)
        after[:-1] = inside[1:]
        self.end = np.flatnonzero(inside & (~after | edge[1:])) + 1
        self.first = np.searchsorted(self.start, bounds)
        self.lowered = LOWER[data]
        self.rolling = RollingHash(self.lowered)
        self.hash = self.rolling.ranges(self.start, self.end)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def text(self, i: int) -> bytes:
        return self.lowered[self.start[i] : self.end[i]].tobytes()


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of `size` consecutive words, and the first shingle of each row.

    A row with fewer words gives its whole sequence as one shingle, a row
    without words gives none. Repeats within a row are kept.
    """
    counts = words.counts
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(n)])
    doc = np.repeat(np.arange(len(n)), n)
    at = words.first[doc] + np.arange(first[-1]) - first[doc]
    last = words.first[doc + 1]
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words.hash, np.zeros(size, np.uint64)])
    for j in range(size):
        out += np.where(at + j < last, padded[at + j], np.uint64(0)) * _PLACE[j]
    return mix(out), first
