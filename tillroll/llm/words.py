"""Hashing the words of many texts at once.

Splitting and hashing words one by one in Python costs more than everything
that follows it.  ``segments`` instead works on the UTF-8 bytes of a whole
Arrow column: a lookup table marks the separators, a running sum of
``byte * base^position`` gives every segment's 64-bit polynomial hash as the
difference of two entries, and a final mix spreads the bits.  Two segments
get the same hash when their bytes are equal; unequal ones collide with a
probability of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: The white space that separates words: blank, tab and the line breaks.
WHITE_SPACE = b" \t\n\v\f\r"

#: Bytes of text hashed at a time; the working arrays take about 40 times as much.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


class Segments(NamedTuple):
    """Words (or lines) of consecutive rows: hashes, byte ranges, and each row's first segment."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    sums: np.ndarray

    def prefixes(self, size: int) -> np.ndarray:
        """Hashes of the first ``size`` bytes of each segment, or of all if it has fewer."""
        ends = np.minimum(self.starts + size, self.ends)
        return mix((self.sums[ends] - self.sums[self.starts]) * _powers_of(_INVERSE, len(self.sums))[self.starts])

    def row_of(self) -> np.ndarray:
        """The row that each segment belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        factors = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        factors[0] = 1
        have = np.multiply.accumulate(factors)
        if len(have) <= 4 * BLOCK_BYTES:  # an unusually long text doesn't leave its table behind
            _powers[base] = have
    return have[:n]


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows of at most ``block_bytes`` (one row at least): from, to, bytes, row offsets.

    A null text counts as an empty one.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield start, stop, data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start]
        start = stop


def segments(data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITE_SPACE, lower: bool = False) -> Segments:
    """The longest runs without a separator in each row, with their hashes.

    ``lower`` folds A-Z to a-z before hashing; the returned bytes keep their case.
    """
    table = np.ones(256, bool)
    table[list(separators)] = False
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = table[data]
    rows = offsets[:-1][np.diff(offsets) > 0]
    opens = inside[1:-1] & ~inside[:-2]
    opens[rows] = inside[1:-1][rows]
    closes = inside[1:-1] & ~inside[2:]
    closes[rows[rows > 0] - 1] = inside[1:-1][rows[rows > 0] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    folded = data
    if lower:
        fold = np.arange(256, dtype=np.uint8)
        fold[65:91] += 32
        folded = fold[data]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((folded.astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, n), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers_of(_INVERSE, n + 1)[starts])
    return Segments(hashes, starts, ends, np.searchsorted(starts, offsets), data, offsets, sums)


def shingles(words: Segments, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` words inside a row, and the row of each.

    A row with fewer words, but at least one, gives its whole sequence as one.
    """
    counts = np.diff(words.first)
    n = len(words.hashes)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rows = words.row_of()
    left = words.first[1:][rows] - np.arange(n)  # words from here to the row's end
    total = np.zeros(n, np.uint64)
    for k in range(length):
        factor = np.uint64(pow(_BASE, 2 * k + 3, 1 << 64))
        have = left > k
        total[have] += mix(words.hashes[np.flatnonzero(have) + k] + np.uint64(k)) * factor
    keep = (left >= length) | ((counts[rows] < length) & (left == counts[rows]))
    return mix(total[keep]), rows[keep]
