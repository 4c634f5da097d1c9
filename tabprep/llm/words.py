"""Words of many texts as NumPy arrays, taken straight from an Arrow string column.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return.  All six are single bytes in UTF-8, so words are found on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)


@dataclass
class Words:
    """Words of a run of texts.

    ``starts`` and ``ends`` are byte positions in ``data``, ``rows`` the number of each
    word's text, ``first`` the index of each text's first word (one entry more than
    texts) and ``text_starts`` each text's first byte.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    first: np.ndarray
    text_starts: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every process."""
        size = len(self.data)
        powers = _powers(FACTOR, size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(BYTE_VALUES[self.data] * powers, out=sums[1:])
        raw = (sums[self.ends] - sums[self.starts]) * _powers(INVERSE, size)[self.starts]
        return mix(raw + (self.ends - self.starts).astype(np.uint64))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, size: int) -> np.ndarray:
    if len(_POWERS.get(base, ())) < size:
        steps = np.full(max(size, 1), base, np.uint64)
        steps[0] = 1
        powers = np.multiply.accumulate(steps)
        if size > 1 << 20:
            return powers
        _POWERS[base] = powers
    return _POWERS[base][:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


def slices(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``max_bytes`` of text, or of one longer text."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    low, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if total + size > max_bytes and i > low:
            yield low, i
            low, total = i, 0
        total += size
    if low < len(column):
        yield low, len(column)


def words_of(column: pa.Array) -> Words:
    """The words of a string column; a null text has none."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
    bounds = offsets - offsets[0]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, none, np.zeros(len(column) + 1, np.int64), bounds[:-1])
    letter = ~SPACES[data]
    inner = bounds[1:-1][bounds[1:-1] < len(data)]
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    begins[inner] = letter[inner]
    stops = letter.copy()
    stops[:-1] &= ~letter[1:]
    before = inner[inner > 0] - 1
    stops[before] = letter[before]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    first = np.searchsorted(starts, bounds)
    rows = np.repeat(np.arange(len(column)), np.diff(first))
    return Words(data, starts, ends, rows, first, bounds[:-1])
