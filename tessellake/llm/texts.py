"""Flat views of text columns: many texts in one array, words found and hashed at once.

Python tasks receive Arrow batches.  Scanning them text by text is slow, so the
helpers here lay the UTF-8 bytes of many texts end to end and find words, their
hashes and their owners with whole-array operations.  Memory stays bounded:
a batch is cut into chunks of about ``CHUNK_BYTES``; only a single text longer
than that makes a larger chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_POWERS: dict[str, np.ndarray] = {}


def _inverse(x: int) -> int:
    """Inverse of an odd number modulo 2**64."""
    return pow(x, -1, 1 << 64)


def step_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash step modulo 2**64, and their inverses."""
    if len(_POWERS.get("up", ())) <= n:
        size = max(n + 1, CHUNK_BYTES + 1)
        for name, base in (("up", int(_STEP)), ("down", _inverse(int(_STEP)))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any range of bits can index a table."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span ``values[start:end]`` from one running sum.

    ``values`` holds a random 64-bit number for each symbol.  Equal spans have
    equal hashes wherever they stand.
    """
    up, down = step_powers(len(values))
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def symbol_values(size: int) -> np.ndarray:
    """A fixed random 64-bit number for each of ``size`` symbols."""
    return np.random.default_rng(20250101).integers(1, 1 << 63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


BYTE_VALUES = symbol_values(256)
#: The same, with A-Z taking the values of a-z.
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: ASCII characters other than letters and digits.
IS_PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows: ``(first, last + 1, bytes, offsets)``; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None and data_buffer.size else \
        np.zeros(0, dtype=np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


@dataclass
class Words:
    """Words of many texts: byte spans, hashes, and where each text's words begin (one more entry at the end)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def find_words(data: np.ndarray, offsets: np.ndarray, values: np.ndarray = FOLDED_VALUES,
               between: np.ndarray = IS_SPACE) -> Words:
    """Maximal runs of bytes in each text other than those marked in ``between``, by default ASCII white space."""
    inside = ~between[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(first, last, span_hashes(values[data], first, last), np.searchsorted(first, offsets))


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values that belong to each text, zero for a text without any."""
    total = np.zeros(len(values) + 1, dtype=np.result_type(values.dtype, np.int64))
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
