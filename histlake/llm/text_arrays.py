"""Words of many texts at once, as numpy arrays over the bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled by itself.
SLICE_BYTES = 1 << 19

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: ASCII letters and all bytes of other characters.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True

#: Everything but the space and the control characters from tab to carriage return.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[9:14] = NOT_SPACE[32] = False


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields first row, lower-cased bytes and row offsets for runs of rows; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, LOWER[data[offsets[first] : offsets[last]]], offsets[first : last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every longest run of bytes of a kind; none crosses rows."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = kind[data]
    opens, closes = inside.copy(), np.zeros(len(data) + 1, dtype=bool)
    opens[1:] &= ~inside[:-1]
    closes[1:] = inside[:-1] & ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    edges = edges[inside[edges] & inside[edges - 1]]
    opens[edges] = closes[edges] = True
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes), np.searchsorted(offsets, starts, "right") - 1


def packed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """The first `size` (at most 8) bytes of each run as one number, padded with zeros."""
    out = np.zeros(len(starts), dtype=np.uint64)
    for k in range(size):
        at = starts + k
        there = at < ends
        out[there] |= data[at[there]].astype(np.uint64) << np.uint64(8 * k)
    return out


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers so that every bit depends on all bits before it."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: An odd factor and its inverse modulo 2**64, for hashes of runs from prefix sums.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64))


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each run."""

    def powers(base: int) -> np.ndarray:
        out = np.full(len(data) + 1, base, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out, out=out)

    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.add.accumulate(BYTE_CODES[data] * powers(FACTOR)[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE)[starts])
