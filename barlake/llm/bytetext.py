"""Vectorised word handling over the UTF-8 bytes of a text column.

Whole Arrow columns are cut into slices of about ``SLICE_BYTES`` so that the
arrays made per byte stay small; one text is never cut.  Letters A-Z count as
a-z in all hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

#: Bytes between words: space and the control characters 9 to 13.
SPACES = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])
NOT_SPACE = ~SPACES
#: ASCII letters and digits, and every byte of a non-ASCII character.
WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

_BASE = 0x9E3779B97F4A7C15
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)])
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)[_FOLD]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each; null counts as empty."""
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8), offsets


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column into (first row, bytes, text offsets) of ``limit`` bytes or one text."""
    data, offsets = text_bytes(texts)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        stop = min(max(stop, row + 1), rows)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop
    # Workers stay idle between stages: what earlier columns took goes back to the system.
    pa.default_memory_pool().release_unused()


def words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word (a run of ``letters``), and the first word of each text."""
    inside = letters[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    first = offsets[:-1][offsets[:-1] < len(data)]
    opens[first] = inside[first]
    last = offsets[1:][offsets[1:] > 0] - 1
    closes[last] = inside[last]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``count`` - 1 of the hash base, and of its inverse, modulo 2^64; kept for the next call."""
    if count > len(_powers[0]):
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            run = np.full(count + SLICE_BYTES // 8, base, np.uint64)
            run[0] = 1
            _powers[k] = np.multiply.accumulate(run)
    return _powers[0][:count], _powers[1][:count]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run ``values[start:end]``, by differences of one prefix sum."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, A-Z read as a-z."""
    return run_hashes(_BYTE_VALUES[data], starts, ends)
