"""Words of whole text columns as numpy arrays, without a Python object per word.

A batch of texts is one run of UTF-8 bytes. Word borders are found on the bytes, and any
span's 64-bit hash comes from prefix sums of a polynomial, so hashing costs a few vector
operations per byte. Batches are walked in slices of whole documents to bound memory; a
single text longer than a slice is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
BLOCK = 1 << 20

# A word is a run of bytes other than space and \x09-\x0D.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(11).integers(0, 1 << 64, 256, dtype=np.uint64)
WINDOW_FACTORS = np.random.default_rng(12).integers(0, 1 << 64, 64, dtype=np.uint64) | np.uint64(1)


def _powers(base: int) -> np.ndarray:
    factors = np.full(BLOCK, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


POWERS, INVERSES = _powers(BASE), _powers(INVERSE)


class Texts(NamedTuple):
    """Whole documents: rows ``first`` to ``first + len(bounds) - 1`` of a batch."""

    first: int
    data: np.ndarray  # UTF-8 bytes of the documents, one after another
    bounds: np.ndarray  # document i has the bytes bounds[i] to bounds[i + 1]


class Spans(NamedTuple):
    """Byte spans in document order."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # document i has the spans bounds[i] to bounds[i + 1]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """The documents of a string column, null as empty, in slices of about ``size`` bytes."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield Texts(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def spans(texts: Texts, breaks: np.ndarray = SPACE) -> Spans:
    """Runs of bytes that are not in ``breaks``, cut at document borders."""
    solid = ~breaks[texts.data]
    border = np.zeros(len(solid) + 1, bool)
    border[texts.bounds] = True
    before = np.concatenate(([False], solid[:-1])) if len(solid) else solid
    after = np.concatenate((solid[1:], [False])) if len(solid) else solid
    starts = np.flatnonzero(solid & (border[:-1] | ~before))
    ends = np.flatnonzero(solid & (border[1:] | ~after)) + 1
    return Spans(starts, ends, np.searchsorted(starts, texts.bounds))


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and do not overlap."""
    at = np.column_stack((starts, ends)).ravel()
    sums, total = np.zeros(len(at), np.uint64), 0
    for low in range(0, len(data), BLOCK):
        part = data[low : low + BLOCK]
        running = np.cumsum(BYTE_VALUES[part] * (POWERS[: len(part)] * np.uint64(pow(BASE, low, 1 << 64))), dtype=np.uint64)
        a, b = np.searchsorted(at, (low + 1, low + len(part) + 1))
        sums[a:b] = running[at[a:b] - low - 1] + np.uint64(total)
        total = (total + int(running[-1])) % (1 << 64)
    shift = INVERSES[starts % BLOCK]
    if len(data) > BLOCK:
        blocks = np.array([pow(INVERSE, low, 1 << 64) for low in range(0, len(data) + 1, BLOCK)], np.uint64)
        shift = shift * blocks[starts // BLOCK]
    return mix((sums[1::2] - sums[::2]) * shift)


def windows(values: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` neighbouring values inside a document, and the
    position of each run's first value.
    """
    if len(values) < size:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    n = len(values) - size + 1
    joined = values[:n] * WINDOW_FACTORS[0]
    for i in range(1, size):
        joined += values[i : n + i] * WINDOW_FACTORS[i]
    last = np.repeat(bounds[1:], np.diff(bounds))[:n]
    at = np.flatnonzero(np.arange(n) + size <= last)
    return mix(joined[at]), at


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` per document."""
    running = np.concatenate(([0], np.cumsum(values)))
    return running[bounds[1:]] - running[bounds[:-1]]
