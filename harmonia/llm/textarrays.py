"""Vectorised text handling inside tasks: whole Arrow columns as bytes, words as 64-bit hashes.

A column of texts is one array of UTF-8 bytes plus the bounds of each text. Word and
k-gram hashes are sums ``T[byte] * A**position`` modulo 2**64, shifted to a common origin by
the inverse power, so every hash of a block costs a few passes over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at a time inside a task; a longer single text is its own block.
BLOCK_BYTES = 2_000_000

_RANDOM = np.random.default_rng(20_240_229)
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 2**64)
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
# Words are runs without ASCII white space, or runs of ASCII letters, digits and non-ASCII letters.
NOT_SPACE = ~_SPACE
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, kept per process."""
    if len(_POWERS[0]) < n:
        size = max(n, BLOCK_BYTES + 1024)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.multiply.accumulate(steps)
    return _POWERS[0][:n], _POWERS[1][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so any part of them can be used alone."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and ``len(column) + 1`` bounds; NULL texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def blocks(bounds: np.ndarray, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of at most ``most`` bytes; a longer text stands alone."""
    first, n = 0, len(bounds) - 1
    while first < n:
        last = int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1
        last = min(n, max(first + 1, last))
        yield first, last
        first = last


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of text, or of a single longer one.

    What is worked out from texts takes many times their room, so a task should hold few of them at once.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        for i, j in blocks(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), most):
            yield batch.slice(i, j - i)


class Words(NamedTuple):
    """Words of a block of texts: hash, first byte and text of each, and each text's bounds."""

    hashes: np.ndarray
    starts: np.ndarray
    text: np.ndarray
    bounds: np.ndarray


def words(data: np.ndarray, bounds: np.ndarray, letters: np.ndarray) -> Words:
    """Words of the texts with ASCII letters lower-cased; ``letters`` says which bytes form words."""
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(bounds), np.int64))
    inside = letters[data]
    before = np.empty(n, bool)
    before[0] = False
    before[1:] = inside[:-1]
    before[bounds[:-1][bounds[:-1] < n]] = False
    starts = np.flatnonzero(inside & ~before)
    limits = np.searchsorted(starts, bounds)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, starts, limits)
    up, down = powers(n)
    value = np.where(letters, _BYTE_VALUE[LOWER], np.uint64(0))[data]
    value *= up
    hashes = mixed(np.add.reduceat(value, starts) * down[starts])
    return Words(hashes, starts, np.repeat(np.arange(len(bounds) - 1), np.diff(limits)), limits)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and each text's bounds among them.

    A text with fewer words, but at least one, has its whole sequence as its only shingle.
    """
    counts = np.diff(found.bounds)
    factors = mixed(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    n = len(found.hashes)
    total = np.zeros(n, np.uint64)
    left = found.bounds[1:][found.text] - np.arange(n)
    for k in range(min(size, n)):
        part = found.hashes[k:] * factors[k]
        total[:n - k] += np.where(left[:n - k] > k, part, np.uint64(0))
    first = np.arange(n) == found.bounds[:-1][found.text]
    kept = (left >= size) | first
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return mixed(total[kept]), np.concatenate([[0], np.cumsum(per_text)])


def span_hasher(data: np.ndarray):
    """A function that hashes any spans of ``data``, given their first bytes and ends."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:-1], out=sums[1:])
    return lambda first, end: mixed((sums[end] - sums[first]) * down[first])
