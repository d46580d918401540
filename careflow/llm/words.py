"""Words, word hashes and word shingles of many texts at once, as numpy arrays.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and carriage
return; in UTF-8 that is the same as ``[^\\x20\\x09-\\x0D]+`` on characters.  Everything here runs
inside Spark tasks on one Arrow batch; memory is bounded by a slice of a few megabytes of text
plus a few numbers for each word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
SEGMENT_BYTES = 1 << 20
SHINGLE_WORDS = 5

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_SEED = np.random.Generator(np.random.PCG64(20_240_607))
_BYTE = _SEED.integers(0, 2**64, 256, dtype=np.uint64)
_STEP = _SEED.integers(0, 2**64, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit integers, one to one."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def powers(n: int = SEGMENT_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if n not in _powers:
        made = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            p = np.full(n, base, np.uint64)
            p[0] = 1
            made.append(np.cumprod(p, dtype=np.uint64))
        _powers[n] = (made[0], made[1])
    return _powers[n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which :func:`span_hashes` gets the hash of any span; ``data`` is at most a segment."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers()[0][:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, the same wherever the span lies."""
    return (sums[stop] - sums[start]) * powers()[1][start]


@dataclass
class Texts:
    """Texts laid end to end: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``; null texts are empty."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut an Arrow string column into (first row, end row, texts) of about ``limit`` bytes; a longer text stands alone."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
        yield lo, hi, Texts(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
        lo = hi


@dataclass
class Words:
    """Word ``w`` is ``data[start[w]:stop[w]]``; text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    start: np.ndarray
    stop: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def find_words(texts: Texts) -> Words:
    data, offsets = texts.data, texts.offsets
    inside = ~SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = np.flatnonzero(np.diff(offsets))
    begins[offsets[full]] = inside[offsets[full]]
    last = offsets[full + 1] - 1
    ends[last] = inside[last]
    start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(start, stop, np.searchsorted(start, offsets))


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word that depends on its bytes alone."""
    out = np.empty(len(words.start), np.uint64)
    lo = 0
    while lo < len(out):
        at = int(words.start[lo])
        hi = int(np.searchsorted(words.stop, at + SEGMENT_BYTES - 1, "right"))
        if hi <= lo:  # one word longer than a segment
            digest = hashlib.blake2b(data[at:words.stop[lo]].tobytes(), digest_size=8).digest()
            out[lo] = int.from_bytes(digest, "little")
            lo += 1
            continue
        end = int(words.stop[hi - 1])
        out[lo:hi] = span_hashes(prefix_sums(data[at:end]), words.start[lo:hi] - at, words.stop[lo:hi] - at)
        lo = hi
    return mix(out)


def window_hashes(hashes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash of every ``size`` words in a row, without regard to where texts end."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out += hashes[k:k + n] * _STEP[k]
    return mix(out)


def shingle_sets(data: np.ndarray, words: Words) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its 5-word shingles.

    A text of one to four words has one shingle, its whole sequence; a text without words has none.
    """
    hashes = hash_words(data, words)
    windows = window_hashes(hashes)
    sets = []
    for lo, hi in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        n = hi - lo
        if n >= SHINGLE_WORDS:
            sets.append(np.unique(windows[lo:hi - SHINGLE_WORDS + 1]))
        elif n:
            sets.append(mix(np.sum(hashes[lo:hi] * _STEP[:n], keepdims=True, dtype=np.uint64) + np.uint64(n)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
