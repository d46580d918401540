"""Fast similarity sketches: MinHash-like sketches whose every coordinate is filled.

Each round throws all elements of a set into the sketch's bins and keeps the smallest value that
falls into each bin; later rounds carry larger values, so they only fill bins still empty.  The
second half of the rounds aims all elements at one bin after the other, so after at most twice as
many rounds as bins none is empty.  Two sets agree in a coordinate with a probability equal to
their Jaccard similarity, and the share of equal coordinates concentrates around it as it would
for independent ones.
"""

from __future__ import annotations

import numpy as np

from careflow.llm.words import mix

_ROUND_BITS = np.uint64(52)


def sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` 64-bit coordinates for each set; ``size`` is a power of two; sets must not be empty."""
    if not sets:
        return np.empty((0, size), np.uint64)
    bits = np.uint64(size.bit_length() - 1)
    empty = np.uint64(2**64 - 1)
    out = np.full(len(sets) * size, empty, np.uint64)
    owner = np.repeat(np.arange(len(sets), dtype=np.int64), [len(s) for s in sets])
    items = np.concatenate(sets)
    for r in range(2 * size):
        h = mix(items + np.uint64((0xA0761D6478BD642F * (r + 1)) % 2**64))
        value = (np.uint64(r) << _ROUND_BITS) | (h >> (np.uint64(64) - _ROUND_BITS + bits))
        place = (h & np.uint64(size - 1)).astype(np.int64) if r < size else np.int64(r - size)
        np.minimum.at(out, owner * size + place, value)
        open_sets = (out.reshape(-1, size) == empty).any(axis=1)
        if not open_sets.any():
            break
        if r < 4 or r % 8 == 0:
            keep = open_sets[owner]
            owner, items = owner[keep], items[keep]
    return out.reshape(-1, size)
