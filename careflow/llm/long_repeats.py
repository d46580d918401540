"""Which long substrings of a few megabytes of text occur again, by threshold-bounded interval expansion.

All suffixes that begin with the same string form an interval in suffix order.  Going one character
back in the text (which is what the Burrows-Wheeler transform stores for each suffix) turns the
interval of a string into those of all strings that are one character longer at the front.  Expanding
intervals breadth-first in this way separates neighbouring suffixes in the order of the length of their
common prefix, so it can stop at the length asked for: suffixes not separated by then share at least so much.
"""

from __future__ import annotations

import numpy as np


def _ordered(data: np.ndarray, left: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(suffixes in order, place of each suffix, first place of each suffix's group of equal seeds).

    ``left`` tells how many bytes of its own text are left at each byte.  Seeds are the first ``seed``
    bytes, a power of two from 16 on.  The order looks at twice as many;
    a suffix that ends before that differs from all others where it ends.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | np.where(left > k, padded[k:k + n], 0).astype(np.uint64)
    order = np.argsort(key, kind="stable")
    slots = np.arange(n)

    def regroup(places: np.ndarray, keys: np.ndarray, ended: np.ndarray) -> np.ndarray:
        """First place of each group of equal keys among sorted ones."""
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | ended[1:] | ended[:-1]
        return places[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]

    group = np.empty(n, np.int64)
    group[order] = regroup(slots, key[order], left[order] < 8)
    size, seeds = 8, group
    while size < 2 * seed:
        first = group[order]
        tied = np.zeros(n, bool)
        tied[1:] = first[1:] == first[:-1]
        tied[:-1] |= tied[1:]
        places = np.flatnonzero(tied)
        if len(places):
            members = order[places]
            ended = left[members] <= size
            beyond = np.where(ended, 0, group[np.minimum(members + size, n - 1)] + 1)
            keys = (group[members] << 32) | beyond
            turn = np.argsort(keys, kind="stable")
            order[places] = members[turn]
            renewed = regroup(places, keys[turn], ended[turn])
            group = group.copy()
            group[members[turn]] = renewed
        size *= 2
        if size == seed:
            seeds = group
    place = np.empty(n, np.int64)
    place[order] = slots
    return order, place, seeds


def repeated_prefixes(data: np.ndarray, ends: np.ndarray, least: int) -> np.ndarray:
    """For each byte of texts laid end to end: do the ``least`` bytes from there on occur anywhere else?

    ``ends`` has the end of each text; strings never run over an end.  ``least`` is at least 16.
    """
    n = len(data)
    if not n:
        return np.zeros(0, bool)
    # Doubling sorts group suffixes by their first bytes, as many as a power of two allows; expansion starts from there.
    seed = 1 << (least.bit_length() - 1)
    left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(n)
    starts = np.zeros(n, bool)
    starts[np.concatenate([[0], ends[:-1]])] = True
    order, place, seeds = _ordered(data, left, seed)
    apart = np.ones(n + 1, bool)  # between a place in suffix order and the one before
    apart[1:n] = seeds[order[1:]] != seeds[order[:-1]]
    low = np.flatnonzero(apart[:-1])
    high = np.append(low[1:], n) - 1
    for length in range(seed, least):
        # Each interval (low, high) holds the suffixes that begin with one string of ``length`` bytes.
        size = high - low + 1
        inside = np.arange(size.sum()) + np.repeat(low - (np.cumsum(size) - size), size)
        before = order[inside]
        keep = ~starts[before]
        before = before[keep] - 1
        key = (np.repeat(np.arange(len(low)), size)[keep] << 8) | data[before]
        if (size > 1).any():
            turn = np.argsort(key, kind="stable")
            key, before = key[turn], before[turn]
        first = np.ones(len(key), bool)
        first[1:] = key[1:] != key[:-1]
        at = np.flatnonzero(first)
        places = place[before]
        low = np.minimum.reduceat(places, at) if len(at) else places
        high = np.maximum.reduceat(places, at) if len(at) else places
        # A suffix of exactly ``length`` bytes has no longer string in common with any other.
        ended = place[np.flatnonzero(left == length)] if length == seed else np.empty(0, np.int64)
        low, high = np.concatenate([low, ended]), np.concatenate([high, ended])
        fresh = ~(apart[low] & apart[high + 1])
        low, high = low[fresh], high[fresh]
        apart[low] = apart[high + 1] = True
        if not len(low):
            break
    again = np.empty(n, bool)
    again[order] = ~(apart[:-1] & apart[1:])
    return again & (left >= least)
