"""How much more a text's words, word pairs and letters are like those of good texts than like those of bad ones.

Each gram falls into one of a fixed number of buckets.  A bucket's *ratio* is the logarithm of its
share in good texts over its share in bad ones; a text's likeness is the mean ratio of its grams.
Sums are of whole numbers, so that they do not depend on how Spark spreads the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.llm.words import LOWER, Texts, find_words, hash_words, text_slices, window_hashes

#: Words, pairs of neighbouring words, and pieces of four bytes; A-Z count as a-z.
KINDS = ("words", "pairs", "pieces")
LIKENESS = tuple(f"like_{kind}" for kind in KINDS)
BUCKETS = 1 << 16
PIECE_BYTES = 4
#: Every text weighs the same, however long it is.
_TEXT_WEIGHT = 1 << 30
_RATIO_UNIT = 1 << 16
#: A bucket's ratio is held back as if each side had one more gram there for so many of its texts.
_DOUBT = 1 / 50


def _grams(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each kind the bucket of every gram, and the first and the end gram of each text."""
    data = LOWER[texts.data]
    words = find_words(texts)
    hashes = hash_words(data, words)
    pieces = np.zeros(max(0, len(data) - PIECE_BYTES + 1), np.uint32)
    for k in range(PIECE_BYTES):
        pieces |= data[k:k + len(pieces)].astype(np.uint32) << np.uint32(8 * k)
    for buckets, begins, size in (
        (hashes >> np.uint64(48), words.first, 1),
        (window_hashes(hashes, 2) >> np.uint64(48), words.first, 2),
        (pieces * np.uint32(2654435761) >> np.uint32(16), texts.offsets, PIECE_BYTES),
    ):
        first = np.minimum(begins[:-1], len(buckets))
        yield buckets.astype(np.int64), first, np.maximum(first, begins[1:] - size + 1)


@dataclass(frozen=True)
class Likeness:
    """The ratios of all buckets, one row for each kind."""

    ratios: np.ndarray

    def measure(self, texts: Texts) -> list[np.ndarray]:
        """The likeness of each text by kind; 0 where a text has no such gram."""
        out = []
        for ratios, (buckets, first, end) in zip(self.ratios, _grams(texts), strict=True):
            sums = np.concatenate([[0], np.cumsum(ratios[buckets], dtype=np.int64)])
            out.append((sums[end] - sums[first]) / np.maximum(end - first, 1) / _RATIO_UNIT)
        return out


def _gram_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((len(KINDS), 2, 2, BUCKETS))
    for batch in batches:
        half, good = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("half", "good"))
        for lo, hi, texts in text_slices(batch.column("text")):
            side = (2 * half + good)[lo:hi] * BUCKETS
            for total, (buckets, first, end) in zip(sums, _grams(texts), strict=True):
                n = end - first
                text = np.repeat(np.arange(len(n)), n)
                gram = np.arange(len(text)) + np.repeat(first - np.cumsum(n) + n, n)
                total += np.bincount(side[text] + buckets[gram], (_TEXT_WEIGHT // np.maximum(n, 1))[text], 4 * BUCKETS).reshape(total.shape)
    place = np.flatnonzero(sums)
    yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], ["place", "weight"])


def learn_likeness(sample: DataFrame) -> tuple[Likeness, Likeness, Likeness]:
    """Ratios from half 0, from half 1 and from all of ``sample``: (text, good, half) of a bounded number of rows."""
    found = sample.select("text", "good", "half").mapInArrow(_gram_weights, "place long, weight double")
    # At most one row for each place in the sums.
    rows = found.groupBy("place").agg(F.sum("weight").alias("weight")).toPandas()
    sums = np.zeros((len(KINDS), 2, 2, BUCKETS))
    sums.ravel()[rows["place"].to_numpy()] = rows["weight"]
    return _ratios(sums[:, 0]), _ratios(sums[:, 1]), _ratios(sums.sum(axis=1))


def _ratios(sums: np.ndarray) -> Likeness:
    """``sums`` by kind, mark and bucket; a kind that either side lacks says nothing."""
    texts = sums.sum(axis=2, keepdims=True) / _TEXT_WEIGHT
    fewest = texts.min(axis=1)
    shares = sums / _TEXT_WEIGHT / np.maximum(texts, 1)
    doubt = _DOUBT / np.maximum(fewest, 1)
    ratios = np.where(fewest > 0, np.log((shares[:, 1] + doubt) / (shares[:, 0] + doubt)), 0)
    return Likeness(np.rint(ratios * _RATIO_UNIT).astype(np.int32))
