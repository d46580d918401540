"""Counts that describe a text as a whole: words, symbols, case, repeated lines and repeated passages."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.llm.text_likeness import LIKENESS, Likeness
from careflow.llm.words import SHINGLE_WORDS, SPACE, Texts, find_words, hash_words, text_slices, window_hashes

#: What each count is of; all are longs, and 0 for null, empty and blank texts where there is nothing to count.
COUNTS = (
    "n_words",         # words
    "word_chars",      # code points in words
    "n_symbols",       # characters of [#*$%&|<>]
    "n_lines",         # lines with a word
    "n_dup_lines",     # lines with a word that equal an earlier line
    "n_repeat_words",  # words in a 5-word window that the text holds twice or more
    "n_distinct",      # distinct words
    "n_upper",         # A-Z
    "n_digits",        # 0-9
    "n_exclaims",      # exclamation marks
    "n_marks",         # full stops, commas, semicolons, colons and question marks
    "n_short",         # words of one to three bytes
)


def _where(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_TABLES = {
    "n_symbols": _where(b"#*$%&|<>"),
    "n_upper": _where(bytes(range(65, 91))),
    "n_digits": _where(b"0123456789"),
    "n_exclaims": _where(b"!"),
    "n_marks": _where(b".,;:?"),
}
#: Bytes that begin a character and are not blank.
_WORD_CHARACTER = ~SPACE & ((np.arange(256) & 0xC0) != 0x80)


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def repeated_words(windows: np.ndarray) -> int:
    """How many words lie in windows whose hash occurs twice or more."""
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    at = np.flatnonzero(np.isin(windows, again))
    change = np.zeros(len(windows) + SHINGLE_WORDS, np.int64)
    change[at] += 1
    change[at + SHINGLE_WORDS] -= 1
    return int(np.count_nonzero(np.cumsum(change)))


def count_texts(texts: Texts) -> dict[str, np.ndarray]:
    data, offsets = texts.data, texts.offsets
    words = find_words(texts)
    hashes = hash_words(data, words)
    windows = window_hashes(hashes)
    raw = data.tobytes()
    lines, doubled, repeats, distinct = ([] for _ in range(4))
    for i, (lo, hi) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
        own = [line for line in raw[offsets[i]:offsets[i + 1]].split(b"\n") if line.strip()]
        lines.append(len(own))
        doubled.append(len(own) - len(set(own)))
        repeats.append(repeated_words(windows[lo:hi - SHINGLE_WORDS + 1]) if hi - lo > SHINGLE_WORDS else 0)
        distinct.append(len(np.unique(hashes[lo:hi])))
    out = {name: _per_text(table[data], offsets) for name, table in _TABLES.items()}
    out |= {"n_words": words.counts(), "word_chars": _per_text(_WORD_CHARACTER[data], offsets), "n_lines": lines,
            "n_dup_lines": doubled, "n_repeat_words": repeats, "n_distinct": distinct,
            "n_short": _per_text(words.stop - words.start <= 3, words.first)}
    return out


def _counted(text: Callable[[pa.RecordBatch], pa.Array], keep: Sequence[str], likeness: Likeness | None):
    names = [*keep, *COUNTS, *(LIKENESS if likeness else ())]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, texts in text_slices(text(batch)):
                found = count_texts(texts)
                alike = likeness.measure(texts) if likeness else ()
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c)[lo:hi] for c in keep), *(pa.array(found[c], pa.int64()) for c in COUNTS), *map(pa.array, alike)], names)
    return count


def _with_counts(rows: DataFrame, text: Callable[[pa.RecordBatch], pa.Array], keep: Sequence[str], likeness: Likeness | None) -> DataFrame:
    kinds = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep]
    measures = [f"{c} double" for c in LIKENESS] if likeness else []
    return rows.mapInArrow(_counted(text, keep, likeness), ", ".join([*kinds, *(f"{c} long" for c in COUNTS), *measures]))


def text_counts(docs: DataFrame, text: Column, likeness: Likeness | None = None, **keep: Column) -> DataFrame:
    """The columns named in ``keep`` and the counts of :data:`COUNTS` for each row of ``docs``; with ``likeness``, its measures too."""
    rows = docs.select(*(c.alias(name) for name, c in keep.items()), text.cast("string").alias("text"))
    return _with_counts(rows, lambda batch: batch.column("text"), list(keep), likeness)


def counted_documents(docs: DataFrame, text_col: str, likeness: Likeness | None = None) -> DataFrame:
    """Whole rows as a struct ``doc``, with the counts and measures of their text beside it."""
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    return _with_counts(rows, lambda batch: pc.struct_field(batch.column("doc"), text_col), ["doc"], likeness)
