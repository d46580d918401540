"""SentencePiece encoding and decoding of whole tables, with numpy over many words at once.

Texts are normalised by the SentencePiece library and cut into words at its blank mark.  The distinct
words of a slice of texts are encoded once.  Words of equal length advance together: hashes of their
substrings probe the sorted hashes of all pieces.

* Unigram models take the segmentation with the largest sum of scores (Viterbi): at each position the
  best piece that ends there is kept as a backpointer.
* Merge (BPE) models define another segmentation, which no sum of scores gives: the best-scored pair of
  neighbours is joined until no pair is a piece.  They use the same probes.

Ids equal the library's for merge models.  For unigram models they do too, but for rare sentences in which
the library settles for a lower sum.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.llm.words import SEGMENT_BYTES, Texts, Words, hash_words, prefix_sums, span_hashes, text_slices

BLANK = "▁".encode()
MODEL_FILE = "piece_bpe_32k.model"
#: Texts are encoded so many bytes at a time: the more, the fewer words are encoded again, and the more memory a task keeps.
SLICE_BYTES = 1 << 20
#: Longer words, in characters, are encoded one by one.
LONG_WORD = 48
#: What a character without a piece costs beyond the lowest score of a unigram model.
UNKNOWN_COST = 10.0
#: The ids of a model's kinds in its trainer settings.
UNIGRAM, BPE = 1, 2


def _concatenated(lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Indices of ranges that begin at ``starts``, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def _varint(raw: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (raw[at] & 127) << shift
        at, shift = at + 1, shift + 7
        if raw[at - 1] < 128:
            return value, at


def _model_kind(raw: bytes) -> int:
    """The kind of a serialised model: field 3 of the trainer settings, which are field 2 of the file; unigram if absent."""
    def fields(part: bytes) -> Iterator[tuple[int, int | bytes]]:
        at = 0
        while at < len(part):
            key, at = _varint(part, at)
            if key & 7 == 0:
                value, at = _varint(part, at)
            else:
                size, at = _varint(part, at) if key & 7 == 2 else ({1: 8, 5: 4}[key & 7], at)
                value, at = part[at:at + size], at + size
            yield key >> 3, value

    settings = next((v for k, v in fields(raw) if k == 2), b"")
    return next((v for k, v in fields(settings) if k == 3), UNIGRAM)


class PieceModel:
    """The pieces of a SentencePiece model, ready for probing by hash."""

    def __init__(self, raw: bytes, kind: int | None = None):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=raw)
        self.kind = kind or _model_kind(raw)
        if self.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        ids = range(self.library.get_piece_size())
        names = [self.library.id_to_piece(i).encode() for i in ids]
        special = [self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) for i in ids]
        self.byte_ids = np.full(256, self.library.unk_id(), np.int32)
        for i in ids:
            if self.library.is_byte(i):
                self.byte_ids[int(names[i][3:5], 16)] = i
        self.has_bytes = any(self.library.is_byte(i) for i in ids)
        plain = [i for i in ids if not special[i] and not self.library.is_unused(i)]
        if any(b" " in names[i].replace(BLANK, b" ").lstrip(b" ") for i in plain):
            raise ValueError("models whose pieces span several words are not supported")
        self.score_of = {names[i]: (self.library.get_score(i), i) for i in plain}
        data = np.frombuffer(b"".join(names[i] for i in plain), np.uint8)
        ends = np.cumsum([len(names[i]) for i in plain])
        keys = span_hashes(prefix_sums(data), np.concatenate([[0], ends[:-1]]), ends)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(plain, np.int32)[order]
        self.scores = np.array([self.library.get_score(i) for i in plain], np.float32)[order]
        self.longest = max(len(names[i].decode()) for i in plain)
        self.unknown_score = float(self.scores.min()) - UNKNOWN_COST
        # For decoding: the bytes that each id stands for.
        shown = [b"" if self.library.is_control(i) else bytes([int(n[3:5], 16)]) if self.library.is_byte(i)
                 else b" \xe2\x81\x87 " if self.library.is_unknown(i) else n.replace(BLANK, b" ") for i, n in enumerate(names)]
        self.shown = np.frombuffer(b"".join(shown), np.uint8)
        self.shown_size = np.array([len(s) for s in shown], np.int64)
        self.shown_start = np.cumsum(self.shown_size) - self.shown_size

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row of the piece or -1, score or minus infinity) of each substring hash."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        hit = self.keys[at] == hashes
        return np.where(hit, at, -1), np.where(hit, self.scores[at], -np.inf)

    def best_path(self, sums: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Viterbi over words of equal length: which character borders the best segmentation keeps.

        ``places`` has a row for each word, with the byte at which each character begins, and the end.
        """
        words, width = places.shape
        best = np.full((width, words), -np.inf)
        best[0] = 0
        back = np.zeros((width, words), np.int64)
        for end in range(1, width):
            for start in range(max(0, end - self.longest), end):
                _, score = self.probe(span_hashes(sums, places[:, start], places[:, end]))
                if start == end - 1:
                    score = np.where(np.isinf(score), self.unknown_score, score)
                total = best[start] + score
                better = total > best[end]
                best[end][better], back[end][better] = total[better], start
        kept = np.zeros((words, width), bool)
        at, row = np.full(words, width - 1), np.arange(words)
        for _ in range(width):
            kept[row, at] = True
            at = back[at, row]
        kept[:, 0] = True
        return kept

    def merged(self, sums: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The same for merge models: join the best pair of neighbours of each word, the first of equals, until none is a piece."""
        words, width = places.shape
        kept = np.ones((words, width), bool)
        rows, borders = np.arange(words), np.tile(np.arange(width), (words, 1))
        while borders.shape[1] > 2 and len(rows):
            starts, ends = np.take_along_axis(places[rows], borders[:, :-2], 1), np.take_along_axis(places[rows], borders[:, 2:], 1)
            _, score = self.probe(span_hashes(sums, starts, ends))
            best = score.argmax(axis=1)
            found = np.isfinite(score[np.arange(len(rows)), best])
            rows, borders, best = rows[found], borders[found], best[found]
            kept[rows, borders[np.arange(len(rows)), best + 1]] = False
            stay = np.arange(borders.shape[1]) != best[:, None] + 1
            borders = borders[stay].reshape(len(rows), borders.shape[1] - 1)
        return kept

    def encode_word(self, word: bytes) -> list[int]:
        """One long word, with the same result."""
        text = word.decode("utf-8", "replace")
        parts = [c.encode() for c in text]
        if self.kind == UNIGRAM:
            best, back = [0.0] + [-np.inf] * len(parts), [0] * (len(parts) + 1)
            for end in range(1, len(parts) + 1):
                for start in range(max(0, end - self.longest), end):
                    score = self.score_of.get(b"".join(parts[start:end]), (self.unknown_score if start == end - 1 else -np.inf,))[0]
                    if best[start] + score > best[end]:
                        best[end], back[end] = best[start] + score, start
            out, end = [], len(parts)
            while end:
                out.append(b"".join(parts[back[end]:end]))
                end = back[end]
            parts = out[::-1]
        else:
            left, right = list(range(-1, len(parts) - 1)), [*range(1, len(parts)), -1]
            queue: list[tuple[float, int, int, bytes]] = []

            def offer(a: int, b: int) -> None:
                if a >= 0 and b >= 0 and (found := self.score_of.get(parts[a] + parts[b])):
                    heapq.heappush(queue, (-found[0], a, b, parts[a] + parts[b]))

            for i in range(len(parts) - 1):
                offer(i, i + 1)
            while queue:
                _, a, b, joined = heapq.heappop(queue)
                if parts[a] and parts[b] and right[a] == b and parts[a] + parts[b] == joined:
                    parts[a], parts[b] = joined, b""
                    right[a] = right[b]
                    if right[b] >= 0:
                        left[right[b]] = a
                    offer(left[a], a)
                    offer(a, right[a])
            parts = [p for p in parts if p]
        ids: list[int] = []
        for p in parts:
            found = self.score_of.get(p)
            ids += [found[1]] if found else self.byte_ids[list(p)].tolist() if self.has_bytes else [self.library.unk_id()]
        return ids

    def encode_words(self, data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(ids, number of ids of each word) of distinct words."""
        starts_character = (data & 0xC0) != 0x80
        characters = np.flatnonzero(starts_character)
        first = np.searchsorted(characters, words.start)
        length = np.searchsorted(characters, words.stop) - first
        characters = np.append(characters, len(data))
        owner, place, ids = [], [], []
        sums = prefix_sums(data)
        for size in np.unique(length):
            chosen = np.flatnonzero(length == size)
            if size > LONG_WORD:
                for w in chosen:
                    own = self.encode_word(data[words.start[w]:words.stop[w]].tobytes())
                    owner.append(np.full(len(own), w))
                    place.append(np.arange(len(own)))
                    ids.append(np.array(own, np.int32))
                continue
            places = characters[first[chosen][:, None] + np.arange(size + 1)]
            places[:, -1] = words.stop[chosen]
            kept = self.best_path(sums, places) if self.kind == UNIGRAM else self.merged(sums, places)
            row, column = np.nonzero(kept)
            inner = column < size
            starts = places[row[inner], column[inner]]
            ends = places[row[1:][inner[:-1]], column[1:][inner[:-1]]]
            piece, _ = self.probe(span_hashes(sums, starts, ends))
            spread = np.where(piece >= 0, 1, ends - starts if self.has_bytes else 1)
            found = np.repeat(np.where(piece >= 0, self.ids[piece], self.library.unk_id()), spread)
            if self.has_bytes:
                loose = np.repeat(piece < 0, spread)
                found[loose] = self.byte_ids[data[_concatenated(spread, starts)[loose]]]
            owner.append(np.repeat(chosen[row[inner]], spread))
            place.append(np.repeat(starts, spread))
            ids.append(found)
        if not owner:
            return np.empty(0, np.int32), np.zeros(0, np.int64)
        owners = np.concatenate(owner)
        order = np.argsort(owners, kind="stable")  # within a word, ids are in order already
        return np.concatenate(ids)[order], np.bincount(owners, minlength=len(words.start))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, number of ids of each text)."""
        normal = [t.encode() for t in self.library.normalize(texts)] if texts else []
        data = np.frombuffer(b"".join(normal), np.uint8)
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in normal])]).astype(np.int64)
        begins = np.zeros(len(data) + 3, bool)
        blank = np.zeros(len(data) + 3, bool)
        blank[:max(0, len(data) - 2)] = (data[:-2] == BLANK[0]) & (data[1:-1] == BLANK[1]) & (data[2:] == BLANK[2])
        begins[3:] = ~blank[:-3]
        begins &= blank  # a word begins at a blank mark that does not follow another one
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(begins[:len(data)])
        words = Words(start, np.append(start[1:], len(data))[:len(start)], np.searchsorted(start, offsets))
        _, sample, which = np.unique(hash_words(data, words), return_index=True, return_inverse=True)
        size = words.stop[sample] - words.start[sample]
        ids, counts, lo = [], [], 0
        while lo < len(sample):  # distinct words laid end to end, so many bytes at a time
            hi = max(lo + 1, lo + int(np.searchsorted(np.cumsum(size[lo:lo + SEGMENT_BYTES]), SEGMENT_BYTES - 1)))
            ends = np.cumsum(size[lo:hi])
            own = data[_concatenated(size[lo:hi], words.start[sample[lo:hi]])]
            if len(own) >= SEGMENT_BYTES:  # one huge word
                found = np.array(self.encode_word(own.tobytes()), np.int32)
                count = np.array([len(found)])
            else:
                found, count = self.encode_words(own, Words(ends - size[lo:hi], ends, np.array([0, hi - lo])))
            ids.append(found)
            counts.append(count)
            lo = hi
        if not ids:
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        count = np.concatenate(counts)
        first = np.cumsum(count) - count
        out = np.concatenate(ids)[_concatenated(count[which], first[which])]
        totals = np.concatenate([[0], np.cumsum(count[which])])
        return out, totals[words.first[1:]] - totals[words.first[:-1]]

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> Texts:
        """The texts that ids stand for, without the blank that normalising puts in front."""
        size = self.shown_size[ids]
        data = self.shown[_concatenated(size, self.shown_start[ids])]
        sums = np.concatenate([[0], np.cumsum(size)])
        offsets = sums[np.concatenate([[0], np.cumsum(counts)])]
        keep = np.ones(len(data), bool)
        full = offsets[:-1][np.diff(offsets) > 0]
        keep[full[data[full] == 32]] = False
        return Texts(data[keep], np.concatenate([[0], np.cumsum(keep)])[offsets])


@lru_cache(maxsize=2)
def load_model(raw: bytes) -> PieceModel:
    return PieceModel(raw)


def _encoded(raw: bytes):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(raw)
        for batch in batches:
            for lo, hi, texts in text_slices(batch.column("text"), SLICE_BYTES):
                ids, counts = model.encode(batch.column("text")[lo:hi].fill_null("").to_pylist())
                back = model.decode(ids, counts)
                same = np.diff(back.offsets) == np.diff(texts.offsets)
                for i in np.flatnonzero(same):
                    same[i] = np.array_equal(back.data[back.offsets[i]:back.offsets[i + 1]], texts.data[texts.offsets[i]:texts.offsets[i + 1]])
                ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[lo:hi], pa.array(counts), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)), pa.array(same)],
                    ["id", "n_tokens", "ids", "restored"])
    return encode


def encode_pieces(docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, ``n_tokens``, the token ``ids`` of the whole text, and whether decoding them restores it exactly.

    ``model_path`` names a SentencePiece model file, by default one in the folder that TOKENIZER_DIR
    names.  Null and empty texts have no tokens.  Models that change texts when they normalise them
    do not restore every text.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        raw = file.read()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_encoded(raw), f"id {kind}, n_tokens long, ids array<int>, restored boolean").withColumnRenamed("id", id_col)


def decode_pieces(tokens: DataFrame, model_path: str | None = None, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The id and the ``text`` that each row's token ids stand for; null ids give an empty text."""
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        raw = file.read()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(raw)
        for batch in batches:
            for row in range(0, len(batch), 500):
                part = batch.slice(row, 500)
                lists = part.column("ids")
                counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                back = model.decode(lists.flatten().to_numpy(zero_copy_only=False), counts)
                text = [back.data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(back.offsets[:-1], back.offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(text, pa.string())], ["id", "text"])

    rows = tokens.select(F.col(id_col).alias("id"), F.col(ids_col).cast("array<int>").alias("ids"))
    return rows.mapInArrow(decode, f"id {rows.schema['id'].dataType.simpleString()}, text string").withColumnRenamed("id", id_col)


def document_pieces(spark: SparkSession, tables_path: str) -> DataFrame:
    """Token ids of the whole ``documents`` table."""
    return encode_pieces(spark.read.parquet(f"{tables_path}/documents.parquet"))
