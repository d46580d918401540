"""Cutting long passages, by default of 400 bytes or more, that occur anywhere else in a corpus.

Every window of so many bytes of every text is looked after by its *anchor*: the 64 bytes in it whose hash is
smallest.  Equal windows have equal anchors, so only windows with equal anchors need to be compared.
Neighbouring windows mostly share an anchor; such a *run* of windows is handled as one.  Text that keeps
repeating a few words has equal runs one after the other; these are one row with their number.

1. A run whose whole stretch of bytes occurs twice is repeated throughout.
2. Runs that share their anchor, but not their whole stretch, may still share windows.  One copy of
   each such stretch goes to a task by anchor, where interval expansion on the Burrows-Wheeler transform
   finds the windows that occur in several stretches (:mod:`careflow.llm.long_repeats`).
3. An anchor with more stretches than a task should hold has its windows counted by their hashes instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.llm.long_repeats import repeated_prefixes
from careflow.llm.tasks import sorted_groups
from careflow.llm.words import SEGMENT_BYTES, mix, prefix_sums, span_hashes, text_slices
from careflow.session import reliable_checkpointer

PASSAGE_BYTES = 400
ANCHOR_BYTES = 64
#: Text that a task compares at a time.
BUNDLE_BYTES = 1 << 20
#: Most text of one anchor that goes to one task.
ANCHOR_TEXT = 4 << 20
_PLACE = np.uint64((1 << 24) - 1)


def window_runs(data: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """(first window, last window, times, anchor hash, hash of the whole stretch) of each run, in texts laid end to end.

    ``data`` is at most a segment; a window has ``least`` bytes and is named by the byte at which it starts.
    Equal runs that follow each other come as one, from the first window of all to the last, with their number as ``times``.
    """
    grams = least - ANCHOR_BYTES + 1
    windows = len(data) - least + 1
    if windows <= 0:
        return (*(np.empty(0, np.int64) for _ in range(3)), *(np.empty(0, np.uint64) for _ in range(2)))
    sums = prefix_sums(data)
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    hashes = mix(span_hashes(sums, at, at + ANCHOR_BYTES))
    # Smallest hash of every window, with its place in the low bits: minima of aligned blocks from both sides.
    ranked = np.full(-(-len(at) // grams) * grams, np.uint64(2**64 - 1))
    ranked[:len(at)] = (hashes & ~_PLACE) | at.astype(np.uint64)
    blocks = ranked.reshape(-1, grams)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(behind[:windows], ahead[grams - 1:grams - 1 + windows]) & _PLACE).astype(np.int64)
    end = np.repeat(ends, np.diff(ends, prepend=0))[:windows]
    whole = np.arange(windows) + least <= end
    same = whole[1:] & whole[:-1] & (anchor[1:] == anchor[:-1]) & (end[1:] == end[:-1])
    first = np.flatnonzero(whole & ~np.concatenate([[False], same]))
    last = np.flatnonzero(whole & ~np.concatenate([same, [False]]))
    own = anchor[first]
    stretch = span_hashes(sums, first, last + least) + (own - first).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    stretch = mix(stretch + (last - first).astype(np.uint64))
    # Runs of different texts never touch: the last windows of a text would run over its end.
    fresh = np.ones(len(first), bool)
    fresh[1:] = (first[1:] != last[:-1] + 1) | (stretch[1:] != stretch[:-1]) | (hashes[own[1:]] != hashes[own[:-1]])
    head = np.flatnonzero(fresh)
    times = np.diff(head, append=len(first))
    return first[head], last[head + times - 1], times, hashes[own[head]], stretch[head]


def _pieces(data: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray]]:
    """Cut a long text into segments that share all but one byte of a window, so that each window lies in one."""
    step = SEGMENT_BYTES - least
    for at in range(0, max(1, len(data) - least + 1), step):
        yield at, data[at:at + step + least - 1]


def _runs(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, texts in text_slices(batch.column("text"), SEGMENT_BYTES - 1):
            long = hi - lo == 1 and len(texts.data) >= SEGMENT_BYTES
            for at, data in _pieces(texts.data, least) if long else [(0, texts.data)]:
                first, last, times, anchor, stretch = window_runs(data, np.array([len(data)]) if long else texts.offsets[1:], least)
                row = np.searchsorted(texts.offsets, first + at, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[lo:hi].take(pa.array(row)), pa.array(first + at - texts.offsets[row]), pa.array(last + at - texts.offsets[row]),
                     pa.array(times), pa.array(anchor.view(np.int64)), pa.array(stretch.view(np.int64))], ["id", "first", "last", "times", "anchor", "stretch"])


def _stretches(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """(id, text, runs) to one row for each run, with its bytes."""
    for batch in batches:
        runs = batch.column("runs")
        of = pc.list_parent_indices(runs).to_numpy()
        flat = runs.flatten()
        first, last = (flat.field(c).to_numpy() for c in ("first", "last"))
        cuts = np.searchsorted(of, np.arange(len(batch) + 1))
        texts = batch.column("text").cast(pa.binary())
        for lo in range(0, len(batch), 256):
            hi = min(len(batch), lo + 256)
            chosen = slice(cuts[lo], cuts[hi])
            parts = []
            for i in range(lo, hi):
                raw = texts[i].as_py()
                parts += [raw[a:b + least] for a, b in zip(first[cuts[i]:cuts[i + 1]], last[cuts[i]:cuts[i + 1]], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(of[chosen])), pa.array(first[chosen]), flat.field("anchor")[chosen], flat.field("single")[chosen],
                 flat.field("hot")[chosen], pa.array(parts, pa.binary())], ["id", "first", "anchor", "single", "hot", "bytes"])


def _spans(ids: pa.Array, rows: np.ndarray, first: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), pa.array(first), pa.array(stop)], ["id", "start", "stop"])


def repeated_spans(bundle: pa.Table, least: int) -> pa.RecordBatch:
    """(id, start, stop) of the bytes that windows found in several stretches cover, for stretches that occur once."""
    parts = bundle.column("bytes").combine_chunks()
    size = pc.binary_length(parts).to_numpy().astype(np.int64)
    ends = np.cumsum(size)
    found = repeated_prefixes(np.frombuffer(b"".join(parts.to_pylist()), np.uint8), ends, least)
    found &= np.repeat(bundle.column("single").to_numpy(), size)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], found, [False]]).astype(np.int8)))
    begin, stop = edges[::2], edges[1::2]
    row = np.searchsorted(ends, begin, "right")
    offset = bundle.column("first").to_numpy()[row] - (ends[row] - size[row])
    return _spans(bundle.column("id").combine_chunks(), row, begin + offset, stop - 1 + offset + least)


def _compared(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Bundle whole anchors, by which the rows are sorted, and compare each bundle."""
    held, size = [], 0
    for group in sorted_groups(batches, "anchor"):
        own = pc.sum(pc.binary_length(group.column("bytes"))).as_py()
        if held and size + own > BUNDLE_BYTES:
            yield repeated_spans(pa.concat_tables(held), least)
            held, size = [], 0
        held.append(group)
        size += own
    if held:
        yield repeated_spans(pa.concat_tables(held), least)


def _window_hashes(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            data = np.frombuffer(batch.column("bytes")[row].as_py(), np.uint8)
            at = np.arange(len(data) - least + 1)
            hashes = mix(span_hashes(prefix_sums(data), at, at + least))
            same = np.zeros(len(at), np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(same + row)), pa.array(at + batch.column("first")[row].as_py()),
                                              pa.array(hashes.view(np.int64))], ["id", "start", "window"])


def passage_spans(texts: DataFrame, anchor_text: int = ANCHOR_TEXT, passage_bytes: int = PASSAGE_BYTES) -> DataFrame:
    """(id, start, stop) of bytes in repeated passages, for ``texts`` of (id, text); spans can overlap."""
    keep = reliable_checkpointer(texts.sparkSession)
    kind = texts.schema["id"].dataType.simpleString()
    runs = keep(texts.mapInArrow(partial(_runs, least=passage_bytes), f"id {kind}, first long, last long, times long, anchor long, stretch long"))
    one = F.expr("first + (last - first + 1) div times - 1").alias("last")
    stretches = runs.groupBy("anchor", "stretch").agg(F.sum("times").alias("copies"), F.min(F.struct("id", "first", one)).alias("run"))
    anchors = runs.groupBy("anchor").agg(F.min("stretch").alias("_a"), F.max("stretch").alias("_b"), F.sum("times").alias("_n")).filter("_n > 1")
    shared = keep(stretches.join(keep(anchors.select("anchor", (F.col("_a") < F.col("_b")).alias("several"))), "anchor"))
    whole = runs.select("id", "first", "last", "anchor", "stretch").join(
        keep(shared.filter("copies > 1").select("anchor", "stretch")), ["anchor", "stretch"], "left_semi").select(
        "id", F.col("first").alias("start"), (F.col("last") + passage_bytes).alias("stop"))

    several = shared.filter("several")
    length = F.col("run.last") - F.col("run.first") + passage_bytes
    hot = keep(several.groupBy("anchor").agg(F.sum(length).alias("_text")).filter(F.col("_text") > anchor_text).select("anchor", F.lit(True).alias("hot")))
    wanted = several.join(hot, "anchor", "left").groupBy("run.id").agg(F.collect_list(F.struct(
        "run.first", "run.last", "anchor", (F.col("copies") == 1).alias("single"), F.coalesce("hot", F.lit(False)).alias("hot"))).alias("runs"))
    # What is wanted grows with the input, so texts are shuffled to it at every size.
    parts = keep(texts.join(keep(wanted).hint("merge"), "id").select("id", "text", "runs").mapInArrow(
        partial(_stretches, least=passage_bytes), f"id {kind}, first long, anchor long, single boolean, hot boolean, bytes binary"))
    compared = (parts.filter("not hot").repartition("anchor").sortWithinPartitions("anchor")
                .mapInArrow(partial(_compared, least=passage_bytes), f"id {kind}, start long, stop long"))
    windows = parts.filter("hot").select("id", "first", "bytes").mapInArrow(
        partial(_window_hashes, least=passage_bytes), f"id {kind}, start long, window long")
    again = windows.groupBy("window").count().filter("count > 1").select("window")
    counted = windows.join(again, "window", "left_semi").select("id", "start", (F.col("start") + passage_bytes).alias("stop"))
    return whole.unionByName(compared).unionByName(counted)


def _merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def _long(run: bytes, least: int, words: int) -> bool:
    return len(run) >= 2 * least or len(run.split()) >= words


def _cut(batches: Iterator[pa.RecordBatch], least: int, words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for lo in range(0, len(batch), 256):
            hi = min(len(batch), lo + 256)
            rows = []
            for i in range(lo, hi):
                raw = texts[i].as_py() or b""
                spans = [(a, b) for a, b in _merged(batch.column("spans")[i].as_py()) if _long(raw[a:b], least, words)]
                edges = [0, *(e for s in spans for e in s), len(raw)]
                rows.append((len(raw), sum(b - a for a, b in spans), len(spans), b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))))
            size, removed, count, kept = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc")[lo:hi], pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(count, pa.int64()),
                 pa.array([hashlib.sha256(k).hexdigest() for k in kept]), pa.array([k.decode("utf-8", "ignore") for k in kept])],
                ["doc", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def cut_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_row: bool = False,
                 passage_bytes: int = PASSAGE_BYTES, passage_words: int = 0) -> DataFrame:
    """Per document ``doc`` (its id, or its other columns), the sizes of what was cut, a digest of the rest, and the rest, ``kept``.

    Texts are whole and taken as UTF-8 bytes, null ones as empty.  All bytes go that lie in a
    string of ``passage_bytes`` which starts at any other place too, in the same text or another;
    places are judged on the texts as given.  Ids are expected to be unique; rows with a null id are left whole.

    Runs of such bytes with fewer than ``passage_words`` words stay, unless they are twice as long as
    ``passage_bytes``: not all scripts put spaces between words.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    spans = passage_spans(texts.filter(F.col("id").isNotNull()), passage_bytes=passage_bytes).distinct()
    spans = spans.groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    spans = reliable_checkpointer(docs.sparkSession)(spans)
    doc = F.struct(*(c for c in docs.columns if c != text_col)) if keep_row else F.col(id_col)
    rows = docs.select(doc.alias("doc"), F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(spans.hint("merge"), "id", "left")
    kind = rows.schema["doc"].dataType.simpleString()
    return rows.select("doc", "text", "spans").mapInArrow(
        partial(_cut, least=passage_bytes, words=passage_words), f"doc {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string")


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              passage_bytes: int = PASSAGE_BYTES, passage_words: int = 0) -> DataFrame:
    """``docs`` with repeated passages cut; a character that a cut would halve goes with the passage."""
    return cut_passages(docs, id_col, text_col, keep_row=True, passage_bytes=passage_bytes, passage_words=passage_words).select(
        *(F.col("kept").alias(c) if c == text_col else F.col(f"doc.{c}").alias(c) for c in docs.columns))


def document_passages(spark: SparkSession, tables_path: str) -> DataFrame:
    """What is cut from each text of the whole ``documents`` table."""
    return cut_passages(spark.read.parquet(f"{tables_path}/documents.parquet")).select(
        F.col("doc").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256")
