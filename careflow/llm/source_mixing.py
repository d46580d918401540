"""Mixing sources to target weights with a splitting tree of exact quotas.

The words of every source are laid out on a line, document after document in the order of a hash, and
the line is cut into blocks of equal length.  The mix takes a set number of blocks of each source, at
most every block twice.  A tree over the output shards hands those quotas down: each node draws how many
blocks of each source go to its left half (a multivariate hypergeometric draw, so the counts add up
exactly), and the rest goes right.  A shard finds its own quotas by walking down from the root, and so also
knows which stretch of each source's permuted blocks is its own: stretches are disjoint, and shards can be
made, or made again, one by one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import gcd

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careflow.llm.words import find_words, text_slices
from careflow.session import reliable_checkpointer

WEIGHTS = (5.0, 2.0, 1.0)
MIX_PERCENT = 150
MOST_COPIES = 2
#: A source is cut into at least so many blocks, so that whole blocks come near any target, and blocks have at most so many words.
LEAST_BLOCKS = 256
BLOCK_WORDS = 8192
#: Blocks grow with very large corpora, so that about so many are enough; numpy draws from fewer than a billion.
MOST_BLOCKS = 250_000_000
SHARD_WORDS = 8_000_000
#: Documents whose places on the line are summed up in one task, on average.
CELL_ROWS = 1000
SEED = 17


def word_targets(sizes: Sequence[int], weights: Sequence[float] = WEIGHTS, percent: int = MIX_PERCENT, most: int = MOST_COPIES) -> list[float]:
    """Share ``percent`` of all words by weight; no source gets over ``most`` times its size, and what is over goes to the others."""
    targets = [0.0] * len(sizes)
    left, free = sum(sizes) * percent / 100, set(range(len(sizes)))
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    while free:
        unit = left / sum(weight[i] for i in free)
        over = {i for i in free if unit * weight[i] > most * sizes[i]}
        if not over:
            for i in free:
                targets[i] = unit * weight[i]
            break
        for i in over:
            targets[i] = float(most * sizes[i])
        left -= sum(targets[i] for i in over)
        free -= over
    return targets


@dataclass(frozen=True)
class SourcePlan:
    """Of one source: its place in the order of sources, words, target, blocks on its line, and blocks to take."""

    source: str | None
    words: int
    target: float
    blocks: int
    quota: int


def plan_sources(sizes: dict[str | None, int], **options) -> list[SourcePlan]:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    plans = []
    block_words = max(BLOCK_WORDS, -(-sum(sizes.values()) // MOST_BLOCKS))
    for name, target in zip(names, word_targets([sizes[s] for s in names], **options), strict=True):
        words = sizes[name]
        blocks = min(words, max(LEAST_BLOCKS, -(-words // block_words)))
        plans.append(SourcePlan(name, words, target, blocks, round(target * blocks / words) if words else 0))
    return plans


def shard_quotas(shard: int, shards: int, quotas: Sequence[int], seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """(first, count) of the blocks of each source that go to a shard, by one walk down the splitting tree."""
    first, count = np.zeros(len(quotas), np.int64), np.array(quotas, np.int64)
    lo, hi = 0, shards
    while hi - lo > 1:
        middle = (lo + hi) // 2
        draw = np.random.Generator(np.random.PCG64([seed, lo, hi]))
        left = draw.multivariate_hypergeometric(count, int(count.sum()) * (middle - lo) // (hi - lo), method="marginals")
        if shard < middle:
            hi, count = middle, left
        else:
            lo, first, count = middle, first + left, count - left
    return first, count


def permuted_blocks(places: np.ndarray, blocks: int, source: int, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """(copy, block) at places of a source's sequence of blocks, which holds every block once in each copy."""
    copy, index = places // blocks, places % blocks
    out = np.empty(len(places), np.int64)
    for c in np.unique(copy):
        draw = np.random.Generator(np.random.PCG64([seed, source, int(c)]))
        step = next(s for s in draw.integers(1, blocks + 1, 1000).tolist() + [1] if gcd(s, blocks) == 1)
        own = copy == c
        out[own] = (index[own] * step + int(draw.integers(blocks))) % blocks
    return copy, out


def _drawn(plans: list[SourcePlan], shards: int):
    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard in frame["id"].tolist():
                first, count = shard_quotas(shard, shards, [p.quota for p in plans])
                for s, plan in enumerate(plans):
                    if count[s]:
                        copy, block = permuted_blocks(np.arange(first[s], first[s] + count[s]), plan.blocks, s)
                        yield pd.DataFrame({"source_no": s, "block": block, "copy": copy, "shard": shard})
    return draw


def _row_key(id_col: str, source_col: str, text_col: str) -> Column:
    """A digest of a row's id, source and text, so that rows with clashing or missing ids are told apart."""
    values = [F.col(c).cast("string") for c in (id_col, source_col, text_col)]
    return F.unhex(F.md5(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values))))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, texts in text_slices(batch.column("text")):
            yield pa.RecordBatch.from_arrays([*(batch.column(c)[lo:hi] for c in ("row", "id", "source")),
                                              pa.array(find_words(texts).counts(), pa.int64())], ["row", "id", "source", "size"])


@dataclass(frozen=True)
class Mix:
    """What the mix takes.  A document is known by ``row``, a digest of it, and by ``number`` among equal rows.

    ``documents``: (row, number, id, source, size, source_size, target); ``pieces``: (row, number, shard, copy, start, stop), in words.
    """

    documents: DataFrame
    pieces: DataFrame


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> Mix:
    """Decide which words of which documents go to which shard.

    Sources in the order of their code points, null last, weigh 5, 2, 1 and so on.  Null and blank
    texts have no words and take no part.  Every row counts for itself, also without an id or with one that others have.
    The sums per source, one number each, are the only thing that the driver gathers.
    """
    spark = docs.sparkSession
    keep = reliable_checkpointer(spark)
    texts = docs.select(_row_key(id_col, source_col, text_col).alias("row"), F.col(id_col).alias("id"),
                        F.col(source_col).cast("string").alias("source"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    counted = texts.mapInArrow(_word_counts, f"row binary, id {id_type}, source string, size long")
    sized = keep(counted.groupBy("row").agg(F.first(F.struct("id", "source", "size")).alias("doc"), F.count(F.lit(1)).alias("rows"))
                 .select("row", F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("number"), "doc.*"))
    sums = sized.groupBy("source").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows")).collect()
    plans = plan_sources({r.source: r.words for r in sums})
    table = spark.createDataFrame(
        [(s, p.source, p.words, p.target, p.blocks) for s, p in enumerate(plans)],
        "source_no int, _source string, source_size long, target double, blocks long")
    # The plan of sources has one row for each of them.
    documents = sized.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")

    bits = max(0, (sum(r.rows for r in sums) // CELL_ROWS).bit_length())
    lined = documents.filter("size > 0").withColumn("spot", F.xxhash64("row", "number", F.lit(SEED))).withColumn(
        "cell", F.expr(f"shiftrightunsigned(spot, {64 - bits})") if bits else F.lit(0).cast("long"))
    before = Window.partitionBy("source_no").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = keep(lined.groupBy("source_no", "cell").agg(F.sum("size").alias("_words"))
                 .select("source_no", "cell", F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_offset")))
    upto = Window.partitionBy("source_no", "cell").orderBy("spot", "row", "number").rowsBetween(Window.unboundedPreceding, 0)
    stop = F.col("_offset") + F.sum("size").over(upto)
    placed = lined.join(cells, ["source_no", "cell"]).withColumn("stop", stop).withColumn("start", F.col("stop") - F.col("size"))

    def edge(block: Column) -> Column:  # where a block begins on its source's line
        return F.round(block.cast("double") * F.col("source_size") / F.col("blocks")).cast("long")

    def holder(word: Column) -> Column:  # the block that holds a word, or one beside it
        return F.floor(word.cast("double") * F.col("blocks") / F.col("source_size"))

    touched = placed.withColumn("block", F.explode(F.sequence(
        F.greatest(holder(F.col("start")) - 1, F.lit(0)), F.least(holder(F.col("stop") - 1) + 1, F.col("blocks") - 1))))
    shared = touched.select(
        "row", "number", "source_no", "block", (F.greatest("start", edge(F.col("block"))) - F.col("start")).alias("start"),
        (F.least("stop", edge(F.col("block") + 1)) - F.col("start")).alias("stop")).filter("stop > start")
    shards = max(1, round(sum(p.target for p in plans) / SHARD_WORDS))
    draws = spark.range(shards).mapInPandas(_drawn(plans, shards), "source_no int, block long, copy int, shard int")
    return Mix(documents, shared.join(draws, ["source_no", "block"]).select("row", "number", "shard", "copy", "start", "stop"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep of each text the words in its ``ranges`` of (start, stop), with the blanks between them; whole texts stay as they are."""
    for batch in batches:
        others = [c for c in batch.schema.names if c not in ("text", "ranges")]
        ranges = batch.column("ranges").to_pylist()
        for lo, hi, texts in text_slices(batch.column("text")):
            words, out = find_words(texts), []
            for i in range(hi - lo):
                first, n = int(words.first[i]), int(words.first[i + 1] - words.first[i])
                parts = []
                for r in ranges[lo + i]:
                    begin = texts.offsets[i] if r["start"] == 0 else words.start[first + min(r["start"], n - 1)]
                    end = texts.offsets[i + 1] if r["stop"] >= n else words.start[first + r["stop"]]
                    parts.append(texts.data[begin:end].tobytes())
                out.append(b"".join(parts))
            yield pa.RecordBatch.from_arrays([*(batch.column(c)[lo:hi] for c in others), pa.array(out, pa.binary()).cast(pa.string())], [*others, "text"])


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: the columns of ``docs`` and ``shard``, one row for each copy of a document in a shard.

    A document that lies across the edge of a block can be cut there; its row then has the words that
    the shard takes.  Rows are grouped by shard and shuffled within it.  ``shard`` takes the place
    of any column of that name.
    """
    mix = plan_mix(docs, id_col, text_col, source_col)
    taken = mix.pieces.groupBy("row", "number", "shard", "copy").agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("ranges"))
    others = [c for c in docs.columns if c != text_col]
    key = _row_key(id_col, source_col, text_col)
    # Of equal rows one is enough here: what is taken of each is listed by number.  Other columns are taken from any of them.
    rows = docs.select(key.alias("row"), F.struct(F.struct(*others).alias("others"), F.col(text_col).alias("text")).alias("doc")).groupBy(
        "row").agg(F.first("doc").alias("doc"))
    joined = rows.join(taken, "row").select("doc.others", "shard", "copy", "row", "number", "ranges", "doc.text")
    kinds = {f.name: f.dataType.simpleString() for f in joined.schema.fields}
    cut = joined.mapInArrow(_cut, ", ".join(f"{c} {kinds[c]}" for c in ("others", "shard", "copy", "row", "number", "text")))
    return (cut.repartition("shard").sortWithinPartitions("shard", F.xxhash64("row", "number", "copy", F.lit(SEED)))
            .select(*(F.col("text").alias(c) if c == text_col else F.col(f"others.{c}").alias(c) for c in docs.columns if c != "shard"), "shard"))


def mixed_word_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Per document: its ``size`` in words, its source's ``source_size`` and ``target``, and the words ``taken``, repeats counted."""
    mix = plan_mix(docs, id_col, text_col, source_col)
    taken = mix.pieces.groupBy("row", "number").agg(F.sum(F.col("stop") - F.col("start")).alias("taken"))
    return mix.documents.join(taken, ["row", "number"], "left").select(
        F.col("id").alias(id_col), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def document_mix(spark: SparkSession, tables_path: str) -> DataFrame:
    """What a mix of the whole ``documents`` table takes of each document."""
    return mixed_word_counts(spark.read.parquet(f"{tables_path}/documents.parquet"))
