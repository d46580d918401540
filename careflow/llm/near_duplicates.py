"""Near-duplicate documents: similarity sketches, banding, and exact comparison of full shingle sets.

Two documents are linked when their sets of 5-word shingles have a Jaccard similarity of at least
0.75; linked documents, directly or through others, form a component.

1. Each text becomes its shingle set, a digest of that set, and a fast similarity sketch cut into
   bands.  Documents with equal sets are one *class* from here on.
2. Classes that share a band are candidates.  With 32 bands of 4 coordinates, a pair at the
   threshold misses every band with a probability of 5 in a million.  Candidates are not listed
   as pairs: chained together they form *families*.
3. Unrelated texts with a common footer or menu chain up to large families.  A large family is
   therefore split by rare shingles: linked sets always share a shingle beyond the three quarters
   of their shingles that are most common in the family, so only sets chained by such shingles
   stay together.  Texts that have nothing but the footer in common come apart here.
4. Families are cut into blocks of at most a few hundred sets, and tasks compare blocks exactly.
   First every block meets the family's first block, which joins up a family of true copies in
   work linear in its size.  What is left outside the family's largest component then meets all
   other blocks.  A task returns a spanning forest of the links that it finds, never all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.functions.components import connected_components
from careflow.llm.similarity_sketch import sketches
from careflow.llm.tasks import sorted_groups
from careflow.llm.words import LOWER, Texts, find_words, mix, shingle_sets, text_slices
from careflow.session import reliable_checkpointer

SIMILARITY_PERCENT = 75
BANDS = 32
BAND_ROWS = 4
#: A comparison task holds two blocks; each has about so many sets and so many shingles at most.
BLOCK_SETS = 100
BLOCK_SHINGLES = 1_000_000
#: So many shingles leave a task in one batch.
BATCH_SHINGLES = 1 << 18
#: Bins in which the shingles of large families are counted.
COUNT_BINS = 1 << 19


def _shingled(texts: Texts) -> list[np.ndarray]:
    lowered = Texts(LOWER[texts.data], texts.offsets)
    return shingle_sets(lowered.data, find_words(lowered))


def _band_keys(sets: list[np.ndarray]) -> np.ndarray:
    coordinates = sketches(sets, BANDS * BAND_ROWS).reshape(-1, BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), coordinates.shape[:2]).copy()
    for r in range(BAND_ROWS):
        keys = mix(keys + coordinates[:, :, r])
    return keys


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, number of shingles, digest of the set, band keys)."""
    for batch in batches:
        for lo, hi, texts in text_slices(batch.column("text")):
            sets = _shingled(texts)
            full = [s for s in sets if len(s)]
            keys = _band_keys(full).view(np.int64)
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            ends = np.concatenate([[0], np.cumsum([BANDS * bool(len(s)) for s in sets])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id")[lo:hi], pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1)))],
                ["id", "n_shingles", "digest", "bands"])


def _set_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text of (id, family, text) by its shingle set, eight bytes a shingle."""
    for batch in batches:
        for lo, hi, texts in text_slices(batch.column("text")):
            sets = _shingled(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id")[lo:hi], batch.column("family")[lo:hi], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], ["id", "family", "n_shingles", "shingles"])


def spanning_links(ids: np.ndarray, sets: list[np.ndarray], percent: int = SIMILARITY_PERCENT) -> list[tuple[int, int]]:
    """A spanning forest of the links among a few hundred sets, found by exact comparison.

    Each set that joins a tree is compared with all that have not joined one yet, so every pair
    that could still connect two trees is looked at.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    known, items = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    left, links = np.ones(len(sets), bool), []
    member = np.zeros(len(known), np.int64)
    while left.any():
        todo = [int(np.argmax(left))]
        left[todo[0]] = False
        while todo:
            x = todo.pop()
            own = items[ends[x]:ends[x + 1]]
            member[own] = 1
            shared = np.add.reduceat(member[items], ends[:-1])
            member[own] = 0
            found = np.flatnonzero(left & (100 * shared >= percent * (sizes + sizes[x] - shared)))
            left[found] = False
            links += [(int(ids[x]), int(ids[y])) for y in found]
            todo += found.tolist()
    return links


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by task to the links (a, b) found in each task."""
    links: list[tuple[int, int]] = []
    for group in sorted_groups(batches, "task"):
        sets = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
        links += spanning_links(group.column("id").to_numpy(), sets)
        if len(links) > 10_000:
            yield _link_batch(links)
            links = []
    yield _link_batch(links)


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _family_tokens(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """(row, shingles hashed with the family) for each set of a batch of (id, family, shingles)."""
    seeds = mix(batch.column("family").to_numpy().view(np.uint64))
    for row, shingles in enumerate(batch.column("shingles")):
        yield row, mix(np.frombuffer(shingles.as_buffer(), np.uint64) ^ seeds[row])


def _bins(tokens: np.ndarray, bins: int) -> np.ndarray:
    return (tokens % np.uint64(bins)).astype(np.int64)


def _bin_counts(batches: Iterator[pa.RecordBatch], bins: int) -> Iterator[pa.RecordBatch]:
    """How many shingles of a task's sets fall into each bin."""
    counts = np.zeros(bins, np.int64)
    for batch in batches:
        for _, tokens in _family_tokens(batch):
            np.add.at(counts, _bins(tokens, bins), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bin", "sets"])


def _rare_shingles(batches: Iterator[pa.RecordBatch], counts: Broadcast[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One row (id, token) for each shingle at or beyond 75% of its set's list, the fullest bins first."""
    for batch in batches:
        ids, held, size = batch.column("id").to_numpy(), [], 0
        for row, tokens in _family_tokens(batch):
            order = np.lexsort((tokens, -counts.value[_bins(tokens, len(counts.value))]))
            rare = tokens[order[-(-SIMILARITY_PERCENT * len(tokens) // 100) - 1:]].view(np.int64)
            for lo in range(0, len(rare), BATCH_SHINGLES):
                held.append((ids[row], rare[lo:lo + BATCH_SHINGLES]))
                size += len(held[-1][1])
                if size >= BATCH_SHINGLES:
                    yield _token_batch(held)
                    held, size = [], 0
        if held:
            yield _token_batch(held)


def _token_batch(held: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    ids, tokens = zip(*held, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, [len(t) for t in tokens])), pa.array(np.concatenate(tokens))], ["id", "token"])


def _split_by_rare_shingles(members: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(id, family) with smaller families; sets that cannot be linked with any other are left out.

    Let every set list its shingles from the most to the least common in the family.  Two linked sets
    share at least 75% of each one's shingles, so the last shared one stands at or beyond 75% of both lists.
    This holds for any order that all sets keep to, so shingles are counted in bins, a table of fixed
    size, and only those at the end of each list leave their set.
    """
    binned = members.select("family", "shingles").mapInArrow(partial(_bin_counts, bins=COUNT_BINS), "bin long, sets long")
    sums = binned.groupBy("bin").agg(F.sum("sets").alias("sets")).toPandas()
    counts = np.zeros(COUNT_BINS, np.int64)
    counts[sums["bin"].to_numpy(np.int64)] = sums["sets"].to_numpy(np.int64)
    shared = members.sparkSession.sparkContext.broadcast(counts)
    rare = checkpoint(members.select("id", "family", "shingles").mapInArrow(partial(_rare_shingles, counts=shared), "id long, token long"))
    hubs = rare.groupBy("token").agg(F.min("id").alias("a"), F.max("id").alias("_last")).filter("a < _last").select("token", "a")
    return connected_components(rare.join(hubs, "token").select("a", F.col("id").alias("b")), checkpoint).select(
        F.col("v").alias("id"), F.col("label").alias("family"))


def _links(meetings: DataFrame, sets: DataFrame) -> DataFrame:
    """Links among the ``sets`` of each task; a task is given by (family, one block, other block)."""
    keyed = meetings.select(F.xxhash64("family", "low", "high").alias("task"), "id").join(sets.select("id", "shingles"), "id")
    return keyed.select("task", "id", "shingles").repartition("task").sortWithinPartitions("task").mapInArrow(_compared, "a long, b long")


def _blocks(members: DataFrame, kind: list[str]) -> DataFrame:
    """Per group in ``kind`` the number of blocks that its sets fill."""
    return members.groupBy(*kind).agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))


def _block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id", F.lit("block")), blocks).cast("int")


def _first_meetings(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every block of a family with the family's first block; a family of one block meets itself."""
    placed = members.join(blocks, "family").withColumn("block", _block(F.col("blocks")))
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(1), F.greatest("blocks", F.lit(2)) - 1))
    return (placed.withColumn("high", F.explode(F.when(F.col("block") == 0, others).otherwise(F.array("block"))))
            .withColumn("low", F.lit(0)))


def _last_meetings(members: DataFrame) -> DataFrame:
    """Every block of sets outside their family's largest component with every other block.

    ``members`` has (id, family, n_shingles, core), core telling who is in the largest component.
    """
    counts = _blocks(members, ["family", "core"]).groupBy("family").agg(
        F.coalesce(F.max(F.when(~F.col("core"), F.col("blocks"))), F.lit(0)).alias("outer"),
        F.coalesce(F.max(F.when(F.col("core"), F.col("blocks"))), F.lit(0)).alias("inner"))
    placed = members.join(counts, "family").withColumn(
        "block", F.when(F.col("core"), F.col("outer") + _block(F.greatest("inner", F.lit(1)))).otherwise(_block(F.greatest("outer", F.lit(1)))))
    partners = F.when(F.col("core"), F.sequence(F.lit(0), F.col("outer") - 1)).otherwise(
        F.sequence(F.lit(0), F.col("outer") + F.col("inner") - 1))
    return placed.withColumn("partner", F.explode(partners)).withColumn("low", F.least("block", "partner")).withColumn(
        "high", F.greatest("block", "partner"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: the id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id that the document reaches over links, itself included, and
    ``kept`` marks the document that bears it.  Texts are compared whole, without regard to the
    case of A-Z.  A text of one to four words is one shingle.  Null, empty and blank texts have no
    shingles and are linked with nothing; so are rows with a null id, which are kept.  Repeated rows
    come back as often as they came in.  An empty table gives an empty result.
    """
    spark: SparkSession = docs.sparkSession
    checkpoint = reliable_checkpointer(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketched = checkpoint(texts.mapInArrow(_sketched, "id long, n_shingles long, digest binary, bands array<long>"))

    classes = checkpoint(sketched.filter("id is not null and n_shingles > 0")
                         .groupBy("digest").agg(F.min("id").alias("id"), F.first("bands").alias("bands")))
    banded = classes.select("id", F.explode("bands").alias("band"))
    hubs = checkpoint(banded.groupBy("band").agg(F.min("id").alias("a"), F.max("id").alias("_last"))
                      .filter("a < _last").select("band", "a"))
    families = checkpoint(connected_components(
        banded.join(hubs, "band").select("a", F.col("id").alias("b")).distinct(), checkpoint)
        .select(F.col("v").alias("id"), F.col("label").alias("family")))
    # Families grow with the input, so their texts are shuffled to them at every size.
    members = checkpoint(texts.join(families.hint("merge"), "id").dropDuplicates(["id"]).select("id", "family", "text")
                         .mapInArrow(_set_bytes, "id long, family long, n_shingles long, shingles binary"))

    large = checkpoint(_blocks(members, ["family"]).filter("blocks > 1").select("family"))
    split = _split_by_rare_shingles(members.join(large, "family", "left_semi"), checkpoint)
    sizes = members.select("id", "family", "n_shingles")
    placed = checkpoint(sizes.join(large, "family", "left_anti").unionByName(sizes.drop("family").join(split, "id")))

    blocks = checkpoint(_blocks(placed, ["family"]))
    links = checkpoint(_links(_first_meetings(placed, blocks), members))
    open_sets = placed.join(blocks.filter("blocks > 1").select("family"), "family", "left_semi")
    labels = checkpoint(open_sets.join(
        connected_components(links, checkpoint).withColumnRenamed("v", "id"), "id", "left")
        .select("id", "family", "n_shingles", F.coalesce("label", "id").alias("label")))
    core = (labels.groupBy("family", "label").count().groupBy("family")
            .agg(F.max_by("label", F.struct("count", "label")).alias("_core"), F.count(F.lit(1)).alias("_parts"))
            .filter("_parts > 1"))
    parted = labels.join(checkpoint(core), "family").select("id", "family", "n_shingles", (F.col("label") == F.col("_core")).alias("core"))
    links = checkpoint(links.unionByName(_links(_last_meetings(parted), members)))

    found = connected_components(links, checkpoint).select(F.col("v").alias("id"), F.col("label").alias("component_id"))
    labelled = checkpoint(classes.select("digest", "id").join(found, "id", "left")
                          .select("digest", F.coalesce("component_id", "id").alias("component_id")))
    out = sketched.select("id", "n_shingles", "digest").join(labelled, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
    return out.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def distinct_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near-duplicates: one document of each component stays."""
    dropped = near_duplicates(docs, id_col, text_col).filter(~F.col("kept")).select(id_col)
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_path: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{tables_path}/documents.parquet"))
