"""Exact ranked search for the documents that share the rarest words with each item, with two trees.

A document's score for an item is the sum, over the item's distinct terms, of the term's weight times
the term's *impact* in the document.  Both are whole numbers, so ranks never depend on rounding.

Items form a tree, and so do the documents in front of a task.  Each node holds, for every term, the
largest weight or impact below it.  The sum of their products bounds every score between the two nodes; where
it is lower than the weakest k-th score of the node's items, all pairs below drop out at once.
A first round over a sixteenth of the documents finds k-th scores that are good enough to prune the rest.

Items are the search's given queries and taken in blocks of bounded size, each one pass over all documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from careflow.llm.words import Texts, find_words, hash_words, text_slices
from careflow.session import run_dir

TOP = 50
#: Items of a block have at most so many characters together, or are a single item.
BLOCK_CHARS = 200_000
#: Children of a node, in both trees; the lowest document node that is searched as a whole has FANOUT ** 2 documents.
FANOUT = 16
#: Documents and postings that a task turns into a tree at a time.
TREE_DOCS = 4096
TREE_POSTINGS = 1 << 20
FIRST_ROUND = 16

#: Letters A-Z to lower case; digits, letters and all bytes of other alphabets stay; everything else parts terms.
_TERM = np.full(256, 32, np.uint8)
for _first, _last in ((48, 57), (97, 122), (128, 255)):
    _TERM[_first:_last + 1] = np.arange(_first, _last + 1)
_TERM[65:91] = np.arange(97, 123)

_FOUND = np.dtype([("loss", np.int64), ("no_id", np.bool_), ("doc", np.int64)])


def _terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term, and where each text's terms begin and end."""
    plain = Texts(_TERM[texts.data], texts.offsets)
    words = find_words(plain)
    return hash_words(plain.data, words), words.first


def _postings(vocabulary: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(doc, text) to (doc, number of terms, the terms that are in the vocabulary, how often each occurs)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, texts in text_slices(batch.column("text")):
                hashes, first = _terms(texts)
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[at] == hashes)
                doc = np.searchsorted(first, known, "right") - 1
                cells, times = np.unique(doc * len(vocabulary) + at[known], return_counts=True)
                ends = np.searchsorted(cells, np.arange(hi - lo + 1) * len(vocabulary)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc")[lo:hi], pa.array(np.diff(first).astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array((cells % len(vocabulary)).astype(np.int32))),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(times.astype(np.int32)))], ["doc", "n", "terms", "times"])
    return count


@dataclass
class ItemNode:
    """Items and the largest weight that any of them gives to a term; the lowest nodes hold all weights."""

    items: np.ndarray
    top: np.ndarray
    below: list[ItemNode] = field(default_factory=list)

    @cached_property
    def terms(self) -> np.ndarray:
        return np.flatnonzero(self.top)


@dataclass
class LowestNode(ItemNode):
    sets: list[np.ndarray] = field(default_factory=list)

    @cached_property
    def weights(self) -> np.ndarray:
        """Terms by items."""
        return np.stack([self.top[self.terms] * np.isin(self.terms, s) for s in self.sets], 1)

    @cached_property
    def place(self) -> np.ndarray:
        """Each term's row in ``weights``, or -1."""
        out = np.full(len(self.top), -1, np.int64)
        out[self.terms] = np.arange(len(self.terms))
        return out


def item_tree(sets: list[np.ndarray], weights: np.ndarray) -> ItemNode:
    """A tree over items, each a set of terms.  Items that share common terms lie together."""
    def own(terms: np.ndarray) -> np.ndarray:
        out = np.zeros_like(weights)
        out[terms] = weights[terms]
        return out

    order = sorted(range(len(sets)), key=lambda i: sorted(weights[sets[i]].tolist()))
    nodes: list[ItemNode] = []
    for k in range(0, len(order), FANOUT):
        items = order[k:k + FANOUT]
        nodes.append(LowestNode(np.array(items), own(np.concatenate([sets[i] for i in items])), sets=[sets[i] for i in items]))
    while len(nodes) > 1:
        groups = [nodes[k:k + FANOUT] for k in range(0, len(nodes), FANOUT)]
        nodes = [ItemNode(np.concatenate([n.items for n in g]), np.maximum.reduce([n.top for n in g]), g) for g in groups]
    return nodes[0]


class Search:
    """The best documents of each item among those seen so far."""

    def __init__(self, tree: ItemNode, floors: np.ndarray, top: int):
        self.tree, self.top = tree, top
        #: Documents below an item's floor cannot be among its best; a score must be over 0.
        self.floors = np.maximum(floors, 1)
        self.found = [np.empty(0, _FOUND) for _ in floors]

    def add(self, docs: np.ndarray, no_id: np.ndarray, ends: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        """Search documents whose postings are ``terms[ends[i]:ends[i + 1]]``."""
        order = self._order(ends, terms, impacts)
        sizes = np.diff(ends)[order]
        new = np.concatenate([[0], np.cumsum(sizes)])
        moved = np.repeat(ends[:-1][order] - new[:-1], sizes) + np.arange(new[-1])
        self.docs, self.no_id, self.ends, self.terms, self.impacts = docs[order], no_id[order], new, terms[moved], impacts[moved]
        starts = range(0, len(docs), FANOUT**2)
        maxima = np.zeros((len(starts), len(self.tree.top)), np.int64)
        for row, lo in zip(maxima, starts, strict=True):
            part = slice(new[lo], new[min(lo + FANOUT**2, len(docs))])
            np.maximum.at(row, self.terms[part], self.impacts[part])
        self._visit(self.tree, maxima, np.arange(len(starts)))

    def _order(self, ends: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> np.ndarray:
        """Documents by the branch of the item tree that they suit best, best first, so that nodes hold similar ones."""
        rows = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        fits = np.stack([np.bincount(rows, impacts * branch.top[terms], len(ends) - 1) for branch in self.tree.below or [self.tree]])
        return np.lexsort((-fits.max(0), fits.argmax(0)))

    def _visit(self, node: ItemNode, maxima: np.ndarray, alive: np.ndarray) -> None:
        bounds = maxima[np.ix_(alive, node.terms)] @ node.top[node.terms]
        alive = alive[bounds >= self.floors[node.items].min()]
        for branch in node.below if len(alive) else ():
            self._visit(branch, maxima, alive)
        if isinstance(node, LowestNode):
            for number in alive.tolist():
                self._compare(node, number * FANOUT**2)

    def _compare(self, node: LowestNode, lo: int) -> None:
        hi = min(lo + FANOUT**2, len(self.docs))
        part = slice(self.ends[lo], self.ends[hi])
        column = node.place[self.terms[part]]
        has = column >= 0
        dense = np.zeros((FANOUT**2, len(node.terms)), np.int64)
        dense[np.repeat(np.arange(hi - lo), np.diff(self.ends[lo:hi + 1]))[has], column[has]] = self.impacts[part][has]
        bounds = dense.reshape(FANOUT, FANOUT, -1).max(1) @ node.weights
        leaves = np.flatnonzero((bounds >= self.floors[node.items]).any(1))
        rows = (leaves[:, None] * FANOUT + np.arange(FANOUT)).reshape(-1)
        scores = dense[rows] @ node.weights
        for k, item in enumerate(node.items.tolist()):
            good = np.flatnonzero(scores[:, k] >= self.floors[item])
            if len(good):
                new = np.empty(len(good), _FOUND)
                at = lo + rows[good]
                new["loss"], new["no_id"], new["doc"] = -scores[good, k], self.no_id[at], self.docs[at]
                self.found[item] = np.sort(np.concatenate([self.found[item], new]))[:self.top]
                if len(self.found[item]) == self.top:
                    self.floors[item] = max(self.floors[item], -self.found[item]["loss"][-1])


def _searched(tree: ItemNode, floors: np.ndarray, top: int, n_docs: int, n_terms: int):
    """Postings to (item, doc, score) for the best documents that a task has seen."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Search(tree, floors, top)
        for batch in batches:
            docs, no_id = batch.column("doc").fill_null(0).to_numpy(), batch.column("doc").is_null().to_numpy(zero_copy_only=False)
            length = 50 + 50 * batch.column("n").to_numpy() * n_docs // n_terms
            ends = np.concatenate([[0], np.cumsum(batch.column("terms").value_lengths().to_numpy())])
            terms, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            impacts = 1_000_000_000 * times // (1000 * times + 20 * np.repeat(length, np.diff(ends)))
            lo = 0
            while lo < len(docs):
                hi = min(lo + TREE_DOCS, max(lo + 1, int(np.searchsorted(ends, ends[lo] + TREE_POSTINGS, "right")) - 1))
                part = slice(ends[lo], ends[hi])
                best.add(docs[lo:hi], no_id[lo:hi], ends[lo:hi + 1] - ends[lo], terms[part], impacts[part])
                lo = hi
        for item, found in enumerate(best.found):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), item, np.int32)), pa.array(found["doc"], mask=found["no_id"]),
                                              pa.array(-found["loss"])], ["item", "doc", "score"])
    return search


def _ranked(found: DataFrame, top: int) -> DataFrame:
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)


def _search_block(docs: DataFrame, texts: list[str | None], top: int) -> DataFrame | None:
    """(item, rank, doc, score) for items given by their texts; None if they have no terms."""
    spark = docs.sparkSession
    hashes, first = zip(*(_terms(t) for _, _, t in text_slices(pa.array(texts, pa.string()), 1 << 62)), strict=True)
    vocabulary, numbers = np.unique(hashes[0], return_inverse=True)
    if not len(vocabulary):
        return None
    sets = [np.unique(numbers[lo:hi]) for lo, hi in zip(first[0][:-1], first[0][1:], strict=True)]
    path = run_dir(spark, "postings")
    counted = docs.mapInArrow(_postings(vocabulary), "doc long, n long, terms array<int>, times array<int>")
    early = (F.pmod(F.xxhash64("doc", "n"), F.lit(FIRST_ROUND)) == 0).cast("int")
    counted.filter("n > 0").withColumn("early", early).write.partitionBy("early").parquet(path)
    postings = spark.read.schema("doc long, n long, terms array<int>, times array<int>, early int").parquet(path)
    n_docs, n_terms = postings.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), np.int64)
    for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    tree = item_tree(sets, weights)

    def search(early: int, floors: np.ndarray) -> str:
        to = run_dir(spark, "found")
        (postings.filter(F.col("early") == early).drop("early")
         .mapInArrow(_searched(tree, floors, top, n_docs, max(n_terms, 1)), "item int, doc long, score long").write.parquet(to))
        return to

    kind = "item int, doc long, score long"
    floors = np.zeros(len(texts), np.int64)
    seen = search(1, floors)
    for row in _ranked(spark.read.schema(kind).parquet(seen), top).filter(F.col("rank") == top).select("item", "score").collect():
        floors[row.item] = row.score
    return _ranked(spark.read.schema(kind).parquet(seen, search(0, floors)), top)


def _blocks(items: DataFrame) -> Iterator[list[Row]]:
    block: list[Row] = []
    size = 0
    for row in items.toLocalIterator():
        length = len(row.text or "") + 100
        if block and size + length > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append(row)
        size += length
    if block:
        yield block


def lexical_search(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text: str = "text", top: int = TOP) -> DataFrame:
    """Per item its ``top`` documents with a score over 0: the item's id, ``rank`` from 1, the document's id and ``score``.

    Terms are runs of letters, digits and characters outside ASCII, without regard to the case of A-Z.
    Equal scores are ranked by ascending id, null ids last.  Each row of either table counts for
    itself, also if its id occurs twice.  Texts that are null or have no terms find nothing and are
    never found; empty tables give an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    kind = items.schema[item_col].dataType.simpleString()
    schema = f"`{item_col}` {kind}, rank int, `{id_col}` long, score long"
    out = None
    for block in _blocks(items.select(F.col(item_col).alias("id"), F.col(item_text).cast("string").alias("text"))):
        found = _search_block(texts, [row.text for row in block], top)
        if found is None:
            continue
        names = spark.createDataFrame([(k, row.id) for k, row in enumerate(block)], f"item int, id {kind}")
        columns: list[Column] = [F.col("id").alias(item_col), F.col("rank"), F.col("doc").alias(id_col), F.col("score")]
        found = found.join(F.broadcast(names), "item").select(columns)
        out = found if out is None else out.unionByName(found)
    return spark.createDataFrame([], schema) if out is None else out


def benchmark_matches(spark: SparkSession, tables_path: str) -> DataFrame:
    """For each benchmark item, the documents of the whole table that are most like it."""
    return lexical_search(spark.read.parquet(f"{tables_path}/documents.parquet"), spark.read.parquet(f"{tables_path}/benchmark.parquet"))
