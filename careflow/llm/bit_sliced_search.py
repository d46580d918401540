"""Exact search for the largest inner products with a bit-sliced index.

Vectors are quantised to integers and cut into segments.  In a segment, every component is stored
as bitmaps, one for each binary digit, with one bit for each row.  The scores of all rows of a
segment come out of adding those bitmaps with plain bitwise operations, again as one bitmap for each
digit.  The best rows are then selected from the most significant digit downward, and rows that
tie at the boundary are resolved by their ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUANTUM = 256
SEGMENT_ROWS = 4096
#: Queries that meet a segment in one task, and how many of them are scored at a time.
QUERY_BLOCK = 4096
QUERY_BATCH = 64
NEIGHBOURS = 5


def slices(values: np.ndarray) -> np.ndarray:
    """Bitmaps (digit, component, words of 64 rows) of non-negative integers (row, component)."""
    rows, width = values.shape
    digits = max(1, int(values.max(initial=0)).bit_length())
    padded = np.zeros((-(-rows // 64) * 64, width), np.int64)
    padded[:rows] = values
    flat = np.ascontiguousarray(padded.T)
    bits = [np.packbits((flat >> d) & 1, axis=1, bitorder="little") for d in range(digits)]
    return np.ascontiguousarray(np.stack(bits)).view(np.uint64)


def add_scores(index: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Bitmaps (digit, query, words) of the sum over components of |weight| times the value.

    Where a weight is negative, the complement of the value stands in for it, which adds the same
    constant for all rows of a query.
    """
    digits, width, words = index.shape
    queries = len(weights)
    size = np.abs(weights)
    top = int(size.sum(axis=1).max(initial=0)) * (2**digits - 1)
    total = np.zeros((max(1, top.bit_length()), queries, words), np.uint64)
    full = np.uint64(2**64 - 1)
    for c in range(width):
        flip = np.where(weights[:, c] < 0, full, np.uint64(0))[:, None]
        values = index[:, None, c, :] ^ flip
        for shift in range(int(size[:, c].max(initial=0)).bit_length()):
            chosen = np.where((size[:, c] >> shift) & 1, full, np.uint64(0))[:, None]
            carry = None
            for d in range(shift, len(total)):
                held = total[d]
                if d - shift < digits:
                    added = values[d - shift] & chosen
                    both = held ^ added
                    if carry is None:
                        carry = held & added
                        total[d] = both
                    else:
                        over = (held & added) | (carry & both)
                        total[d] = both ^ carry
                        carry = over
                else:
                    over = held & carry
                    if not carry.any():
                        break
                    total[d] = held ^ carry
                    carry = over
    return total


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def select_top(total: np.ndarray, allowed: np.ndarray, k: int) -> list[np.ndarray]:
    """Per query the ``k`` rows with the largest sums among those allowed; ties go to the first rows."""
    sure, tied = np.zeros_like(allowed), allowed.copy()
    for held in total[::-1]:
        ones = tied & held
        found = np.bitwise_count(sure | ones).sum(axis=1)
        many = (found > k)[:, None]
        sure = np.where(many, sure, sure | ones)
        tied = np.where(many, ones, tied & ~held)
    out = []
    for s, t in zip(sure, tied, strict=True):
        rows = _rows(s)
        out.append(np.concatenate([rows, _rows(t)[:max(0, k - len(rows))]]))
    return out


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Integer vectors as rows; shorter ones end in zeros."""
    column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), width), np.int64)
    row = np.repeat(np.arange(len(column)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row, place] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def search_segment(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                   k: int) -> list[tuple[int, int, int]]:
    """(query id, id, score) of each query's best ``k`` rows of a segment; a query's own id takes no part."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    index = slices(vectors - vectors.min(axis=0))
    everyone = slices(np.ones((len(ids), 1), np.int64))[0]
    found = []
    for lo in range(0, len(queries), QUERY_BATCH):
        own_ids, own = query_ids[lo:lo + QUERY_BATCH], queries[lo:lo + QUERY_BATCH]
        allowed = np.repeat(everyone, len(own), axis=0)
        first, last = np.searchsorted(ids, own_ids, "left"), np.searchsorted(ids, own_ids, "right")
        for q in np.flatnonzero(last > first):
            for row in range(first[q], last[q]):
                allowed[q, row // 64] &= ~(np.uint64(1) << np.uint64(row % 64))
        for q, rows in enumerate(select_top(add_scores(index, own), allowed, k)):
            found += [(int(own_ids[q]), int(ids[r]), int(s)) for r, s in zip(rows, vectors[rows] @ own[q], strict=True)]
    return found


def _search(k: int):
    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        if rows.num_rows and queries.num_rows:
            width = max(int(t.column("vector").combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max()) for t in (rows, queries))
            found = search_segment(rows.column("id").to_numpy(), _matrix(rows.column("vector"), width),
                                   queries.column("id").to_numpy(), _matrix(queries.column("vector"), width), k)
        else:
            found = []
        table = np.array(found, np.int64).reshape(-1, 3)
        return pa.table({"query_id": table[:, 0], "id": table[:, 1], "score": table[:, 2]})
    return search


def quantised(vector: Column) -> Column:
    """floor(256 * x) of every component; null for vectors that are null or hold null, infinite or undefined components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(QUANTUM * x.cast("double"))))


def best_inner_products(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, id_col: str = "vec_id",
                        vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): each query's ``k`` rows with the largest integer inner products.

    Ties go to the smaller id.  A row is no candidate for a query with the same id.  Vectors that
    are null, empty or hold unusable components, and rows with a null id, take no part; vectors of
    different lengths compare as if the shorter ended in zeros.  With too few candidates a query
    gets all there are.  Every segment meets every block of queries in a task of its own.
    """
    usable = vectors.select(F.col(id_col).alias("id"), quantised(F.col(vector_col)).alias("vector"), is_query.alias("asks")).filter(
        F.col("id").isNotNull() & (F.size("vector") > 0))
    size = usable.agg(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("queries")).first()
    segments, blocks = (-(-max(1, n) // most) for n, most in ((size.rows, SEGMENT_ROWS), (size.queries, QUERY_BLOCK)))

    def place(parts: int, salt: str) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    rows = usable.select("id", "vector", place(segments, "segment").alias("segment"), every(blocks).alias("block"))
    queries = usable.filter("asks").dropDuplicates(["id"]).select("id", "vector", place(blocks, "block").alias("block"), every(segments).alias("segment"))
    found = rows.groupBy("segment", "block").cogroup(queries.groupBy("segment", "block")).applyInArrow(
        _search(k), "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_embeddings(spark: SparkSession, tables_path: str) -> DataFrame:
    """For every 50th id of ``embeddings``, the five other rows with the largest inner products."""
    return best_inner_products(spark.read.parquet(f"{tables_path}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
