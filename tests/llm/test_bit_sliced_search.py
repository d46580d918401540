"""Searches against plain inner products."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from careflow.llm import bit_sliced_search as search

SCHEMA = "vec_id long, embedding array<float>, id string, rank int"


def expected(vectors: dict[int, np.ndarray], queries: list[int], k: int) -> list[tuple]:
    out = []
    for q in queries:
        scores = sorted((-int(v @ vectors[q]), i) for i, v in vectors.items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_equals_plain_products(spark, monkeypatch):
    monkeypatch.setattr(search, "SEGMENT_ROWS", 100)
    monkeypatch.setattr(search, "QUERY_BLOCK", 5)
    draw = np.random.default_rng(0)
    # Coarse values, so that many scores tie.
    raw = {i: (draw.integers(-3, 4, 12) / 4).tolist() for i in range(0, 600, 2)}
    odd = {1: None, 3: [0.5, None], 5: [math.nan] * 12, 7: [math.inf] * 12, 9: []}
    df = spark.createDataFrame([(i, v, "x", 0) for i, v in (raw | odd).items()], SCHEMA).repartition(4)
    got = search.best_inner_products(df, F.col("vec_id") % 20 == 0)
    vectors = {i: np.floor(256 * np.array(v)).astype(int) for i, v in raw.items()}
    assert sorted(tuple(r) for r in got.collect()) == expected(vectors, [i for i in vectors if i % 20 == 0], 5)


def test_few_rows(spark):
    df = spark.createDataFrame([(0, [1.0], "x", 0), (50, [-1.0, 2.0], "x", 0)], SCHEMA)
    got = search.best_inner_products(df, F.col("vec_id") % 50 == 0).collect()
    assert sorted(tuple(r) for r in got) == [(0, 1, 50, -65536), (50, 1, 0, -65536)]
    assert search.best_inner_products(df.limit(0), F.lit(True)).count() == 0
