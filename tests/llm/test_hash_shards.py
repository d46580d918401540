"""Shards must fit, share a prefix with no other, and be no smaller than they need to be."""

from __future__ import annotations

import random

import pytest

from careflow.llm import hash_shards as sharding
from tests.llm.texts import documents


@pytest.mark.parametrize("limit,bits", [(1 << 20, 12), (5000, 12), (5000, 3), (100, 5)])
def test_shards_fit_and_only_large_buckets_split(spark, monkeypatch, limit, bits):
    monkeypatch.setattr(sharding, "BITS_PER_PASS", bits)
    draw = random.Random(1)
    texts = {i: "é" * draw.choice([0, 10, 100, 400]) for i in range(300)} | {300: None}
    got = sharding.hash_shards(documents(spark, texts), limit=limit).toPandas()
    assert got.set_index("doc_id").n_bytes.to_dict() == {i: len((t or "").encode()) for i, t in texts.items()}
    shards = got.groupby("shard").agg(size=("n_bytes", "sum"), rows=("n_bytes", "size"), told=("shard_bytes", "first"), n=("shard_rows", "first"))
    assert (shards["size"] == shards.told).all() and (shards.rows == shards.n).all()
    assert ((shards["size"] <= limit) | (shards.rows == 1)).all()
    for name in shards.index:
        assert not any(other != name and other.startswith(name) for other in shards.index)
        if name:  # the bucket that this shard was split from was too large
            assert got.n_bytes[got.shard.str.startswith(name[:-1])].sum() > limit


def test_equal_ids_stay_together(spark):
    docs = documents(spark, {1: "x" * 100})
    same = docs.unionByName(docs).unionByName(docs.withColumn("doc_id", docs.doc_id * None))
    got = sharding.hash_shards(same, limit=10).collect()
    assert len(got) == 3 and len({r.shard for r in got if r.doc_id}) == 1
    assert sharding.hash_shards(docs.limit(0)).count() == 0
