"""Mixing: targets, exact quotas, and what is taken of each document."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from careflow.llm import source_mixing as mixing
from tests.llm.texts import documents, sentence


def test_targets_share_what_is_over():
    got = mixing.word_targets([100, 1000, 1000, 0])
    assert got[0] == 200 and got[3] == 0 and sum(got) == pytest.approx(3150)
    assert got[1] == pytest.approx(2 * got[2])
    assert mixing.word_targets([]) == []


@pytest.mark.parametrize("shards", [1, 2, 7, 64])
def test_shards_split_every_quota_exactly(shards):
    quotas, taken = [1000, 3, 0, 517], [[] for _ in range(4)]
    for shard in range(shards):
        first, count = mixing.shard_quotas(shard, shards, quotas)
        for s in range(4):
            taken[s] += range(first[s], first[s] + count[s])
    assert [sorted(t) for t in taken] == [list(range(q)) for q in quotas]


def test_permuted_blocks_hold_every_block_once_per_copy():
    copy, block = mixing.permuted_blocks(np.arange(2 * 360), 360, 3)
    assert Counter(zip(copy.tolist(), block.tolist())) == Counter((c, b) for c in range(2) for b in range(360))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    draw = random.Random(2)
    out: dict[int, str | None] = {0: None, 1: "", 2: " "}
    out |= {i: " ".join(sentence(draw, draw.choice([1, 20, 300, 2500]))) for i in range(3, 150)}
    return out


def test_sources_come_near_their_targets_and_reruns_agree(spark, texts, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 10_000)
    docs = documents(spark, texts, lambda i: (None, "b", "a", "a", "c")[i % 5])
    got = mixing.mixed_word_counts(docs).toPandas().set_index("doc_id")
    assert got["size"].to_dict() == {i: len((t or "").split()) for i, t in texts.items()}
    assert (got.taken <= 2 * got["size"]).all()
    source = [("null", "b", "a", "a", "c")[i % 5] for i in got.index]
    sums = got.groupby(source).agg({"taken": "sum", "target": "first", "source_size": "first", "size": "sum"})
    assert (sums["size"] == sums.source_size).all()
    assert ((sums.taken - sums.target).abs() <= 0.01 * sums.target).all()
    again = mixing.mixed_word_counts(docs.repartition(7)).toPandas().set_index("doc_id")
    assert again.sort_index().equals(got.sort_index())
    rows = mixing.mixed_documents(docs).toPandas()
    assert rows.shard.nunique() > 3
    words = rows.assign(n=rows.text.str.split().str.len()).groupby("doc_id").n.sum()
    assert words.to_dict() == got.taken[got.taken > 0].to_dict()


def test_empty_table(spark, texts):
    empty = documents(spark, texts).limit(0)
    assert mixing.mixed_word_counts(empty).count() == 0
    assert mixing.mixed_documents(empty).count() == 0


def test_clashing_and_missing_ids(spark):
    draw = random.Random(4)
    texts = [" ".join(sentence(draw, n)) for n in (40, 900, 300, 300, 300)]
    rows = [(1, texts[0]), (1, texts[1]), (1, ""), (None, texts[2]), (None, texts[3]), (2, texts[4]), (2, texts[4]), (None, None)]
    docs = documents(spark, {}).unionByName(spark.createDataFrame(rows, "doc_id long, text string"), allowMissingColumns=True)
    got = mixing.mixed_word_counts(docs).collect()
    assert sorted((r.doc_id or 0, r["size"]) for r in got) == sorted((i or 0, len((t or "").split())) for i, t in rows)
    assert abs(sum(r.taken for r in got) - got[0].target) <= 0.01 * got[0].target and all(r.taken <= 2 * r["size"] for r in got)
    mixed = mixing.mixed_documents(docs).collect()
    assert sum(len(r.text.split()) for r in mixed) == sum(r.taken for r in got)
    assert all(any(r.doc_id == i and set(r.text.split()) <= set((t or "").split()) for i, t in rows) for r in mixed)


def test_quotas_of_a_huge_corpus_add_up():
    plans = mixing.plan_sources({"a": 10**14, "b": 3 * 10**13, "c": 5})
    quotas = [p.quota for p in plans]
    # From the whole line down to single shards, both halves of each node add up.
    first, count = mixing.shard_quotas(0, 2, quotas)
    rest, others = mixing.shard_quotas(1, 2, quotas)
    assert first.tolist() == [0, 0, 0] and rest.tolist() == count.tolist() and (count + others).tolist() == quotas
    assert all(abs(p.quota * p.words / p.blocks - p.target) <= 0.01 * p.target for p in plans)
