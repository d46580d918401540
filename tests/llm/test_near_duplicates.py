"""Near-duplicate components against a comparison of all pairs."""

from __future__ import annotations

import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from careflow.llm import near_duplicates as nd
from tests.llm.texts import documents, sentence


def shingles(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def components(texts: dict[int, str | None]) -> dict[int, int]:
    sets, label = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    ids = sorted(texts)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return label


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    draw = random.Random(5)
    out: dict[int, str | None] = {0: None, 1: "", 2: " \n\t", 3: "two words", 4: "Two  WORDS", 5: "two words more", 6: "word " * 300}
    for family in range(4):
        base = sentence(draw, 120)
        for _ in range(25):  # copies with zero to eight changed words, so similarities lie on both sides of the limit
            words = list(base)
            for _ in range(draw.randint(0, 8)):
                words[draw.randrange(len(words))] = "changed" + str(draw.random())
            out[len(out)] = " ".join(words)
    for _ in range(20):
        out[len(out)] = " ".join(sentence(draw, draw.randint(1, 60)))
    return out


@pytest.mark.parametrize("block", [100, 8])
def test_equals_all_pairs(spark, texts, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK_SETS", block)
    got = {r.doc_id: r for r in nd.near_duplicates(documents(spark, texts)).collect()}
    assert {i: r.component_id for i, r in got.items()} == components(texts)
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(shingles(t)) for i, t in texts.items()}
    assert all(r.kept == (i == r.component_id) for i, r in got.items())


def test_null_ids_repeated_rows_and_empty_tables(spark):
    rows = documents(spark, {1: "a b c d e f", 2: "a b c d e f"})
    odd = rows.unionByName(rows).unionByName(rows.withColumn("doc_id", rows.doc_id * None))
    got = sorted(nd.near_duplicates(odd).collect(), key=repr)
    assert [(r.doc_id, r.component_id, r.kept) for r in got if r.doc_id] == [(1, 1, True)] * 2 + [(2, 1, False)] * 2
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)] * 2
    assert nd.near_duplicates(rows.limit(0)).count() == 0


def test_distinct_documents_keeps_one_of_each_component(spark, texts):
    kept = nd.distinct_documents(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(components(texts).values()))


@pytest.mark.parametrize("footer", [60, 150])
def test_unrelated_texts_with_a_common_footer_are_not_compared(spark, monkeypatch, footer):
    """Rows sent to comparison grow with the texts that are alike, not with the square of those that share a footer."""
    draw, sent = random.Random(9), []
    shared = sentence(draw, footer)
    texts = {i: " ".join(sentence(draw, 60) + shared) for i in range(600)}
    for i in range(600, 640):  # true copies, each with one changed word
        words = texts[i - 600].split()
        words[draw.randrange(60)] = "changed"
        texts[i] = " ".join(words)
    monkeypatch.setattr(nd, "BLOCK_SETS", 20)
    links = nd._links
    monkeypatch.setattr(nd, "_links", lambda meetings, sets: sent.append(meetings.count()) or links(meetings, sets))
    got = {r.doc_id: r.component_id for r in nd.near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: i if i < 600 else i - 600 for i in texts}
    assert sum(sent) <= 200


def test_components_do_not_depend_on_the_bins(spark, texts, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_SETS", 8)
    monkeypatch.setattr(nd, "COUNT_BINS", 3)
    assert {r.doc_id: r.component_id for r in nd.near_duplicates(documents(spark, texts)).collect()} == components(texts)


def test_only_the_rare_end_of_each_set_leaves_it():
    """Sets of a large group of copies do not send all their shingles."""
    sets = [np.arange(n, dtype=np.uint64) for n in (1, 2, 4, 100, 1001)]
    batch = pa.RecordBatch.from_pydict({"id": list(range(5)), "family": [7] * 5, "shingles": [s.tobytes() for s in sets]})
    sent = pa.Table.from_batches(nd._rare_shingles(iter([batch]), SimpleNamespace(value=np.ones(64, np.int64))))
    assert np.bincount(sent.column("id").to_numpy()).tolist() == [1, 1, 2, 26, 251]
