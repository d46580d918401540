"""Ranks against scores of all pairs."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from careflow.llm import lexical_search as searching
from careflow.llm.lexical_search import benchmark_matches, lexical_search
from tests.llm.texts import documents, sentence

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]


def expected(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    counts = [(doc, c, c.total()) for doc, c in counts if c]
    n_docs, n_terms = len(counts), sum(n for *_, n in counts)
    held = Counter(t for _, c, _ in counts for t in c)
    out = []
    for item, text in items:
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) for t in set(terms(text))}
        scores = []
        for doc, c, n in counts:
            m = 50 + 50 * n * n_docs // n_terms
            score = sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weights.items() if t in c)
            if score > 0:
                scores.append((-score, doc is None, doc))
        out += [(item, rank, doc, -loss) for rank, (loss, _, doc) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:top], 1)]
    return sorted(out, key=repr)


def found(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("block", [200_000, 2_000])
def test_equals_scores_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(searching, "BLOCK_CHARS", block)
    monkeypatch.setattr(searching, "FANOUT", 4)
    draw = random.Random(3)
    alphabets = ["abcd", "efgé", "hijü"]
    docs = [(i, " ".join(sentence(draw, draw.choice([3, 30, 200]), draw.choice(alphabets)))) for i in range(300)]
    docs += [(i, docs[0][1].upper()) for i in range(1000, 1040)] + [(5, docs[9][1]), (None, docs[0][1]), (None, "x1-x2"), (7000, None), (7001, "?!")]
    items = [(i, " ".join(sentence(draw, draw.randint(1, 40), draw.choice(alphabets)))) for i in range(60)]
    items += [(60, docs[0][1]), (60, "X2"), (61, None), (62, "..."), (None, "x1")]
    table = documents(spark, {}).unionByName(spark.createDataFrame(docs, "doc_id long, text string"), allowMissingColumns=True)
    got = found(lexical_search(table, spark.createDataFrame(items, "item_id long, text string"), top=7))
    assert got == expected(docs, items, 7)


def test_empty_tables(spark):
    docs = documents(spark, {1: "word"})
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert lexical_search(docs.limit(0), items).count() == 0
    assert lexical_search(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
    assert lexical_search(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in lexical_search(docs, items).collect()] == [(1, 1, 1)]


def test_whole_tables(spark, sf0001):
    docs, items = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("documents", "benchmark"))
    want = expected([tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in items.select("item_id", "text").collect()], 50)
    assert found(benchmark_matches(spark, sf0001)) == want
