"""Cut passages against a count of all windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from careflow.llm.long_repeats import repeated_prefixes
from careflow.llm.repeated_passages import cut_passages, passage_spans, window_runs, without_repeated_passages
from tests.llm.texts import documents, sentence


def expected(texts: dict[int, str | None], least: int = 400) -> dict[int, tuple]:
    raw = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(t[k:k + least] for t in raw.values() for k in range(len(t) - least + 1))
    out = {}
    for i, t in raw.items():
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - least + 1):
            if seen[t[k:k + least]] > 1:
                gone[k:k + least] = True
        rest = bytes(b for b, g in zip(t, gone) if not g)
        out[i] = (len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(rest).hexdigest())
    return out


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    draw = random.Random(9)
    passages = [" ".join(sentence(draw, n, "abcdeé")) for n in (60, 90, 150, 200)]
    out: dict[int, str | None] = {0: None, 1: "", 2: "x" * 399, 3: "y" * 401, 4: "z" * 400, 5: "z" * 400}
    for _ in range(40):
        parts = []
        for _ in range(draw.randint(1, 4)):
            p = draw.choice(passages)
            a = draw.randrange(len(p))
            parts += [p[a:a + draw.randint(100, 900)], " ".join(sentence(draw, draw.randint(0, 30)))]
        out[len(out)] = " ".join(parts)
    out[len(out)] = (long := " ".join(sentence(draw, 230_000)))  # longer than a segment
    out[len(out)] = long[600_000:600_700] + " end " + long[:500]
    return out


def test_equals_window_counts(spark, texts):
    got = {r.doc: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in cut_passages(documents(spark, texts)).collect()}
    assert got == expected(texts)


@pytest.mark.parametrize("size", [399, 400, 401, 700])
def test_passages_around_the_limit(spark, size):
    draw = random.Random(size)
    passage = " ".join(sentence(draw, 200))[:size]
    # Letters beside the passage differ, so that no longer string repeats.
    texts = {i: " ".join(sentence(draw, 80)) + "ABCDE"[i] + passage + "VWXYZ"[i] + " ".join(sentence(draw, 80)) for i in range(5)}
    got = {r.doc: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in cut_passages(documents(spark, texts)).collect()}
    assert got == expected(texts)
    assert {r[1] for r in got.values()} == {size if size >= 400 else 0}


def test_shorter_passages_equal_window_counts(spark, texts):
    got = {r.doc: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in cut_passages(documents(spark, texts), passage_bytes=200).collect()}
    assert got == expected(texts, 200)


def test_a_few_words_over_and_over_are_one_run():
    def rows(n: int) -> int:
        texts = [b"start " + b"on and " * n + b"end"] * 2
        first, last, times, _, _ = window_runs(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts]), 400)
        assert (last - first + 1).sum() == sum(len(t) - 399 for t in texts) and (times >= 1).all()
        return len(first)

    assert rows(5000) == rows(500) <= 20


def test_a_few_words_over_and_over_equal_window_counts(spark):
    draw = random.Random(11)
    texts = {}
    for unit in ("a", "on and ", "é or è. ", " ".join(sentence(draw, 12)), " ".join(sentence(draw, 70))):
        for size in (405, 900, 2500):  # the shortest holds few windows, all of them found in the others
            texts[len(texts)] = " ".join(sentence(draw, 20)) + str(size) + (unit * 2500)[size % 7:][:size] + "#" + " ".join(sentence(draw, 20))
    texts[len(texts)] = "only here " * 41
    texts[len(texts)] = "nor there " * 39 + "nor there"
    got = {r.doc: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in cut_passages(documents(spark, texts)).collect()}
    assert got == expected(texts)


def test_repeated_rows_are_copies(spark):
    text = " ".join(sentence(random.Random(3), 120))
    docs = documents(spark, {1: text, 2: "other"})
    got = cut_passages(docs.unionByName(docs)).collect()
    assert sorted((r.doc, r.n_removed) for r in got) == [(1, len(text)), (1, len(text)), (2, 0), (2, 0)]


def test_crowded_anchors_give_the_same_spans(spark, texts):
    rows = documents(spark, texts).filter("length(text) < 100000").select(F.col("doc_id").alias("id"), "text")

    def covered(spans):
        return spans.select("id", F.explode(F.sequence("start", F.col("stop") - 1)).alias("byte")).distinct()

    a, b = covered(passage_spans(rows)), covered(passage_spans(rows, anchor_text=0))
    assert a.count() > 0 and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_rows_come_back_with_their_columns(spark):
    text = " ".join(sentence(random.Random(1), 100))
    docs = documents(spark, {1: "one " + text, 2: "two " + text, 3: "three"})
    got = {r.doc_id: r for r in without_repeated_passages(docs).select(docs.columns).collect()}
    assert (got[1].text.strip(), got[2].text.strip(), got[3].text, got[3].label) == ("one", "two", "three", "z")
    assert without_repeated_passages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(12))
def test_interval_expansion_equals_substring_counts(seed):
    draw = np.random.default_rng(seed)
    letters = (97, 99) if seed % 3 == 0 else (97, 110)
    bases = [bytes(draw.integers(*letters, draw.integers(300, 900)).astype(np.uint8)) for _ in range(4)]
    texts = []
    for _ in range(12):
        b = bases[draw.integers(4)]
        at = draw.integers(0, len(b) // 2)
        texts.append(b[at:] + bytes(draw.integers(97, 110, draw.integers(1, 5)).astype(np.uint8)) + bases[0][:draw.integers(0, 500)] + b"a" * (seed % 5 * 100))
    least = int(draw.integers(257, 420))
    seen = Counter(t[i:i + least] for t in texts for i in range(len(t) - least + 1))
    want = [len(t) - i >= least and seen[t[i:i + least]] > 1 for t in texts for i in range(len(t))]
    got = repeated_prefixes(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts]), least)
    assert got.tolist() == want
