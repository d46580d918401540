"""Counts against plain Python, a ranking that must hold on held-out documents, and adaptive ranges."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from careflow.llm.quality_ranking import good_documents, quality_scores
from careflow.llm.quality_rules import RATES, quality_rules, usual_ranges
from tests.llm.texts import documents, sentence

ODD = [None, "", " \n ", "one", "ten words " * 5, "é ü " * 6, "a\n\na\n a\nb\na", "x | y | z # $ %", "same line\nsame line\nsame line", "w " * 50]


def counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_plain_python(spark):
    draw = random.Random(3)
    texts = dict(enumerate(ODD + [" ".join(draw.choice(["a", "b", "cé", "d|"]) for _ in range(draw.randint(1, 80))) for _ in range(60)]))
    got = quality_rules(documents(spark, texts)).collect()
    for r in got:
        own = counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == own
        assert r.base_failed == (own[0] < 10 or 100 * own[4] > 20 * own[0])
        assert not (r.base_failed and r.kept)
    assert len(got) == len(texts)
    assert quality_rules(documents(spark, texts).limit(0)).count() == 0


def test_ranges_follow_the_source(spark):
    draw = random.Random(8)

    def text(symbol: str) -> str:
        return " ".join(w + symbol for w in sentence(draw, 40))

    # Symbols are usual in the source "code" and a sign of junk in "web".
    texts = {i: text("#" if i < 300 else "") for i in range(600)} | {600: text("#"), 601: text("")}
    docs = documents(spark, texts, lambda i: "code" if i < 300 else None)
    kept = {r.doc_id: r.kept for r in quality_rules(docs).collect()}
    assert all(kept[i] for i in range(600)) and not kept[600] and kept[601]


def test_small_sources_have_their_own_ranges(spark):
    draw = random.Random(9)
    # Symbols are usual in the small source "tables", though the large one has none.
    texts = {i: " ".join(w + ("#" if i < 20 else "") for w in sentence(draw, 40)) for i in range(320)}
    docs = documents(spark, texts, lambda i: "tables" if i < 20 else "web")
    assert all(r.kept for r in quality_rules(docs).collect())


def test_repetition_is_judged_by_what_is_usual(spark):
    draw = random.Random(12)
    passage = sentence(draw, 9)
    # 18 of 100 words are repeated, which passes the fixed rule, but no other document repeats any.
    texts = {i: " ".join(sentence(draw, 100)) for i in range(200)} | {200: " ".join([*passage, *sentence(draw, 82), *passage])}
    got = {r.doc_id: r for r in quality_rules(documents(spark, texts)).collect()}
    assert got[200].n_repeat_words == 18 and not got[200].base_failed
    assert [i for i, r in got.items() if not r.kept] == [200]


def test_ranges_do_not_depend_on_how_rows_are_spread(spark):
    rates = spark.range(20_000).select(F.lit("en").alias("lang"), F.lit(None).cast("string").alias("source"),
                                       *((F.rand(seed) * (F.rand(seed + 50) > 0.2).cast("int")).alias(r) for seed, r in enumerate(RATES)))
    rates = spark.createDataFrame(rates.toPandas(), rates.schema)
    first, again = (usual_ranges(rates.repartition(n)).collect() for n in (3, 11))
    assert first == again
    # Four fifths of the rates are spread evenly over 0 to 1, the rest are 0: quartiles at 1/16 and 11/16.
    low, high = 1 / 16, 11 / 16
    assert abs(first[0].high_symbols_per_word - (high + 4 * (high - low))) < 0.15


def test_ranking_holds_on_documents_that_it_has_not_seen(spark):
    draw = random.Random(6)
    # Made-up junk: shouted words, which good texts lack.
    texts = {i: " ".join(sentence(draw, 60)) if i % 3 else " ".join(w.upper() + "!" for w in sentence(draw, 60)) for i in range(900)}
    docs = documents(spark, texts | {900: None, 901: ""})
    labels = spark.range(900).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, 0).otherwise(1).alias("quality"))
    scored = quality_scores(docs, labels).toPandas().set_index("doc_id")
    assert scored.score.between(0, 1).all() and len(scored) == 902
    unseen = scored[scored.held_out & (scored.index < 900)]
    assert len(unseen) > 100 and (unseen.predicted == (unseen.index % 3 > 0)).mean() > 0.98
    good = good_documents(docs, labels)
    assert good.columns == docs.columns
    assert {r.doc_id for r in good.select("doc_id").collect()} == set(scored.index[scored.predicted == 1])


def test_ranking_sees_the_order_of_words(spark):
    draw = random.Random(15)
    words = sentence(draw, 60)
    follows = {w: draw.sample(words, 3) for w in words}

    def text(shuffled: bool) -> str:
        chain = [draw.choice(words)]
        while len(chain) < 80:
            chain.append(draw.choice(follows[chain[-1]]))
        if shuffled:
            draw.shuffle(chain)
        return " ".join(chain)

    # Made-up texts in which some words follow others; every third one has its words shuffled, so that all counts stay alike.
    docs = documents(spark, {i: text(i % 3 == 0) for i in range(900)})
    labels = spark.range(900).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, 0).otherwise(1).alias("quality"))
    scored = quality_scores(docs, labels).toPandas()
    unseen = scored[scored.held_out]
    assert (unseen.predicted == (unseen.doc_id % 3 > 0)).mean() > 0.95
    # Repeated rows get the same score each, and do not change how others are judged.
    twice = quality_scores(docs.union(docs.filter("doc_id = 1")), labels).filter("doc_id = 1").collect()
    assert len(twice) == 2 and twice[0] == twice[1]


def test_ranking_without_labels_keeps_all(spark):
    docs = documents(spark, {1: "a b", 2: None})
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.predicted for r in quality_scores(docs, labels).collect()] == [1, 1]
    assert quality_scores(docs.limit(0), labels).count() == 0
