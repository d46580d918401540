"""The corpus pipeline over the small tables: every stage keeps the columns and passes on what it kept."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import documents, sentence


def test_stages_run_in_order(spark, sf0001, tmp_path):
    docs = raw = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, sf0001)
        if number < len(corpus_pipeline.STAGES) - 1:
            assert out.columns == raw.columns and dict(out.dtypes) == dict(raw.dtypes)
        out.write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        rows.append(docs.count())
    assert rows[0] > rows[1] > rows[2] == rows[3] > 0
    assert docs.filter("restored").count() == docs.count() > 0


def test_empty_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0


def test_passages_of_more_than_fifty_words_are_cut(spark, sf0001):
    draw = random.Random(5)
    long, short = ([draw.choice(("river", "stone", "cloud", "amber", "field")) for _ in range(n)] for n in (55, 45))
    unspaced = "".join(chr(draw.randrange(0x4E00, 0x9FFF)) for _ in range(150))
    repeated = {"long": " ".join(long), "short": " ".join(short), "unspaced": unspaced}
    assert len(repeated["long"]) < 400
    texts = {n: " ".join(sentence(draw, 80)) + f" {n}{n} {p} {n}{n} " + " ".join(sentence(draw, 80))
             for n, p in enumerate(p for p in repeated.values() for _ in range(2))}
    docs = documents(spark, texts).withColumn("n_chars", F.length("text").cast("long"))
    got = {r.doc_id: r for r in corpus_pipeline.repeated_passages(spark, docs, sf0001).collect()}
    assert [[p in got[n].text for n in (2 * k, 2 * k + 1)] for k, p in enumerate(repeated.values())] == [[False] * 2, [True] * 2, [False] * 2]
    assert got[2].text == texts[2] and all(r.n_chars == len(r.text) for r in got.values())
