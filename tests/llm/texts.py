"""Made-up texts for the tests of text operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(draw: random.Random, words: int, letters: str = "abcdefghij") -> list[str]:
    return ["".join(draw.choice(letters) for _ in range(draw.randint(2, 7))) for _ in range(words)]


def documents(spark: SparkSession, texts: dict[int, str | None], source=lambda i: "web") -> DataFrame:
    """A documents table with clashing extra columns, as other jobs may leave behind."""
    rows = [(i, t, "en", source(i), len(t or "")) for i, t in texts.items()]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return df.selectExpr("*", "'x' AS id", "1 AS n_words", "'y' AS component_id", "0 AS shard", "2 AS row", "'z' AS label")
