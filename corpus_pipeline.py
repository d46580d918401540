"""A training corpus from raw documents: filtered, deduplicated, mixed and tokenised.

Each stage takes the documents that the one before it kept, and its decisions are final.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.llm.near_duplicates import distinct_documents
from careflow.llm.quality_ranking import good_documents
from careflow.llm.repeated_passages import without_repeated_passages
from careflow.llm.sentence_pieces import encode_pieces
from careflow.llm.source_mixing import mixed_documents
from careflow.session import run_dir


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the length of texts that a stage has changed."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def quality(spark: SparkSession, docs: DataFrame, tables_path: str) -> DataFrame:
    """Leave out documents that the classifier, trained on the labels table, rejects."""
    return good_documents(docs, spark.read.parquet(f"{tables_path}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_path: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return distinct_documents(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_path: str) -> DataFrame:
    """Cut passages of more than 50 words that occur more than once."""
    return _measured(without_repeated_passages(docs, passage_bytes=200, passage_words=51))


def mixing(spark: SparkSession, docs: DataFrame, tables_path: str) -> DataFrame:
    """Take as many words of each source as its weight asks for; a document can come twice, or in part."""
    return _measured(mixed_documents(docs).select(*docs.columns))


def tokens(spark: SparkSession, docs: DataFrame, tables_path: str) -> DataFrame:
    """Token ids of every document in the mix."""
    return encode_pieces(docs)


STAGES = [
    ("quality classifier", quality),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mixing", mixing),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_path: str) -> DataFrame:
    """All stages over the ``documents`` table; what each one returns is written to the shared work folder."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_path}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_path).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
