"""JSON-lines export: one object per row, every column present, nulls kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def write_jsonl(df: DataFrame, path: str) -> None:
    df.write.options(**JSON_OPTIONS).mode("errorifexists").json(path)


def read_jsonl(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.options(**JSON_OPTIONS).schema(schema).json(path)
