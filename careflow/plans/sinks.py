"""Writing job results: every run writes to a new folder and never over its input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careflow.session import run_dir


class RunFolder:
    """A fresh folder for one run of one job, under the session's shared work folder."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = run_dir(spark, job)

    def save(self, df: DataFrame, name: str, fmt: str = "parquet", **options) -> str:
        target = f"{self.path}/{name}"
        df.write.format(fmt).options(**options).save(target)
        return target

    def saved(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return it read back, which also cuts its lineage."""
        return self.spark.read.parquet(self.save(df, name))
