"""Keys: first row per key and gap-free id assignment without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Consecutive values that are numbered together by :func:`assign_ids`.
BUCKET_WIDTH = 10_000


def first_per_key(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """Keep the first row of each key in the given order, so a lookup never multiplies rows."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def max_id(existing: DataFrame, id_col: str = "id") -> Column:
    """max(id) of a table as a scalar subquery, 0 for an empty table."""
    return existing.select(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()


def assign_ids(df: DataFrame, order_col: str, base: Column, out_col: str = "id") -> DataFrame:
    """Number rows ``base+1, base+2, ...`` in the order of the whole number ``order_col``, with no gaps.

    ``base`` is a scalar column such as :func:`max_id`.  Rows are numbered inside buckets of
    ``BUCKET_WIDTH`` consecutive values, and the running sum of the buckets' sizes gives each one its
    offset.  Which rows share a bucket depends on their values alone, so every evaluation of the
    plan agrees, however Spark partitions it.
    """
    inside = Window.partitionBy("_bucket").orderBy(order_col)
    numbered = df.withColumn("_bucket", F.floor(F.col(order_col) / BUCKET_WIDTH)).withColumn("_pos", F.row_number().over(inside))
    # One row per bucket, so this single-task window sees a small fraction of the rows.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = numbered.groupBy("_bucket").agg(F.max("_pos").alias("_n")).select(
        "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(offsets, "_bucket")
            .withColumn(out_col, (base + F.col("_offset") + F.col("_pos")).cast("long"))
            .drop("_bucket", "_pos", "_offset"))
