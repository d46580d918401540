"""Sharding by extendible hashing: shards of bounded size, named by the first bits of a hash.

All rows start in one bucket.  A bucket larger than the byte limit is split in two on the next bit of
the hash of the id, and so on until every bucket fits.  Buckets that fit are never split, so a shard's
name is as short as its size allows, and the directory from names to shards can be read off the names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.session import reliable_checkpointer

SHARD_BYTES = 64 << 20
#: So many further bits are summed up at a time; each pass sees only rows of buckets that are still too large.
BITS_PER_PASS = 12


def hash_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", limit: int = SHARD_BYTES) -> DataFrame:
    """Per row: the id, its text's ``n_bytes``, its ``shard``, and the shard's ``shard_bytes`` and ``shard_rows``.

    A shard is named by the hash bits that its rows share, as a string of 0 and 1; the empty name
    stands for all rows.  Null and empty texts have no bytes.  Rows with equal ids, null among them,
    always share a shard; only such a group, or a single row, can be larger than ``limit``.
    """
    spark = docs.sparkSession
    keep = reliable_checkpointer(spark)
    rows = keep(docs.select(F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                            F.xxhash64(id_col).alias("hash")))
    placed, open_rows, done = None, rows, 0
    while done < 64:
        bits = min(64, done + BITS_PER_PASS)
        cell = F.expr(f"shiftrightunsigned(hash, {64 - bits})")
        cells = open_rows.groupBy(cell.alias("cell")).agg(
            F.sum("n_bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        # Sizes of all buckets between the last pass and this one, from the sums of their cells.
        depths = F.explode(F.sequence(F.lit(done), F.lit(bits)))
        nested = cells.withColumn("depth", depths).withColumn("bucket", F.expr(f"shiftrightunsigned(cell, {bits} - depth)"))
        buckets = nested.groupBy("depth", "bucket").agg(
            F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows"), F.min("low").alias("low"), F.max("high").alias("high"))
        fitting = buckets.filter((F.col("shard_bytes") <= limit) | (F.col("low") == F.col("high")))
        chosen = keep(nested.select("cell", "depth", "bucket").join(fitting, ["depth", "bucket"]).groupBy("cell").agg(
            F.min(F.struct("depth", "bucket", "shard_bytes", "shard_rows")).alias("shard")))
        found = open_rows.withColumn("cell", cell).join(chosen, "cell", "left")
        settled = found.filter("shard is not null").select("id", "n_bytes", "shard")
        placed = settled if placed is None else placed.unionByName(settled)
        open_rows = keep(found.filter("shard is null").select("id", "n_bytes", "hash"))
        if open_rows.isEmpty():
            break
        done = bits
    name = F.when(F.col("shard.depth") == 0, F.lit("")).otherwise(
        F.lpad(F.bin("shard.bucket"), F.col("shard.depth").cast("int"), F.lit("0")))
    return placed.select(F.col("id").alias(id_col), "n_bytes", name.alias("shard"), "shard.shard_bytes", "shard.shard_rows")


def document_shards(spark: SparkSession, tables_path: str) -> DataFrame:
    """Shards for the whole ``documents`` table."""
    return hash_shards(spark.read.parquet(f"{tables_path}/documents.parquet"))
