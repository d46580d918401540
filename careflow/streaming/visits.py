"""Visits of signed-in users, grouped from the request feed as it arrives.

A visit is a run of one user's requests with short gaps.  Parts of a visit can be merged in any order:
two parts belong together if the gap between them is short enough.  So each micro-batch merges its own
requests into parts and writes only those, and the visits are the parts of all batches, merged.  A late request
is one more part; it extends a visit, joins two, or is a visit of its own, however old it is.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careflow.session import run_dir
from careflow.streaming.common import run_available, table_stream, use_rocksdb_state, write_batch

GAP_MINUTES = 30
#: After so many micro-batches all parts are merged and written as one.
MERGE_EVERY = 20

USER = ["actor_role", "actor_id"]
_PARTS = "actor_role string, actor_id long, visit_start timestamp_ntz, visit_end timestamp_ntz, requests long, bookings long"


def _merged_in(parts: DataFrame, group: list[str], gap_minutes: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy("visit_start", "visit_end")
    so_far = F.max("visit_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.expr(f"visit_start >= timestampadd(MINUTE, {gap_minutes}, _so_far)")
    numbered = parts.withColumn("_so_far", so_far).withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "_visit", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*group, "_visit").agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), F.sum("requests").alias("requests"),
        F.sum("bookings").alias("bookings")).drop("_visit")


def merged_visits(parts: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Parts of visits merged into visits, for each user.

    Parts are merged day by day first, so that a user with very many requests keeps no task busy alone.
    """
    days = _merged_in(parts.withColumn("_day", F.to_date("visit_start")), [*USER, "_day"], gap_minutes)
    return _merged_in(days.drop("_day"), USER, gap_minutes)


def request_parts(requests: DataFrame) -> DataFrame:
    """Each signed-in request as a part of its own."""
    return requests.filter("actor_role is not null and actor_id is not null").select(
        *USER, F.col("ts").alias("visit_start"), F.col("ts").alias("visit_end"), F.lit(1).cast("long").alias("requests"),
        (F.col("kind") == "book").cast("long").alias("bookings"))


def start_visits(stream: DataFrame, out: str, checkpoint: str, gap_minutes: int = GAP_MINUTES, trigger: dict | None = None):
    """Write each micro-batch's parts of visits; every request counts once, however often it was delivered."""
    spark = stream.sparkSession

    def write(df: DataFrame, bid: int) -> None:
        if bid and bid % MERGE_EVERY == 0:
            visits(spark, out, gap_minutes, before=bid).write.mode("overwrite").parquet(_merged_folder(out, bid))
        write_batch(merged_visits(request_parts(df), gap_minutes), out, bid)

    once = stream.select("seq", "ts", "kind", *USER).dropDuplicates(["seq"])
    return (once.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(**(trigger or {"availableNow": True})).start())


def _merged_folder(out: str, batch: int) -> str:
    """All visits as they were before ``batch``, beside the folder of parts."""
    return f"{out}_merged/{batch}"


def visits(spark: SparkSession, out: str, gap_minutes: int = GAP_MINUTES, before: int | None = None) -> DataFrame:
    """The visits of all requests that have arrived, or of those before batch ``before``."""
    try:
        parts = spark.read.option("basePath", out).schema(f"{_PARTS}, batch_id int").parquet(f"{out}/batch_id=*")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _PARTS)  # the stream has not finished a batch yet
    last = parts.agg(F.max("batch_id")).first()[0] if before is None else before - 1
    start = (last or 0) // MERGE_EVERY * MERGE_EVERY
    parts = parts.filter(F.col("batch_id").between(start, last or 0)).drop("batch_id")
    if start:
        parts = parts.unionByName(spark.read.schema(_PARTS).parquet(_merged_folder(out, start)))
    return merged_visits(parts, gap_minutes)


def stream_visits(spark: SparkSession, path: str, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Play the request log through the stream and return all visits."""
    use_rocksdb_state(spark)
    base = run_dir(spark, "stream_visits")
    feed = table_stream(spark, f"{path.rstrip('/')}/request_log*.parquet", "request_log")
    run_available(start_visits(feed, f"{base}/out", f"{base}/checkpoint", gap_minutes))
    return visits(spark, f"{base}/out", gap_minutes)


def visits_sql(gap_minutes: int = GAP_MINUTES) -> str:
    return f"""
WITH r AS (
  SELECT seq, any_value(actor_role) AS actor_role, any_value(actor_id) AS actor_id, any_value(ts) AS ts, any_value(kind) AS kind
  FROM request_log WHERE actor_role IS NOT NULL AND actor_id IS NOT NULL GROUP BY seq),
g AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w < INTERVAL {gap_minutes} MINUTE THEN 0 ELSE 1 END AS fresh
  FROM r WINDOW w AS (PARTITION BY actor_role, actor_id ORDER BY ts)),
v AS (SELECT *, sum(fresh) OVER (PARTITION BY actor_role, actor_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM g)
SELECT actor_role, actor_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS requests, count(*) FILTER (WHERE kind = 'book') AS bookings
FROM v GROUP BY actor_role, actor_id, visit
"""
