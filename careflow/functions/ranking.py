"""Per-group positions that stay spread out when one group is very large.

A plain ``row_number() OVER (PARTITION BY g ORDER BY ...)`` puts every row of a
group in one task, and one doctor may hold a large share of all appointments.
Here the group is split by a *bucket*: a coarse key that orders rows the same
way as the leading sort column (a date, or the day of a timestamp).  Counts per
(group, bucket) give each bucket its offset within the group, and row numbers
are taken only inside (group, bucket) partitions.

Keys are replaced by non-null surrogates (value with a default, plus a null
flag) so that the window, the counts and the final join all use the same plain
hash partitioning: the big side is shuffled once, only the small table of
offsets moves again.  Join names and other lookups after ranking, so that they
are joined once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DateType, NumericType, StringType, TimestampNTZType, TimestampType


def _default(dtype: DataType) -> Column:
    if isinstance(dtype, NumericType):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, StringType):
        return F.lit("")
    if isinstance(dtype, BooleanType):
        return F.lit(False)
    if isinstance(dtype, (DateType, TimestampType, TimestampNTZType)):
        return F.lit("1970-01-01").cast(dtype)
    raise TypeError(f"unsupported key type {dtype}")


def positions(df: DataFrame, group: list[str], bucket: Column, descending: bool,
              order: list[Column], out: str = "position") -> DataFrame:
    """Add ``out`` = 1, 2, ... within each group in ``order``.

    ``bucket`` must be monotone in ``order``'s leading column, in the same
    direction (``descending`` tells which), so that bucket order refines into
    ``order``.  Null group keys form their own group, as in a window.
    """
    b = df.withColumn("_bucket", bucket)
    types = {f.name: f.dataType for f in b.schema.fields}
    keys = [*group, "_bucket"]
    sk: list[str] = []
    for i, k in enumerate(keys):
        b = b.withColumn(f"_kv{i}", F.coalesce(F.col(k), _default(types[k]))) \
             .withColumn(f"_kn{i}", F.col(k).isNull())
        sk += [f"_kv{i}", f"_kn{i}"]
    group_sk = sk[:-2]
    bv, bn = sk[-2], sk[-1]
    ranked = b.withColumn("_rn", F.row_number().over(Window.partitionBy(*sk).orderBy(*order)))
    # Counted from the rows themselves, so only their keys are read again and most of the sum is taken before the shuffle.
    counts = b.groupBy(*sk).agg(F.count(F.lit(1)).alias("_n"))
    # Null buckets sort last when descending and first when ascending, as in ORDER BY.
    border = [F.col(bn).asc(), F.col(bv).desc()] if descending else [F.col(bn).desc(), F.col(bv).asc()]
    w_off = Window.partitionBy(*group_sk).orderBy(*border).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*sk, F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_offset"))
    return (ranked.join(offsets, sk)
            .withColumn(out, (F.col("_offset") + F.col("_rn")).cast("int"))
            .drop("_bucket", "_offset", "_rn", *sk))
