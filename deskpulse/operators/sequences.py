"""Ordered-neighbour operations per key that stay spread out when one key is huge.

A plain window partitioned by key sends every row of a key to one task.  These
helpers order rows within (key, bucket), where the bucket is a coarse,
order-preserving part of the sort key, and bridge bucket boundaries with a
window over per-bucket summaries (one row per key and bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def with_previous(df: DataFrame, key: str, order: str, bucket: Column, value: str, out: str = "_prev") -> DataFrame:
    """Add `out`: `value` of the previous row of the same key in `order` (NULL for the first).

    `order` must be a sortable, unique-per-key column (e.g. a struct) and
    `bucket` non-decreasing in `order`.
    """
    b = df.withColumn("_seq_bucket", bucket)
    inner = Window.partitionBy(key, "_seq_bucket").orderBy(order)
    b = b.withColumn("_prev_in", F.lag(value).over(inner))
    last = b.groupBy(key, "_seq_bucket").agg(F.max_by(value, order).alias("_bucket_last"))
    across = Window.partitionBy(key).orderBy("_seq_bucket")
    last = last.withColumn("_prev_bucket_last", F.lag("_bucket_last").over(across)).drop("_bucket_last")
    first_in_bucket = F.row_number().over(inner) == 1
    return (
        b.join(last, [key, "_seq_bucket"])
        .withColumn(out, F.when(first_in_bucket, F.col("_prev_bucket_last")).otherwise(F.col("_prev_in")))
        .drop("_prev_in", "_prev_bucket_last", "_seq_bucket")
    )


def with_position(df: DataFrame, key: str, order: str, bucket: Column, out: str = "_pos") -> DataFrame:
    """Add `out`: 1-based position of the row within its key in `order`."""
    b = df.withColumn("_seq_bucket", bucket)
    inner = Window.partitionBy(key, "_seq_bucket").orderBy(order)
    b = b.withColumn("_in", F.row_number().over(inner))
    sizes = b.groupBy(key, "_seq_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(key).orderBy("_seq_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    return b.join(sizes, [key, "_seq_bucket"]).withColumn(out, (F.col("_offset") + F.col("_in")).cast("long")).drop(
        "_in", "_offset", "_seq_bucket"
    )


def is_last(df: DataFrame, key: str, order: str, out: str = "_is_last") -> DataFrame:
    """Add `out`: whether the row has the greatest `order` of its key (an aggregation and a join)."""
    last = df.groupBy(key).agg(F.max(order).alias("_last_order"))
    return df.join(last, key).withColumn(out, F.col(order) == F.col("_last_order")).drop("_last_order")
