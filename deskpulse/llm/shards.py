"""Contiguous shards of nearly equal size.

Rows are range-partitioned into one global order.  Each partition's total is
known from a small aggregation, and running sums of those totals tell where
every row starts in the whole.  Shards are cut at equal distances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.storage import stored


def assign_shards(rows: DataFrame, size: str, shards: int, group: str, whole_share: float = 0.01) -> DataFrame:
    """Add shard (0 to `shards` - 1) and slot (place in the shard, from 0 without gaps).

    Rows with an equal `group` stand together, so at most `shards` - 1 groups
    meet a cut.  Those of up to `whole_share` of a shard go to one side whole;
    larger ones are cut, as shards of equal size matter more.  Shards differ by
    no more than that share and one row.  A null size counts as 0, null groups
    as one group.  Columns named shard or slot in the input are replaced.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    ordered = rows.select(
        F.struct(*kept).alias("_row"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("_size"),
        F.xxhash64(group).alias("_group"), F.monotonically_increasing_id().alias("_id"),
    ).repartitionByRange("_group", "_id")
    ordered = stored(ordered.withColumn("_part", F.spark_partition_id()), "ordered-rows")

    # One row per partition.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ordered.groupBy("_part").agg(F.sum("_size").alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    bases = totals.select(
        F.col("_part"), F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
    )
    total = max(1, totals.agg(F.sum("_bytes")).first()[0] or 0)
    inside = Window.partitionBy("_part").orderBy("_group", "_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = ordered.withColumns({"_end": F.sum("_size").over(inside), "_nth": F.row_number().over(inside)}).join(bases, "_part")
    shard_at = lambda byte: F.least(F.floor(byte * shards / F.lit(total)), F.lit(shards - 1)).cast("int")
    start = F.col("_bytes_before") + F.col("_end") - F.col("_size")
    placed = placed.select("_row", "_size", "_group", (F.col("_rows_before") + F.col("_nth") - 1).alias("_place"), start.alias("_start"))
    placed = stored(placed.withColumn("_cut", shard_at(F.col("_start") + F.col("_size") / 2)), "placed-rows")

    groups = placed.groupBy("_group").agg(
        F.min("_cut").alias("_from"), F.max("_cut").alias("_to"), F.min("_start").alias("_start"), F.sum("_size").alias("_bytes")
    )
    moved = stored(  # at most one group per cut
        groups.filter((F.col("_from") < F.col("_to")) & (F.col("_bytes") <= whole_share * total / shards)).select(
            F.col("_group").alias("_whole"), shard_at(F.col("_start") + F.col("_bytes") / 2).alias("_side")
        ),
        "undivided-groups",
    )
    sharded = placed.join(F.broadcast(moved), F.col("_group") == F.col("_whole"), "left").select(
        "_row", "_place", F.coalesce("_side", "_cut").alias("shard")
    )
    firsts = sharded.groupBy(F.col("shard").alias("_shard")).agg(F.min("_place").alias("_first"))  # one row per shard
    return sharded.join(F.broadcast(firsts), F.col("shard") == F.col("_shard")).select(
        "_row.*", "shard", (F.col("_place") - F.col("_first")).cast("long").alias("slot")
    )
