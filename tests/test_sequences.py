"""Two-level neighbour helpers agree with plain per-key windows, also for one very large key."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskpulse.operators.sequences import is_last, with_position, with_previous


def test_helpers_match_plain_windows(spark):
    rows = [("hot", i, f"v{(i * 7) % 5}") for i in range(500)] + [("cold", i, f"v{i % 2}") for i in range(7)]
    df = spark.createDataFrame(rows, "k string, o long, v string")
    bucket = F.floor(F.col("o") / 37)
    got = is_last(with_position(with_previous(df, "k", "o", bucket, "v"), "k", "o", bucket), "k", "o")
    w = Window.partitionBy("k").orderBy("o")
    want = df.select(
        "k", "o", "v", F.lag("v").over(w).alias("_prev"), F.row_number().over(w).alias("_pos"),
        (F.col("o") == F.max("o").over(Window.partitionBy("k"))).alias("_is_last"),
    )
    cols = ["k", "o", "v", "_prev", "_pos", "_is_last"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))
