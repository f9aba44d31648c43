"""Histogram ranks and scalar totals agree with a plain-Python reading."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deskpulse.operators.ranking import grand_total, rank_desc

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))


def _brute_rank(values, v):
    present = [x for x in values if x is not None]
    return 1 + (len(present) if v is None else sum(1 for x in present if x > v))


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-3, 3)), min_size=1, max_size=30))
def test_rank_matches_sql_rank(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int").repartition(3)
    got = {r.id: r.rank for r in rank_desc(df, "v", "rank").collect()}
    assert got == {i: _brute_rank(values, v) for i, v in enumerate(values)}


def test_rank_keeps_every_row_and_column(spark):
    df = spark.createDataFrame([("a", 2.5), ("b", 2.5), ("c", None), ("d", 7.0)], "k string, rate double")
    out = rank_desc(df, "rate", "rank")
    assert out.columns == ["k", "rate", "rank"]
    assert sorted((r.k, r.rank) for r in out.collect()) == [("a", 2), ("b", 2), ("c", 4), ("d", 1)]


def test_grand_total_over_an_aggregate(spark):
    df = spark.createDataFrame([(k % 4, 1) for k in range(37)], "g int, one int").repartition(5)
    per = df.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    rows = per.select("g", "n", grand_total(per, "n").alias("total")).collect()
    assert {r.total for r in rows} == {37}
    assert sum(r.n for r in rows) == 37
