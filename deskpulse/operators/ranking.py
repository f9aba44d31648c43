"""Totals and ranks over a whole DataFrame without moving its rows into one task.

A window without a partition key sends every row to a single task.  For
per-person tables (assignees, assignee and team pairs) that grows with the
staff of the desk, so totals are taken with a scalar subquery and ranks are
read from the much smaller histogram of distinct values instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def grand_total(df: DataFrame, column: str) -> Column:
    """The sum of `column` over all of `df`, as a scalar subquery.

    Spark sums per task and combines the partial sums; when `df` is itself an
    aggregation, the outer query and the subquery share its shuffle.
    """
    return df.select(F.sum(column)).scalar()


def rank_desc(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add `name`, the SQL RANK() of `column` in descending order (NULLs last).

    A row's rank is one plus the number of rows with a larger value.  Rows are
    counted per distinct value, and only that histogram is ordered: counts of
    tickets take at most about sqrt(2 * tickets) distinct values and rounded
    rates at most 10,001, so the ordered step stays small at any input size.
    The histogram joins back with a plain join: adaptive execution measures it
    after its shuffle and broadcasts it when small, without computing it twice.
    """
    hist = df.groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(F.col(column).desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        F.col(column).alias("_rank_value"),
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) + 1).cast("long").alias(name),
    )
    return df.join(ranks, df[column].eqNullSafe(ranks["_rank_value"])).drop("_rank_value")
