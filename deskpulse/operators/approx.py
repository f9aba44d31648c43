"""Approximate aggregates with stated error bounds, for tables too large to count exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions import utc_date
from deskpulse.operators.ranking import grand_total
from deskpulse.operators.reports import finished


def approx_distinct_tickets_by_month(audit: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct tickets with an event per UTC month, by HyperLogLog++ (relative std. error `rsd`).

    Each task keeps one fixed-size sketch per month, so memory does not grow
    with the number of tickets.
    """
    month = F.date_format(utc_date(F.col("changed_at")), "yyyy-MM")
    return (
        audit.groupBy(month.alias("month"))
        .agg(F.approx_count_distinct("sys_id", rsd).cast("long").alias("approx_tickets"))
        .orderBy("month")
    )


def approx_resolution_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90, p99 of recomputed hours per priority with rank error at most n / accuracy.

    Uses Spark's mergeable quantile summaries: partial summaries per task,
    merged after the exchange; no task holds a whole group.
    """
    src = finished(clean).filter(F.col("calc_resolution_hrs").isNotNull())
    qs = F.percentile_approx("calc_resolution_hrs", [0.5, 0.9, 0.99], accuracy)
    out = src.groupBy("priority").agg(F.count(F.lit(1)).cast("long").alias("n"), qs.alias("_q"))
    return out.select(
        "priority", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    ).orderBy("priority")


def approx_top_assignees(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Assignees holding at least `share` of the assigned clean tickets, with their counts.

    Counts come from one partially aggregated group-by, so each task only
    keeps a counter per assignee it has seen; the counts are exact, which is
    within any error bound.
    """
    assigned = clean.filter(F.col("assigned_to").isNotNull())
    per = assigned.groupBy("assigned_to").agg(F.count(F.lit(1)).cast("long").alias("approx_tickets"))
    return (
        per.filter(F.col("approx_tickets") >= F.lit(share) * grand_total(per, "approx_tickets"))
        .select("assigned_to", "approx_tickets")
        .orderBy(F.col("approx_tickets").desc(), "assigned_to")
    )
