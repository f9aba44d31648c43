"""Approximate queries stay within their stated error bounds; merging deltas twice changes nothing."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from deskpulse.functions import utc_date
from deskpulse.operators import approx, cleaning, deltas
from deskpulse.operators.reports import finished
from deskpulse.sources import read_table
from tests.compare import same_rows


def test_distinct_tickets_within_five_percent(spark, data_root):
    audit = read_table(spark, f"{data_root}/sf0.01", "incident_audit")
    got = {r.month: r.approx_tickets for r in approx.approx_distinct_tickets_by_month(audit).collect()}
    month = F.date_format(utc_date(F.col("changed_at")), "yyyy-MM")
    exact = {r.month: r.n for r in audit.groupBy(month.alias("month")).agg(F.count_distinct("sys_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n, (m, got[m], n)


def test_quantiles_within_one_percent_of_rank(spark, data_root):
    clean = cleaning.clean_incidents(read_table(spark, f"{data_root}/sf0.01", "incident_export")).cache()
    got = {r.priority: r for r in approx.approx_resolution_quantiles(clean).collect()}
    values = finished(clean).filter(F.col("calc_resolution_hrs").isNotNull()).groupBy("priority").agg(
        F.sort_array(F.collect_list("calc_resolution_hrs")).alias("v")
    ).collect()
    clean.unpersist()
    for row in values:
        v, n = row.v, len(row.v)
        g = got[row.priority]
        assert g.n == n
        for k, p in ((50, g.p50), (90, g.p90), (99, g.p99)):
            target = math.ceil(k / 100 * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == p]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, (row.priority, k)


def test_heavy_hitters(spark, data_root):
    clean = cleaning.clean_incidents(read_table(spark, f"{data_root}/sf0.01", "incident_export"))
    got = {r.assigned_to: r.approx_tickets for r in approx.approx_top_assignees(clean).collect()}
    assigned = clean.filter(F.col("assigned_to").isNotNull())
    n = assigned.count()
    exact = {r.assigned_to: r["count"] for r in assigned.groupBy("assigned_to").count().collect()}
    for a, c in exact.items():
        if c >= 0.01 * n:
            assert a in got and abs(got[a] - c) <= 0.005 * n
        if c < 0.005 * n:
            assert a not in got


def test_merging_the_same_batches_twice_changes_nothing(spark, data_root):
    folder = f"{data_root}/sf0.001"
    export = read_table(spark, folder, "incident_export")
    delta = read_table(spark, folder, "incident_delta")
    once = deltas.merge_incident_deltas(export, delta).collect()
    twice = deltas.merge_incident_deltas(export, delta.unionByName(delta)).collect()
    assert same_rows(once, twice)[0]
