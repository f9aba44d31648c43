"""Breach counts after each delta batch equal those of merging all batches up to it."""

from __future__ import annotations

from deskpulse.operators.deltas import breach_rate_after_each_batch, merge_incident_deltas
from deskpulse.sources import read_table


def test_equals_merging_up_to_each_batch(spark, data_root):
    folder = f"{data_root}/odd"
    export = read_table(spark, folder, "incident_export").cache()
    delta = read_table(spark, folder, "incident_delta").filter("batch_no IN (1, 2, 5, 9, 30)").cache()
    got = breach_rate_after_each_batch(export, delta).collect()
    assert [r.batch_no for r in got] == [0, 1, 2, 5, 9, 30]
    earlier: set[str] = set()
    for row in got:
        merged = merge_incident_deltas(export, delta.filter(f"batch_no <= {row.batch_no}"))
        rows = merged.select("sys_id", "state", "sla_breached_recalc").collect()
        finished = [r for r in rows if r.state in ("Resolved", "Closed")]
        breached = {r.sys_id for r in finished if r.sla_breached_recalc == "Yes"}
        assert (row.tickets, row.finished, row.breached) == (len(rows), len(finished), len(breached))
        assert (row.newly_breached, row.cleared) == (len(breached - earlier), len(earlier - breached))
        assert abs(row.breach_rate_pct - 100 * len(breached) / len(finished)) <= 0.05 + 1e-9
        earlier = breached
    assert sum(r.cleared for r in got) > 0
    export.unpersist()
    delta.unpersist()


def test_export_alone_and_empty_export(spark, data_root):
    folder = f"{data_root}/odd"
    export, delta = read_table(spark, folder, "incident_export"), read_table(spark, folder, "incident_delta")
    alone = breach_rate_after_each_batch(export, delta.limit(0)).collect()
    assert [r.batch_no for r in alone] == [0] and alone[0].newly_breached == alone[0].breached > 0
    nothing = breach_rate_after_each_batch(export.limit(0), delta.limit(0)).collect()
    assert [tuple(r) for r in nothing] == [(0, 0, 0, 0, None, 0, 0)]
