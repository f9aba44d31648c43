"""Hand-worked cleaning and report results on thirteen made-up export rows."""

from __future__ import annotations

import pytest

from deskpulse.operators import cleaning, profiling, quality, reports
from tests.rows import export_rows

# Made-up tickets: each row exercises one cleaning rule.
GOLDEN = [
    dict(sys_id="a", opened_at="2024-01-10 08:00:00", resolved_at="2024-01-10 13:00:00", priority="P1",
         state="resolved", sla_breached="No", reopen_count="0"),
    dict(sys_id="a", opened_at="2024-01-10 08:00:00", resolved_at="2024-01-10 09:00:00", priority="low",
         state="closed", sla_breached="No", reopen_count="0"),
    dict(sys_id="  ", opened_at="2024-01-11 08:00:00", resolved_at="2024-01-11 09:00:00", priority="P1",
         state="closed", sla_breached="No", reopen_count="0"),
    dict(sys_id="b", opened_at="05/02/2024 09:30", resolved_at="05-02-2024 15:30", priority="HIGH", state="CLOSED",
         sla_breached="yes", reopen_count="1"),
    dict(sys_id="c", opened_at="2024/02/20", resolved_at="2024-02-21 06:00:00", priority="P3", state="Resolved ",
         reopen_count="2.7"),
    dict(sys_id="d", opened_at="2024-04-01 00:00:00", resolved_at="N/A", priority="critical", state="Closed",
         resolution_time_hrs="12.5h", sla_breached="YES"),
    dict(sys_id="e", opened_at="2024-04-02 00:00:00", priority="low", state="Closed", resolution_time_hrs="100",
         reopen_count="0"),
    dict(sys_id="f", opened_at="2024-04-03 00:00:00", resolved_at="05/04/2024 00:00", priority="P2", state="Closed",
         resolution_time_hrs="48", sla_breached="Yes", reopen_count="1"),
    dict(sys_id="g", opened_at="2024-04-04 00:00:00", resolved_at="na", priority="P4", state="Closed",
         resolution_time_hrs="1", sla_breached="Yes", reopen_count="-1"),
    dict(sys_id="h", opened_at="2024-05-01 00:00:00", resolved_at="2024-05-01 04:00:01", priority="P1",
         state="Closed", sla_breached="No", reopen_count="0"),
    dict(sys_id="i", opened_at="2024-05-02 00:00:00", resolved_at="2024-05-03 00:00:00", priority="Moderate",
         state="Closed", sla_breached="Yes", reopen_count="abc"),
    dict(sys_id="j", opened_at="unknown", resolved_at="2024-05-04 00:00:00", priority="P2", state="Closed",
         resolution_time_hrs="N/A", sla_breached="no", reopen_count="0"),
    dict(sys_id="k", opened_at="2024-05-06 12:00:00", resolved_at="2024-05-06 10:00:00", priority="P3", state="new",
         reopen_count="0"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return export_rows(spark, GOLDEN)


@pytest.fixture(scope="module")
def clean(raw):
    df = cleaning.clean_incidents(raw).cache()
    yield df
    df.unpersist()


def test_clean_rows(clean):
    got = {
        r.sys_id: (r.priority, r.reopen_count, r.sla_target_hrs, r.calc_resolution_hrs, r.sla_breached_recalc)
        for r in clean.collect()
    }
    assert got == {
        "a": ("1 - Critical", 0, 4, 5.0, "Yes"),
        "b": ("2 - High", 1, 8, 6.0, "No"),
        "c": ("3 - Moderate", 2, 24, 30.0, "Yes"),
        "d": ("1 - Critical", 0, 4, 12.5, "Yes"),
        "e": ("4 - Low", 0, 72, 100.0, None),
        "f": ("2 - High", 1, 8, None, "No"),
        "g": ("Unknown", -1, 24, None, "No"),
        "h": ("1 - Critical", 0, 4, 4.0, "Yes"),
        "i": ("Unknown", 0, 24, 24.0, "No"),
        "j": ("2 - High", 0, 8, 0.0, "No"),
        "k": ("3 - Moderate", 0, 24, -2.0, "No"),
    }


def test_dates_rewritten(clean):
    b = clean.filter("sys_id = 'b'").first()
    assert (b.opened_at, b.resolved_at) == ("2024-02-05 09:30:00", "2024-02-05 15:30:00")
    c = clean.filter("sys_id = 'c'").first()
    assert c.opened_at == "2024-02-20 00:00:00" and c.state == "Resolved"
    g = clean.filter("sys_id = 'g'").first()
    assert g.resolved_at == "na"
    j = clean.filter("sys_id = 'j'").first()
    assert j.opened_at is None


def test_profiles(raw):
    assert tuple(profiling.key_uniqueness(raw).first()) == (13, 12, 1)
    assert tuple(profiling.blank_audit(raw).first()) == (1, 0, 0, 13, 1, 3, 13, 8)
    assert tuple(profiling.resolved_missing_date(raw).first()) == (3,)
    assert [tuple(r) for r in profiling.date_format_profile(raw).collect()] == [
        ("YYYY-MM-DD HH:MM:SS", 10),
        ("OTHER / UNKNOWN", 2),
        ("DD/MM/YYYY HH:MM", 1),
    ]


def test_verify(clean):
    assert tuple(profiling.verify_clean(clean).first()) == (11, 2, 0, 11, 2)


def test_reports(clean):
    assert [tuple(r) for r in reports.breach_by_priority(clean).collect()] == [
        ("1 - Critical", 4, 3, 3, 0, 100.0),
        ("3 - Moderate", 24, 1, 1, 0, 100.0),
        ("2 - High", 8, 3, 0, 3, 0.0),
        ("4 - Low", 72, 1, 0, 0, 0.0),
    ]
    assert [tuple(r) for r in reports.monthly_breach_trend(clean).collect()] == [
        ("2024-01", 1, 1, 100.0, 100.0),
        ("2024-02", 2, 1, 50.0, 75.0),
        ("2024-04", 4, 1, 25.0, 58.3),
        ("2024-05", 2, 1, 50.0, 41.7),
    ]
    assert [tuple(r) for r in reports.breach_by_reopen_tier(clean).collect()] == [
        ("Never reopened", 6, 3, 50.0, 24.3),
        ("Reopened 2+ times", 2, 1, 50.0, 30.0),
        ("Reopened once", 2, 0, 0.0, 6.0),
    ]
    assert reports.breach_by_team(clean).count() == 0
    assert reports.top_breaching_assignees(clean).count() == 0
    assert reports.breach_heatmap(clean).count() == 0


def test_quarantine(raw):
    assert {r.load_seq: r.reason for r in quality.quarantine_rejects(raw).collect()} == {
        2: "duplicate", 3: "blank_key", 12: "bad_opened_at",
        **{n: "bad_resolved_at" for n in (8, 9)},
        **{n: "unknown_label" for n in (1, 4, 5, 6, 7, 10, 11, 13)},
    }


def test_date_edges(spark):
    """A line break after a date spoils it, and half a millisecond over the target is a breach."""
    same = dict(opened_at="2024-01-10 08:00:00", priority="P1", state="Closed", sla_breached="No")
    rows = [dict(same, sys_id="a", resolved_at="2024-01-10 13:00:00\n"), dict(same, sys_id="b", resolved_at="2024-01-10 12:00:00.0005"),
            dict(same, sys_id="c", resolved_at="2024-01-10 12:00:00")]
    found = cleaning.clean_incidents(export_rows(spark, rows)).collect()
    assert {r.sys_id: (r.calc_resolution_hrs, r.sla_breached_recalc) for r in found} == {"a": (None, "No"), "b": (4.0, "Yes"), "c": (4.0, "No")}


def test_ranked_reports(spark):
    """Made-up tickets: amy breaches 2 of 3, bob and cy 1 of 2, di has one ticket only."""
    tickets = [("amy", "network", "P1", 5), ("amy", "network", "P1", 6), ("amy", "network", "P1", 1), ("bob", "network", "P2", 9),
               ("bob", "software", "P2", 1), ("cy", "software", "P2", 10), ("cy", "software", "P2", 2), ("di", "hardware", "P1", 5)]
    clean = cleaning.clean_incidents(export_rows(spark, [
        dict(sys_id=str(i), assigned_to=who, assignment_group="dba", category=kind, priority=p, state="Closed",
             opened_at="2024-01-10 08:00:00", resolved_at=f"2024-01-10 {8 + hours:02d}:00:00")
        for i, (who, kind, p, hours) in enumerate(tickets)]))
    assert [(r.breach_rank, r.assigned_to, r.total_assigned, r.breached, r.avg_hrs, r.breach_rate_pct)
            for r in reports.top_breaching_assignees(clean, min_tickets=2).collect()] == [
        (1, "amy", 3, 2, 4.0, 66.7), (2, "bob", 2, 1, 5.0, 50.0), (2, "cy", 2, 1, 6.0, 50.0)]
    assert [tuple(r) for r in reports.breach_heatmap(clean, min_tickets=3).collect()] == [
        ("Network", "1 - Critical", 3, 2, 66.7, "HIGH RISK"), ("Software", "2 - High", 3, 1, 33.3, "LOW RISK")]
