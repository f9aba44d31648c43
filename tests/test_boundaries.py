"""Thresholds, ties, rounding, parsing edge cases and empty input."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from deskpulse.functions import hours_from_us, lenient_double, lenient_long, parse_ticket_time, pct_1dp
from deskpulse.operators import cleaning, profiling, reports
from deskpulse.operators.reports import risk_tier
from tests.rows import export_rows


def _finished(sys_id, team="infra", who=None, category="network", priority="P3", breach=False, seq=0):
    hours = "30" if breach else "1"
    return dict(sys_id=sys_id, opened_at="2024-03-01 00:00:00", resolved_at=None, resolution_time_hrs=hours,
                sla_breached="Yes" if breach else "No", priority=priority, state="Closed", category=category,
                assignment_group=team, assigned_to=who, load_seq=seq)


def test_volume_floors(spark):
    rows = [_finished(f"t{i}", team="infra") for i in range(20)]
    rows += [_finished(f"u{i}", team="app support") for i in range(19)]
    rows += [_finished(f"p{i}", team="servicedesk", who="Ana", category="access") for i in range(10)]
    rows += [_finished(f"q{i}", team="servicedesk", who="Bo", category="database", priority="P1") for i in range(9)]
    rows += [_finished(f"c{i}", team="servicedesk", category="hardware", priority="P2") for i in range(4)]
    rows = [dict(r, load_seq=i) for i, r in enumerate(rows)]
    clean = cleaning.clean_incidents(export_rows(spark, rows))
    teams = {r.assignment_group: r.total_incidents for r in reports.breach_by_team(clean).collect()}
    assert teams == {"Infrastructure": 20, "Service Desk": 23}
    pairs = {(r.assigned_to, r.assignment_group) for r in reports.top_breaching_assignees(clean).collect()}
    assert pairs == {("Ana", "Service Desk")}
    cells = {(r.category, r.priority): r.total for r in reports.breach_heatmap(clean).collect()}
    assert cells == {("Network", "3 - Moderate"): 39, ("Access", "3 - Moderate"): 10, ("Database", "1 - Critical"): 9}


def test_rank_ties_keep_more_than_ten(spark):
    rows = []
    seq = 0
    for p in range(11):
        for i in range(10):
            # pairs 0..8 get distinct rates; pairs 9 and 10 share the lowest rate
            breach = i < max(10 - p, 1)
            rows.append(dict(_finished(f"r{p}-{i}", who=f"agent{p:02d}", breach=breach), load_seq=seq))
            seq += 1
    clean = cleaning.clean_incidents(export_rows(spark, rows))
    out = reports.top_breaching_assignees(clean).collect()
    assert len(out) == 11
    assert [r.breach_rank for r in out][-2:] == [10, 10]


def test_risk_tiers_use_rounded_rate(spark):
    df = spark.createDataFrame([(1747, 5000), (1748, 5000), (2997, 5000), (2998, 5000)], "b long, n long")
    got = df.select(risk_tier(pct_1dp(F.col("b"), F.col("n"))).alias("t")).collect()
    assert [r.t for r in got] == ["LOW RISK", "MEDIUM RISK", "MEDIUM RISK", "HIGH RISK"]


def test_rates_round_halves_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (1, 16), (1, 80), (2, 3), (0, 5)], "b long, n long")
    assert [r[0] for r in df.select(pct_1dp(F.col("b"), F.col("n"))).collect()] == [12.5, 6.3, 1.3, 66.7, 0.0]


def test_hours_rounding(spark):
    us = [14_400_000_000, 14_401_000_000, 18_000_000, 17_999_999, -18_000_000, -3_600_000_000 * 2]
    df = spark.createDataFrame([(m,) for m in us], "us long")
    assert [r[0] for r in df.select(hours_from_us(F.col("us"))).collect()] == [4.0, 4.0, 0.01, 0.0, -0.01, -2.0]


def test_exactly_on_target_is_not_a_breach(spark):
    rows = []
    for i, (p, h) in enumerate([("P1", 4), ("P2", 8), ("P3", 24), ("LOW", 72)]):
        end = dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)
        rows.append(dict(sys_id=f"x{i}", opened_at="2024-01-01 00:00:00", resolved_at=end.strftime("%Y-%m-%d %H:%M:%S"),
                         priority=p, state="Closed", load_seq=i))
    clean = cleaning.clean_incidents(export_rows(spark, rows))
    assert {r.sla_breached_recalc for r in clean.collect()} == {"No"}


def test_invalid_but_well_shaped_opening(spark):
    rows = [dict(sys_id="z", opened_at="2024-13-45 00:00:00", resolved_at="2024-01-02 00:00:00",
                 sla_breached="Yes", state="Closed", load_seq=1),
            dict(sys_id="y", opened_at="2024-01-05 00:00:00", resolved_at="2024-01-05 01:00:00", state="Closed",
                 load_seq=2)]
    clean = cleaning.clean_incidents(export_rows(spark, rows))
    z = clean.filter("sys_id = 'z'").first()
    assert z.opened_at == "2024-13-45 00:00:00" and z.sla_breached_recalc == "No" and z.calc_resolution_hrs is None
    months = [r.month for r in reports.monthly_breach_trend(clean).collect()]
    assert months == [None, "2024-01"]


def test_keys_compare_exactly(spark):
    rows = [dict(sys_id=k, load_seq=i) for i, k in enumerate(["a", "a ", "\t", "A", "a"])]
    clean = cleaning.clean_incidents(export_rows(spark, rows))
    assert sorted(r.sys_id for r in clean.collect()) == sorted(["a", "a ", "\t", "A"])


def test_empty_input(spark):
    raw = export_rows(spark, [])
    assert tuple(profiling.row_count(raw).first()) == (0,)
    assert tuple(profiling.key_uniqueness(raw).first()) == (0, 0, 0)
    assert tuple(profiling.resolved_missing_date(raw).first()) == (0,)
    assert tuple(profiling.blank_audit(raw).first()) == (None,) * 8
    clean = cleaning.clean_incidents(raw)
    assert tuple(profiling.verify_clean(clean).first()) == (0, 0, 0, 0, 0)
    for report in (reports.breach_by_priority, reports.breach_by_team, reports.monthly_breach_trend,
                   reports.top_breaching_assignees, reports.breach_heatmap, reports.breach_by_reopen_tier):
        assert report(clean).count() == 0


def test_clock_change_does_not_shift_hours(spark):
    rows = [dict(sys_id="dst", opened_at="2024-03-10 00:30:00", resolved_at="2024-03-10 05:00:00", priority="P1",
                 state="Closed", load_seq=1)]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = cleaning.clean_incidents(export_rows(spark, rows)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got.calc_resolution_hrs == 4.5 and got.sla_breached_recalc == "Yes"


def test_lenient_numbers(spark):
    texts = ["12.5h", "3.5 hrs", "N/A", "NaN", "  ", "\t", "1e3", "-.5x", "+7", "5.", None, "", " 2.7", "1e"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    doubles = [r[0] for r in df.select(lenient_double("s")).collect()]
    assert doubles == [12.5, 3.5, 0.0, 0.0, None, 0.0, 1000.0, -0.5, 7.0, 5.0, None, None, 2.7, 1.0]
    longs = ["2.7", "1.0", " 1", "-1", "one", "", None, "99999999999999999999", "+3", "  "]
    df = spark.createDataFrame([(t,) for t in longs], "s string")
    assert [r[0] for r in df.select(lenient_long("s")).collect()] == [2, 1, 1, -1, 0, 0, 0, 0, 3, 0]


def test_ticket_time_parsing(spark):
    texts = ["2024-01-02 03:04:05", "2024-01-02T03:04:05Z", "2024-01-02 03:04", "2024-01-02",
             "2024-01-02 03:04:05+02:00", "2024-01-02 03:04:05-01:30", "2024-02-30 00:00:00",
             "2024-01-01 24:00:00", "2024-01-02 03:04:05   ", " 2024-01-02", "2024-1-2", "2024-01-02 03:04:05.250"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_ticket_time("s")).collect()]
    d = dt.datetime
    assert got == [d(2024, 1, 2, 3, 4, 5), d(2024, 1, 2, 3, 4, 5), d(2024, 1, 2, 3, 4), d(2024, 1, 2),
                   d(2024, 1, 2, 1, 4, 5), d(2024, 1, 2, 4, 34, 5), None, None, d(2024, 1, 2, 3, 4, 5), None, None,
                   d(2024, 1, 2, 3, 4, 5, 250000)]
