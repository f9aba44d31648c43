"""Breach-risk model learns a planted signal; the forecast equals a least-squares fit done by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from deskpulse.operators import cleaning, models
from tests.rows import export_rows


def _ticket(i, priority, hours, team="infra", opened=None):
    start = opened or dt.datetime(2024, 1, 1) + dt.timedelta(hours=7 * i)
    end = start + dt.timedelta(hours=hours)
    return dict(sys_id=f"m{i}", priority=priority, state="Closed", category="network", assignment_group=team,
                opened_at=start.strftime("%Y-%m-%d %H:%M:%S"), resolved_at=end.strftime("%Y-%m-%d %H:%M:%S"),
                load_seq=i)


def test_model_learns_planted_signal(spark):
    # Made-up tickets: critical ones always breach, low ones never do.
    rows = [_ticket(i, "P1" if i % 2 else "low", 10 if i % 2 else 1) for i in range(400)]
    clean = cleaning.clean_incidents(export_rows(spark, rows))
    model, quality = models.train_breach_risk(clean)
    metrics = {r.metric: r.value for r in quality.collect()}
    assert metrics["auc"] > 0.95
    assert metrics["accuracy"] > 0.95
    assert metrics["test_rows"] + metrics["train_rows"] == 400
    opened = [_ticket(i, "P1" if i % 2 else "low", 1) | dict(state="New") for i in range(500, 506)]
    scored = models.breach_risk(model, cleaning.clean_incidents(export_rows(spark, rows[:5] + opened))).collect()
    assert [int(r.sys_id[1:]) % 2 for r in scored] == [1, 1, 1, 0, 0, 0]
    assert min(r.breach_risk for r in scored[:3]) > 0.5 > max(r.breach_risk for r in scored[3:])


def test_forecast_matches_least_squares(spark):
    counts = [3, 5, 4, 0, 7, 6]
    rows, i = [], 0
    monday = dt.datetime(2024, 1, 1)
    for w, n in enumerate(counts):
        for k in range(n):
            rows.append(_ticket(i, "P2", 2 + w + k, opened=monday + dt.timedelta(days=7 * w, hours=k)))
            i += 1
    clean = cleaning.clean_incidents(export_rows(spark, rows))
    got = models.resolution_hours_forecast(clean, horizon=2).collect()
    x = np.arange(len(counts), dtype=float)
    slope, icpt = np.polyfit(x, np.array(counts, dtype=float), 1)
    hist = models.weekly_team_history(clean).orderBy("week_start").collect()
    hx = np.array([(r.week_start - monday.date()).days // 7 for r in hist], dtype=float)
    hy = np.array([r.mean_hours for r in hist])
    hs, hi = np.polyfit(hx, hy, 1)
    for k, r in enumerate(got, start=1):
        assert r.week_start == (monday + dt.timedelta(days=7 * (len(counts) - 1 + k))).date()
        assert abs(r.forecast_tickets - max(0.0, icpt + slope * (len(counts) - 1 + k))) < 1e-9
        assert abs(r.forecast_mean_hours - (hi + hs * (len(counts) - 1 + k))) < 1e-9
    assert clean.filter(F.col("opened_at").isNull()).count() == 0
