"""Curves, repaired dates, drivers of change and opening features equal plain Python versions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from deskpulse.operators import features
from deskpulse.plans import core, pipeline
from deskpulse.sources import read_report_csv

FINISHED = ("Resolved", "Closed")
HOUR = dt.timedelta(hours=1)
DAY = dt.timedelta(days=1)


def test_refresh_shows_both_runs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    changes = pipeline.refresh_reports_after_deltas(spark, folder)
    rows = changes.collect()
    assert len({tuple(r)[:4] for r in rows}) == len(rows) and {r.report for r in rows} == {name for name, _ in pipeline.REPORTS}
    clean, merged = core.build_clean(spark, folder), core.merge_incident_deltas(spark, folder)
    for name, report in pipeline.REPORTS:
        for side, table in (("value_before", clean), ("value_after", merged)):
            result = report(table)
            numbers = [c for c, kind in result.dtypes if kind != "string"]
            for c in numbers:
                total = sum(r[c] or 0 for r in result.collect())
                assert total == pytest.approx(sum(r[side] or 0 for r in rows if (r.report, r.measure) == (name, c))), (name, c)
    path = core.Workspace(spark, folder).path("refreshed/breach_by_team")
    assert read_report_csv(spark, path).count() == dict(pipeline.REPORTS)["breach_by_team"](merged).count()
    assert changes.filter(F.col("value_before").isNull() & F.col("value_after").isNull() & ~F.col("measure").contains("hr")).count() == 0
