"""Physical plans: no Python in the hot path, one shuffle to clean, filters pushed to the scan."""

from __future__ import annotations

import re

from deskpulse.operators import cleaning, reports
from deskpulse.sources import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_has_one_exchange_and_no_python(spark, data_root):
    raw = read_table(spark, f"{data_root}/sf0.01", "incident_export")
    plan = _plan(cleaning.clean_incidents(raw))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert len(re.findall(r"Exchange hashpartitioning\(sys_id", plan)) == 1
    assert "WindowGroupLimit" in plan


def test_report_filters_reach_the_scan(spark, data_root, scratch):
    raw = read_table(spark, f"{data_root}/sf0.01", "incident_export")
    cleaning.clean_incidents(raw).write.parquet(f"{scratch}/clean")
    clean = spark.read.parquet(f"{scratch}/clean")
    plan = _plan(reports.breach_by_priority(clean))
    assert re.search(r"PushedFilters: \[[^\]]*In\(state", plan)
    assert "ReadSchema: struct<priority:string,state:string,sla_target_hrs:bigint,sla_breached_recalc:string>" in plan
