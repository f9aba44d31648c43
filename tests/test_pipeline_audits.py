"""The audits that share two scans equal the single ones."""

from __future__ import annotations

from deskpulse.operators import profiling
from deskpulse.sources import read_table


def test_shared_audits_equal_single_ones(spark, data_root):
    export = read_table(spark, f"{data_root}/odd", "incident_export")
    for raw in (export, export.limit(0)):
        shared = profiling.audits_from(profiling.audit_counts(raw), profiling.audit_frequencies(raw))
        assert len(shared) == 9
        for name, result in shared.items():
            single = getattr(profiling, name)(raw)
            assert result.columns == single.columns and result.collect() == single.collect(), name
