"""Builders for small made-up ticket exports used by the tests."""

from __future__ import annotations

from deskpulse.config import RAW_TEXT_COLUMNS, STAGED_SCHEMA


def export_rows(spark, rows: list[dict]):
    """An export DataFrame from dicts; missing text columns are NULL, load_seq defaults to position."""
    data = []
    for i, r in enumerate(rows):
        full = [r.get(c) for c in RAW_TEXT_COLUMNS]
        data.append(tuple(full) + (r.get("source_file", "export.csv"), r.get("load_seq", i + 1)))
    return spark.createDataFrame(data, STAGED_SCHEMA)
