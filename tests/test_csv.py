"""Reading CSV exports in arrival order and writing reports that read back unchanged."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from deskpulse.config import RAW_TEXT_COLUMNS
from deskpulse.operators import cleaning
from deskpulse.plans import pipeline
from deskpulse.sources import export_report_csv, load_incidents_csv, read_report_csv


def _write_csv(path, rows):
    header = ",".join(RAW_TEXT_COLUMNS)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(header + "\n")
        for r in rows:
            fh.write(",".join(r.get(c, "") for c in RAW_TEXT_COLUMNS) + "\n")


def test_csv_load_keeps_text_and_order(spark, scratch):
    os.makedirs(f"{scratch}/in")
    # made-up export lines with quoted commas and doubled quotes
    _write_csv(f"{scratch}/in/a.csv", [
        {"sys_id": "k1", "number": "INC1", "short_description": '"Slow, then ""down"""', "priority": " P1 "},
        {"sys_id": "k2", "number": "INC2", "resolved_at": "NULL"},
    ])
    _write_csv(f"{scratch}/in/b.csv", [
        {"sys_id": "k1", "number": "INC1-later"},
        {"sys_id": "k3", "number": "INC3"},
    ])
    df = load_incidents_csv(spark, f"{scratch}/in")
    rows = df.orderBy("load_seq").collect()
    assert [r.number for r in rows] == ["INC1", "INC2", "INC1-later", "INC3"]
    assert rows[0].short_description == 'Slow, then "down"' and rows[0].priority == " P1 "
    assert rows[1].resolved_at == "NULL"
    first = {r.sys_id: r.number for r in cleaning.first_copies(df).collect()}
    assert first == {"k1": "INC1", "k2": "INC2", "k3": "INC3"}


def test_report_csv_round_trip(spark, scratch):
    report = spark.createDataFrame(
        [(" padded ", 'say "hi",\nok', 1.5, None), ("b", "", 12345678.0, 3), ("c", None, 100.0, 0)], "a string, b string, c double, d bigint"
    )
    export_report_csv(report, f"{scratch}/r", order_by=["a"])
    with pytest.raises(Exception):
        export_report_csv(report, f"{scratch}/r", order_by=["a"])
    export_report_csv(report, f"{scratch}/r", order_by=["a"], replace=True)
    back = read_report_csv(spark, f"{scratch}/r").drop("_file").collect()
    assert [tuple(r) for r in back] == [
        (" padded ", 'say "hi",\nok', "1.5", None), ("b", "", "12345678", "3"), ("c", None, "100", "0")
    ]


def test_job_from_csv_gives_the_results_of_the_table(spark, scratch, data_root):
    # CSV cannot tell empty text from NULL, so the table to compare with has no empty text.
    table = spark.read.parquet(f"{data_root}/sf0.001/incident_export.parquet")
    table = table.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in RAW_TEXT_COLUMNS})
    table.write.parquet(f"{scratch}/tables/incident_export.parquet")
    export = table.orderBy("load_seq").select(*RAW_TEXT_COLUMNS)
    text = {"header": True, "escape": '"', "emptyValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    export.write.options(**text).csv(f"{scratch}/export")
    assert export.filter("close_notes LIKE '%\n%'").count() > 0
    from_table = pipeline.run_pipeline(spark, f"{scratch}/tables")
    saved = pipeline.csv_export_to_saved_results(spark, f"{scratch}/export").collect()
    assert len(from_table) == 16 and {r.result for r in saved} <= set(from_table)
    for name, result in from_table.items():
        expected = [
            (line, field, value if isinstance(value, str) else None, None if isinstance(value, str) or value is None else float(value))
            for line, row in enumerate(result.collect(), 1) for field, value in row.asDict().items()
        ]
        found = [(r.line, r.field, r.text_value, r.number_value) for r in saved if r.result == name]
        assert sorted(found, key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2]), name
