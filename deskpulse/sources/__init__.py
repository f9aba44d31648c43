"""Readers and writers: the ticket tables, CSV exports, staged tables and CSV reports."""

from deskpulse.sources.csv_sink import export_report_csv, read_report_csv
from deskpulse.sources.export import load_incidents_csv, with_ingest_order
from deskpulse.sources.tables import read_table

__all__ = [
    "export_report_csv",
    "load_incidents_csv",
    "read_report_csv",
    "read_table",
    "with_ingest_order",
]
