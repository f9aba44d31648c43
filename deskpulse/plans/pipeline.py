"""The whole SLA job in order, and the CSV export of its reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskpulse.operators import cleaning, profiling, reports
from deskpulse.plans import core
from deskpulse.plans.workspace import Workspace
from deskpulse.sources import export_report_csv as write_csv
from deskpulse.sources import load_incidents_csv, read_report_csv

# Reports over the clean table, in run order, with the sort that gives their line order.
REPORTS = (
    ("breach_by_priority", reports.breach_by_priority),
    ("breach_by_team", reports.breach_by_team),
    ("monthly_breach_trend", reports.monthly_breach_trend),
    ("top_breaching_assignees", reports.top_breaching_assignees),
    ("breach_heatmap", reports.breach_heatmap),
    ("breach_by_reopen_tier", reports.breach_by_reopen_tier),
)


def _run(ws: Workspace, staged: DataFrame, clean_table: Callable[[], DataFrame]) -> dict[str, DataFrame]:
    """Store the audits of the staged rows, then the clean table, then its check and reports."""

    def keep(name: str, result: DataFrame) -> DataFrame:
        return ws.save(result.coalesce(1), name)  # a few rows, in one file to keep their order

    # Two scans of the staged rows serve all nine audits.
    counts = ws.save(profiling.audit_counts(staged), "audit_counts")
    frequencies = ws.save(profiling.audit_frequencies(staged), "audit_frequencies")
    results = {name: keep(name, audit) for name, audit in profiling.audits_from(counts, frequencies).items()}
    clean = clean_table()
    results["verify_clean"] = keep("verify_clean", profiling.verify_clean(clean))
    return results | {name: keep(name, report(clean)) for name, report in REPORTS}


def run_pipeline(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Load, profile, clean, verify and report, in that order; return the 16 stored results by name."""
    staged = core.load_incident_export(spark, source_dir)
    return _run(
        Workspace(spark, source_dir), staged, lambda: core.build_clean(spark, source_dir, rebuild=True, raw=staged)
    )


def run_csv_pipeline(spark: SparkSession, csv_path: str) -> dict[str, DataFrame]:
    """Like `run_pipeline`, from a CSV export or a folder of them; empty fields are NULL."""
    ws = Workspace(spark, csv_path)
    staged = ws.save(load_incidents_csv(spark, csv_path), core.RAW_TABLE)
    return _run(ws, staged, lambda: ws.save(cleaning.clean_incidents(staged), core.CLEAN_TABLE))


def save_results(results: dict[str, DataFrame], folder: str, replace: bool = False) -> dict[str, str]:
    """Write every result as CSV into its own folder below `folder`; return name -> folder."""
    written = {name: f"{folder.rstrip('/')}/{name}" for name in results}
    for name, path in written.items():
        write_csv(results[name], path, replace=replace)
    return written


def csv_export_to_saved_results(spark: SparkSession, csv_path: str) -> DataFrame:
    """Run the job from CSV exports, save each result as CSV and read the files back.

    One row per field: result, line (from 1), field, and its value as
    text_value or number_value, whichever the column's type calls for.
    """
    results = run_csv_pipeline(spark, csv_path)
    out = None
    for name, path in save_results(results, Workspace(spark, csv_path).path("results"), replace=True).items():
        fields = [
            F.struct(
                F.lit(column).alias("field"),
                (F.col(column) if kind == "string" else F.lit(None).cast("string")).alias("text_value"),
                (F.lit(None) if kind == "string" else F.col(column)).cast("double").alias("number_value"),
            )
            for column, kind in results[name].dtypes
        ]
        lines = _numbered(read_report_csv(spark, path)).select("line", F.inline(F.array(*fields)))
        lines = lines.select(F.lit(name).alias("result"), "line", "field", "text_value", "number_value")
        out = lines if out is None else out.unionByName(lines)
    return out


def _numbered(report: DataFrame) -> DataFrame:
    """Add `line`, from 1.  A report is a small aggregate in one file, so one task can number it."""
    order = Window.orderBy("_file", "_position")
    return report.withColumn("_position", F.monotonically_increasing_id()).withColumn(
        "line", F.row_number().over(order).cast("long")
    )


def sla_report_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per result of the run (the clean table is written, not listed): output, row_count."""
    results = run_pipeline(spark, source_dir)
    counts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(name).alias("output"), "row_count")
        for name, df in results.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _measures(name: str, report: DataFrame, value: str) -> DataFrame:
    """A report as one row per group and numeric column: report, group_1, group_2, measure and the column `value`."""
    groups = [F.col(c) for c, kind in report.dtypes if kind == "string" and c != "risk_tier"]
    groups += [F.lit(None).cast("string")] * (2 - len(groups))
    numbers = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias(value)) for c, kind in report.dtypes if kind != "string"]
    return report.select(
        F.lit(name).alias("report"), groups[0].alias("group_1"), groups[1].alias("group_2"), F.inline(F.array(*numbers))
    )


def refresh_reports_after_deltas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the incremental exports, save the six reports on the merged tickets as CSV, and show what changed.

    One row per report, group and measure, with its value over the full
    export alone (value_before) and over the merged tickets (value_after).
    """
    ws = Workspace(spark, source_dir)
    before, after = core.build_clean(spark, source_dir), core.merge_incident_deltas(spark, source_dir)
    both = None
    for name, report in REPORTS:
        new = ws.save(report(after).coalesce(1), f"refreshed_{name}")  # a few rows, in one file to keep their order
        write_csv(new, ws.path(f"refreshed/{name}"), replace=True)
        values = _measures(name, report(before), "value_before").unionByName(
            _measures(name, new, "value_after"), allowMissingColumns=True)
        both = values if both is None else both.unionByName(values)
    keys = ["report", "group_1", "group_2", "measure"]
    return both.groupBy(*keys).agg(*[F.max(v).alias(v) for v in ("value_before", "value_after")]).orderBy(*keys)


def export_reports(spark: SparkSession, source_dir: str, folder: str | None = None) -> dict[str, str]:
    """Write the six reports as CSV folders; return name -> folder.

    Without `folder` they go to this run's workspace and are replaced on
    rerun; a given `folder` must not hold those report folders yet.
    """
    clean = core.build_clean(spark, source_dir)
    ws = Workspace(spark, source_dir)
    base = folder or ws.path("reports")
    written = {}
    for name, fn in REPORTS:
        path = f"{base}/{name}"
        write_csv(fn(clean), path, replace=folder is None)
        written[name] = path
    return written


def export_report_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the reports as CSV and read them back: report, line, values ('|'-joined, NULL as empty)."""
    out = None
    for name, path in export_reports(spark, source_dir).items():
        back = read_report_csv(spark, path)
        cols = [c for c in back.columns if c != "_file"]
        joined = F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in cols])
        lines = _numbered(back).select(F.lit(name).alias("report"), "line", joined.alias("values"))
        out = lines if out is None else out.unionByName(lines)
    return out
