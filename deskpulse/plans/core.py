"""Jobs of the SLA pipeline: load, profile, clean, verify and report.

Each public function takes a SparkSession and the folder holding the ticket
tables, and returns a DataFrame.  Reports read the stored clean table, which
is built once per run and input folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.config import DEFAULT_CONFIG, CleaningConfig
from deskpulse.operators import cleaning, profiling, reports
from deskpulse.plans.workspace import Workspace, table_version
from deskpulse.sources import read_table

RAW_TABLE = "incidents_raw"
CLEAN_TABLE = "incidents_clean"


def export_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw ticket export as given."""
    return read_table(spark, source_dir, "incident_export")


def build_clean(spark: SparkSession, source_dir: str, config: CleaningConfig = DEFAULT_CONFIG,
                rebuild: bool = False, raw: DataFrame | None = None) -> DataFrame:
    """Store the clean table for this state of the input and return it.

    Every report reads this stored table, so cleaning runs once per run, as
    one shuffle of the first copies, and again when the export has changed.  `raw` replaces the export as
    input, e.g. the staged table of a full run.
    """
    ws = Workspace(spark, source_dir)
    name = f"{CLEAN_TABLE}_{table_version(spark, source_dir, 'incident_export')}"
    if rebuild or not ws.exists(name):
        source = raw if raw is not None else export_table(spark, source_dir)
        ws.save(cleaning.clean_incidents(source, config), name)
    return ws.table(name)


def first_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """First copy of each exact non-blank key, all raw columns."""
    return cleaning.first_copies(export_table(spark, source_dir))


# --- load and profile ---------------------------------------------------------------

def load_incident_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the raw export as a table, in place of any earlier one."""
    from deskpulse.config import STAGED_SCHEMA

    ws = Workspace(spark, source_dir)
    raw = export_table(spark, source_dir).select(*[F.col(f.name).cast(f.dataType) for f in STAGED_SCHEMA.fields])
    return ws.save(raw, RAW_TABLE)


def row_count(spark, source_dir):
    return profiling.row_count(export_table(spark, source_dir))


def key_uniqueness(spark, source_dir):
    return profiling.key_uniqueness(export_table(spark, source_dir))


def blank_audit(spark, source_dir):
    return profiling.blank_audit(export_table(spark, source_dir))


def priority_frequencies(spark, source_dir):
    return profiling.priority_frequencies(export_table(spark, source_dir))


def state_frequencies(spark, source_dir):
    return profiling.state_frequencies(export_table(spark, source_dir))


def category_frequencies(spark, source_dir):
    return profiling.category_frequencies(export_table(spark, source_dir))


def sla_flag_frequencies(spark, source_dir):
    return profiling.sla_flag_frequencies(export_table(spark, source_dir))


def resolved_missing_date(spark, source_dir):
    return profiling.resolved_missing_date(export_table(spark, source_dir))


def date_format_profile(spark, source_dir):
    return profiling.date_format_profile(export_table(spark, source_dir))


def column_profile(spark, source_dir):
    return profiling.column_profile(export_table(spark, source_dir))


# --- cleaning steps -------------------------------------------------------------------

def drop_blank_keys(spark, source_dir):
    return cleaning.drop_blank_keys(export_table(spark, source_dir)).select("load_seq", "sys_id")


def dedup_keep_first(spark, source_dir):
    return first_copies(spark, source_dir).select("sys_id", "load_seq", "number")


def _step(spark, source_dir, step, cols):
    return first_copies(spark, source_dir).transform(step).select("sys_id", *cols)


def standardize_opened_at(spark, source_dir):
    return _step(spark, source_dir, cleaning.standardize_opened_at, ["opened_at"])


def standardize_resolved_at(spark, source_dir):
    return _step(spark, source_dir, cleaning.standardize_resolved_at, ["resolved_at"])


def normalize_priority(spark, source_dir):
    return _step(spark, source_dir, cleaning.normalize_priority, ["priority"])


def normalize_state(spark, source_dir):
    return _step(spark, source_dir, cleaning.normalize_state, ["state"])


def normalize_category(spark, source_dir):
    return _step(spark, source_dir, cleaning.normalize_category, ["category"])


def normalize_assignment_group(spark, source_dir):
    return _step(spark, source_dir, cleaning.normalize_assignment_group, ["assignment_group"])


def normalize_sla_flag(spark, source_dir):
    return _step(spark, source_dir, cleaning.normalize_sla_flag, ["sla_breached"])


def trim_text_fields(spark, source_dir):
    return _step(spark, source_dir, cleaning.trim_text_fields, ["assigned_to", "location", "short_description"])


def parse_resolution_hours(spark, source_dir):
    return _step(spark, source_dir, cleaning.parse_resolution_hours, ["resolution_time_hrs"])


def parse_reopen_count(spark, source_dir):
    return _step(spark, source_dir, cleaning.parse_reopen_count, ["reopen_count"])


def sla_target_hours(spark, source_dir):
    return build_clean(spark, source_dir).select("sys_id", "sla_target_hrs")


def recalc_resolution_hours(spark, source_dir):
    return build_clean(spark, source_dir).select("sys_id", "calc_resolution_hrs")


def recalc_breach_flag(spark, source_dir):
    return build_clean(spark, source_dir).select("sys_id", "sla_breached_recalc")


def clean_incidents(spark, source_dir):
    """Rebuild and store the clean table, then return it."""
    return build_clean(spark, source_dir, rebuild=True)


def verify_clean(spark, source_dir):
    return profiling.verify_clean(build_clean(spark, source_dir))


# --- reports ------------------------------------------------------------------------

def _report(fn):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(build_clean(spark, source_dir))

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


breach_by_priority = _report(reports.breach_by_priority)
breach_by_team = _report(reports.breach_by_team)
monthly_breach_trend = _report(reports.monthly_breach_trend)
top_breaching_assignees = _report(reports.top_breaching_assignees)
breach_heatmap = _report(reports.breach_heatmap)
breach_by_reopen_tier = _report(reports.breach_by_reopen_tier)
breach_by_location = _report(reports.breach_by_location)
breach_by_category = _report(reports.breach_by_category)
weekly_breach_trend = _report(reports.weekly_breach_trend)
breach_cube_team_priority = _report(reports.breach_cube_team_priority)
breach_by_weekday_hour = _report(reports.breach_by_weekday_hour)
source_flag_disagreement = _report(reports.source_flag_disagreement)
resolution_hours_drift = _report(reports.resolution_hours_drift)
open_backlog_by_team = _report(reports.open_backlog_by_team)
daily_opened_resolved = _report(reports.daily_opened_resolved)
agent_workload_share = _report(reports.agent_workload_share)
resolution_hours_percentiles = _report(reports.resolution_hours_percentiles)


# --- enrichment, quality and approximate reports -------------------------------------

def _dims(spark, source_dir):
    return read_table(spark, source_dir, "agent_roster"), read_table(spark, source_dir, "support_group")


def breach_by_roster_team(spark, source_dir):
    from deskpulse.operators import enrichment

    return enrichment.breach_by_roster_team(build_clean(spark, source_dir), *_dims(spark, source_dir))


def team_mismatch_report(spark, source_dir):
    from deskpulse.operators import enrichment

    return enrichment.team_mismatch_report(build_clean(spark, source_dir), *_dims(spark, source_dir))


def breach_by_region(spark, source_dir):
    from deskpulse.operators import enrichment

    return enrichment.breach_by_region(build_clean(spark, source_dir), read_table(spark, source_dir, "support_group"))


def breach_by_business_hours(spark, source_dir):
    from deskpulse.operators import working_time

    return working_time.breach_by_business_hours(
        build_clean(spark, source_dir),
        read_table(spark, source_dir, "support_group"),
        read_table(spark, source_dir, "work_calendar"),
    )


def suggest_label_aliases(spark, source_dir):
    from deskpulse.operators import enrichment

    tables = ("incident_export", "incident_delta", "label_alias")
    return enrichment.suggest_label_aliases(*[read_table(spark, source_dir, t) for t in tables])


def normalize_labels_by_table(spark, source_dir):
    from deskpulse.operators import enrichment

    return enrichment.normalize_labels_by_table(
        first_copies(spark, source_dir),
        read_table(spark, source_dir, "label_alias"),
        read_table(spark, source_dir, "sla_policy"),
    )


def quarantine_rejects(spark, source_dir):
    """Write the quarantine table and the accepted rows as the clean table; return the quarantine."""
    from deskpulse.operators import quality

    ws = Workspace(spark, source_dir)
    build_clean(spark, source_dir, rebuild=True)
    return ws.save(quality.quarantine_rejects(export_table(spark, source_dir)), "incidents_quarantine")


def approx_distinct_tickets_by_month(spark, source_dir):
    from deskpulse.operators import approx

    return approx.approx_distinct_tickets_by_month(read_table(spark, source_dir, "incident_audit"))


def approx_resolution_quantiles(spark, source_dir):
    from deskpulse.operators import approx

    return approx.approx_resolution_quantiles(build_clean(spark, source_dir))


def approx_top_assignees(spark, source_dir):
    from deskpulse.operators import approx

    return approx.approx_top_assignees(build_clean(spark, source_dir))


# --- audit trail ----------------------------------------------------------------------

def audit_events(spark, source_dir):
    """Audit events, one copy per audit_id."""
    from deskpulse.operators import audit

    return audit.dedup_events(read_table(spark, source_dir, "incident_audit"))


def _audit(name, with_clean=False):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        from deskpulse.operators import audit

        fn = getattr(audit, name)
        if with_clean:
            return fn(audit_events(spark, source_dir), build_clean(spark, source_dir))
        return fn(audit_events(spark, source_dir))

    run.__name__ = name
    return run


def audit_dedup(spark, source_dir):
    from deskpulse.operators import audit

    return audit.audit_dedup(read_table(spark, source_dir, "incident_audit"))


state_durations = _audit("state_durations")
paused_resolution_hours = _audit("paused_resolution_hours")
first_response_minutes = _audit("first_response_minutes")
reopen_reconcile = _audit("reopen_reconcile", with_clean=True)
reassignment_distribution = _audit("reassignment_distribution")
group_pingpong_tickets = _audit("group_pingpong_tickets")
late_event_report = _audit("late_event_report")
backlog_snapshot_daily = _audit("backlog_snapshot_daily")
audit_export_state_check = _audit("audit_export_state_check", with_clean=True)
breach_hours_by_holding_team = _audit("breach_hours_by_holding_team", with_clean=True)


def unresolved_share_by_age(spark, source_dir):
    from deskpulse.operators import insights

    return insights.unresolved_share_by_age(audit_events(spark, source_dir), build_clean(spark, source_dir))


def repair_missing_dates(spark, source_dir):
    """Store the finished tickets with repaired dates as a table and return it."""
    from deskpulse.operators import insights

    repaired = insights.repair_missing_dates(build_clean(spark, source_dir), audit_events(spark, source_dir))
    return Workspace(spark, source_dir).save(repaired, "incidents_repaired")


agent_activity_sessions_batch = _audit("agent_activity_sessions")


# --- deltas and clusters --------------------------------------------------------------

MERGED_TABLE = "incidents_merged"
HISTORY_TABLE = "incidents_history"
APPLIED_TABLE = "delta_batches_applied"


def merge_incident_deltas(spark, source_dir):
    """Upsert every delta batch, store the merged clean table and the last batch applied."""
    from deskpulse.operators import deltas

    ws = Workspace(spark, source_dir)
    delta = read_table(spark, source_dir, "incident_delta")
    # Flag suspect batches before they are merged.
    ws.save(deltas.batch_checks(delta), "delta_batch_checks")
    merged = ws.save(deltas.merge_incident_deltas(export_table(spark, source_dir), delta), MERGED_TABLE)
    ws.save(delta.agg(F.max("batch_no").alias("last_batch")), APPLIED_TABLE)
    return merged


def ticket_version_history(spark, source_dir):
    from deskpulse.operators import deltas

    ws = Workspace(spark, source_dir)
    hist = deltas.ticket_version_history(export_table(spark, source_dir), read_table(spark, source_dir, "incident_delta"))
    return ws.save(hist, HISTORY_TABLE)


def delta_batch_audit(spark, source_dir):
    from deskpulse.operators import deltas

    return deltas.delta_batch_audit(read_table(spark, source_dir, "incident_delta"), export_table(spark, source_dir))


def breach_rate_after_each_batch(spark, source_dir):
    from deskpulse.operators import deltas

    return deltas.breach_rate_after_each_batch(export_table(spark, source_dir), read_table(spark, source_dir, "incident_delta"))


def duplicate_ticket_clusters(spark, source_dir):
    from deskpulse.operators import clusters

    return clusters.duplicate_ticket_clusters(export_table(spark, source_dir))


def sla_report_run(spark, source_dir):
    from deskpulse.plans import pipeline

    return pipeline.sla_report_run(spark, source_dir)


def export_report_csv(spark, source_dir):
    from deskpulse.plans import pipeline

    return pipeline.export_report_csv(spark, source_dir)


# --- models ---------------------------------------------------------------------------

def _risk_model(spark, source_dir):
    """Quality of the breach-risk model for this state of the export and the folder it is saved in; trained if there is none."""
    from deskpulse.operators import models

    ws = Workspace(spark, source_dir)
    name = f"breach_risk_model_{table_version(spark, source_dir, 'incident_export')}"
    if not ws.exists(name):
        model, quality = models.train_breach_risk(build_clean(spark, source_dir))
        folder = ws.path(f"breach_risk_model/{uuid.uuid4().hex}")
        model.save(folder)
        ws.save(quality.withColumn("folder", F.lit(folder)), name)
    return ws.table(name)


def breach_risk_model(spark, source_dir):
    """Train and save the model that tells a ticket's breach risk when it is opened; return its held-out quality."""
    return _risk_model(spark, source_dir).drop("folder")


def breach_risk_of_open_tickets(spark, source_dir):
    """Unfinished tickets scored by the saved breach-risk model."""
    from pyspark.ml import PipelineModel

    from deskpulse.operators import models

    model = PipelineModel.load(_risk_model(spark, source_dir).first().folder)
    return models.breach_risk(model, build_clean(spark, source_dir))


def risk_features_at_opening(spark, source_dir):
    """Store the feature table for breach prediction and return it."""
    from deskpulse.operators import features

    table = features.risk_features_at_opening(export_table(spark, source_dir))
    return Workspace(spark, source_dir).save(table, "risk_features")


def resolution_hours_forecast(spark, source_dir):
    from deskpulse.operators import models

    return models.resolution_hours_forecast(build_clean(spark, source_dir))


def quarantine_reason_counts(spark, source_dir):
    """Rows per reject reason, from a new build of the quarantine table."""
    from deskpulse.operators import quality

    return quality.reason_counts(quarantine_rejects(spark, source_dir))


reopen_breach_uplift = _report(reports.reopen_breach_uplift)


def breach_by_policy_target(spark, source_dir):
    from deskpulse.operators import enrichment

    return enrichment.breach_by_policy_target(build_clean(spark, source_dir), read_table(spark, source_dir, "sla_policy"))


def breach_rate_change_drivers(spark, source_dir):
    from deskpulse.operators import insights

    return insights.breach_rate_change_drivers(build_clean(spark, source_dir))
