"""Streaming jobs over a table folder: each runs its stream to the end of the
available input (resuming from its checkpoint, also one of an earlier
application) and returns its result table.  Once a file that it has read is
replaced or removed, it starts again from the files that are there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskpulse.plans import core
from deskpulse.plans.workspace import Workspace, table_version
from deskpulse.sources import read_table
from deskpulse.streaming import audit as audit_stream_ops
from deskpulse.streaming import deltas as delta_stream_ops
from deskpulse.streaming import sessions as session_stream_ops
from deskpulse.streaming.tables import KeyedTable


def _files(source_dir: str, table: str) -> str:
    """A pattern that streams can read whether the table is one file or a folder of part files."""
    return f"{source_dir.rstrip('/')}/{table}.parque[t]"


def _audit_source(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    schema = read_table(spark, source_dir, "incident_audit").schema
    return audit_stream_ops.audit_stream(spark, _files(source_dir, "incident_audit"), schema, files_per_batch)


def _paths(ws: Workspace, name: str, source: str = "incident_audit") -> tuple[str, str]:
    folder = f"{ws.stream_folder(source)}/{name}"
    return f"{folder}/table", f"{folder}/checkpoint"


def ingest_audit_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir)
    table, ck = _paths(ws, "audit_events")
    events = _audit_source(spark, source_dir)
    audit_stream_ops.ingest_audit_stream(events, table, ck)
    return audit_stream_ops.read_ingested(spark, table, events.schema)


def stream_current_state(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir)
    path, ck = _paths(ws, "current_state")
    table = KeyedTable(spark, path, ["sys_id"])
    audit_stream_ops.stream_current_state(_audit_source(spark, source_dir), table, ck)
    return table.read()


def stream_hourly_state_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir)
    path, ck = _paths(ws, "hourly_state_changes")
    table = KeyedTable(spark, path, ["window_start", "new_value"])
    audit_stream_ops.stream_hourly_state_changes(_audit_source(spark, source_dir), table, ck)
    return table.read()


def _status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Advance the per-ticket status stream, which backlog and alerts share, and return its table."""
    ws = Workspace(spark, source_dir)
    path, ck = _paths(ws, "ticket_status")
    status = KeyedTable(spark, path, ["sys_id"])
    audit_stream_ops.stream_ticket_status(_audit_source(spark, source_dir), status, ck)
    return status.read()


def stream_team_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit_stream_ops.team_backlog(_status(spark, source_dir))


def stream_breach_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts from the streamed ticket status and the clean priorities, written once per ticket."""
    status = _status(spark, source_dir)
    alerts = audit_stream_ops.breach_alerts(status, core.build_clean(spark, source_dir))
    path, _ = _paths(Workspace(spark, source_dir), "breach_alerts")
    log = KeyedTable(spark, path, ["sys_id"])
    audit_stream_ops.record_alerts(alerts, log)
    return audit_stream_ops.read_alerts(log)


def agent_activity_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions over the events ingested from the stream (a late event can merge two sessions)."""
    events = ingest_audit_stream(spark, source_dir)
    ws = Workspace(spark, source_dir)
    ingested, _ = _paths(ws, "audit_events")
    path, ck = _paths(ws, "sessions")
    table = KeyedTable(spark, path, session_stream_ops.KEY)
    session_stream_ops.stream_sessions(spark.readStream.schema(events.schema).parquet(ingested), events, table, ck)
    return session_stream_ops.read_sessions(table)


def stream_incident_deltas(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir)
    # The table starts from the export, so another export needs another table.
    name = f"incidents_clean_{table_version(spark, source_dir, 'incident_export')}"
    path, ck = _paths(ws, name, "incident_delta")
    table = KeyedTable(spark, path, ["sys_id"], order="_version")
    if not table.exists():
        delta_stream_ops.seed_from_export(core.export_table(spark, source_dir), table)
    schema = read_table(spark, source_dir, "incident_delta").schema
    stream = spark.readStream.schema(schema).parquet(_files(source_dir, "incident_delta"))
    delta_stream_ops.stream_incident_deltas(stream, table, ck, batch_log=path.removesuffix("table") + "batch_log")
    return delta_stream_ops.read_clean(table)
