"""Streaming jobs: results after stop, restart and replay equal the batch definition."""

from __future__ import annotations

import datetime as dt
from deskpulse.operators import deltas as delta_ops
from deskpulse.streaming import audit as stream_ops
from deskpulse.streaming import deltas as delta_stream
from deskpulse.streaming.tables import KeyedTable
from tests.compare import same_rows
from tests.rows import export_rows

AUDIT_SCHEMA = (
    "audit_id long, sys_id string, field_name string, old_value string, new_value string, "
    "changed_at timestamp, changed_by string, received_at timestamp"
)


def _events():
    """Made-up audit events for three tickets, including a late event and re-deliveries."""
    t = dt.datetime(2024, 1, 1, 9, 0)
    m = dt.timedelta(minutes=1)
    ev = [
        (1, "T1", "state", None, "New", t, "amy", t + m),
        (2, "T1", "state", "New", "In Progress", t + 10 * m, "amy", t + 11 * m),
        (3, "T1", "assignment_group", "Service Desk", "Infrastructure", t + 12 * m, "amy", t + 13 * m),
        (4, "T2", "state", None, "New", t + 20 * m, "bob", t + 21 * m),
        (5, "T1", "state", "In Progress", "Resolved", t + 70 * m, "amy", t + 71 * m),
        (6, "T2", "state", "New", "On Hold", t + 80 * m, "bob", t + 81 * m),
        (7, "T3", "state", None, "New", t + 90 * m, None, t + 91 * m),
        (8, "T2", "state", "On Hold", "In Progress", t + 200 * m, "bob", t + 201 * m),
        # delivered again, once as an exact copy and once later
        (5, "T1", "state", "In Progress", "Resolved", t + 70 * m, "amy", t + 71 * m),
        (8, "T2", "state", "On Hold", "In Progress", t + 200 * m, "bob", t + 400 * m),
        # arrives days late and belongs before event 2
        (9, "T1", "assignment_group", "Network Operations", "Service Desk", t + 5 * m, "amy", t + 3000 * m),
        (10, "T3", "state", "New", "Closed", t + 300 * m, "cy", t + 301 * m),
    ]
    return ev


def _land(spark, rows, folder, part):
    spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={part:03d}")


def _stream(spark, folder):
    return stream_ops.audit_stream(spark, folder, AUDIT_SCHEMA.replace("long", "bigint"), files_per_batch=1)


def test_delta_stream_matches_batch_merge(spark, scratch):
    export = export_rows(spark, [
        dict(sys_id="A", number="INC1", state="New", opened_at="2024-01-01 00:00:00", load_seq=1),
        dict(sys_id="B", number="INC2", state="New", opened_at="2024-01-02 00:00:00", load_seq=2),
        dict(sys_id="A", number="INC1", state="Closed", load_seq=3),
        dict(sys_id="  ", number="INC9", state="New", load_seq=4),
    ])
    cols = [f.name for f in export.schema.fields if f.name not in ("source_file", "load_seq")]

    def delta(rows):
        out = []
        for r in rows:
            base = {c: None for c in cols}
            base.update(r)
            out.append(tuple(base[c] for c in cols) + (r["sys_updated_on"], r["batch_no"], r["load_seq"]))
        return spark.createDataFrame(out, ", ".join(f"{c} string" for c in cols)
                                     + ", sys_updated_on string, batch_no bigint, load_seq bigint")

    batches = [
        [dict(sys_id="A", state="In Progress", sys_updated_on="2026-01-02 00:00:00", batch_no=1, load_seq=1),
         dict(sys_id="C", state="New", sys_updated_on="2026-01-02 00:00:00", batch_no=1, load_seq=2)],
        [dict(sys_id="A", state="Resolved", sys_updated_on="2026-01-03 00:00:00", batch_no=2, load_seq=3),
         dict(sys_id="A", state="Resolved", sys_updated_on="2026-01-03 00:00:00", batch_no=2, load_seq=4),
         dict(sys_id="B", state="closed", sys_updated_on="2026-01-01 00:00:00", batch_no=2, load_seq=5)],
        [dict(sys_id="A", state="In Progress", sys_updated_on="2026-01-02 12:00:00", batch_no=3, load_seq=6),
         dict(sys_id="C", state="on hold", sys_updated_on=None, batch_no=3, load_seq=7)],
    ]
    land = f"{scratch}/deltas"
    table = KeyedTable(spark, f"{scratch}/clean", ["sys_id"], order="_version")
    delta_stream.seed_from_export(export, table)
    schema = delta(batches[0]).schema

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(land)
        delta_stream.stream_incident_deltas(stream, table, f"{scratch}/ck")

    delta(batches[0]).coalesce(1).write.parquet(f"{land}/b=1")
    run()
    delta(batches[1]).coalesce(1).write.parquet(f"{land}/b=2")
    delta(batches[2]).coalesce(1).write.parquet(f"{land}/b=3")
    run()
    run()
    all_deltas = delta(batches[0] + batches[1] + batches[2])
    want = delta_ops.merge_incident_deltas(export, all_deltas)
    got = delta_stream.read_clean(table)
    ok, why = same_rows(got.collect(), want.collect())
    assert ok, why
    states = {r.sys_id: r.state for r in got.collect()}
    assert states == {"A": "Resolved", "B": "Closed", "C": "New"}


def test_ticket_status_and_backlog_survive_restart(spark, scratch):
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL(AUDIT_SCHEMA)
    t = dt.datetime(2024, 1, 1, 9, 0)
    m = dt.timedelta(minutes=1)
    # Made-up event: T2 moves to a team after it was counted without one.
    moved = (11, "T2", "assignment_group", None, "Network Operations", t + 250 * m, "bob", t + 251 * m)
    ev = _events() + [moved]
    land = f"{scratch}/landing"
    status = KeyedTable(spark, f"{scratch}/status", ["sys_id"])

    def run():
        stream_ops.stream_ticket_status(stream_ops.audit_stream(spark, land, schema, files_per_batch=1), status,
                                        f"{scratch}/ck_status")

    def counts():
        return {r.team: r.open_tickets for r in stream_ops.team_backlog(status.read()).collect()}

    _land(spark, ev[:5], land, 1)
    _land(spark, ev[5:8], land, 2)
    run()
    assert counts() == {None: 2}
    _land(spark, ev[8:], land, 3)
    run()
    run()  # nothing new: a restart with no input changes nothing

    want = stream_ops.ticket_status(spark.createDataFrame(ev, schema))
    ok, why = same_rows(status.read().select(*want.columns).collect(), want.collect())
    assert ok, why
    assert counts() == {"Network Operations": 1}


def _copy(spark, frame, path):
    """(Re)write a table as one more or one new file."""
    frame.coalesce(1).write.mode("overwrite").parquet(path)


def test_compaction_keeps_the_latest_rows(spark, scratch, monkeypatch):
    table = KeyedTable(spark, f"{scratch}/t", ["k"], compact_after=3)
    for batch in range(8):
        table.upsert(spark.createDataFrame([(batch % 2, batch), (9, batch)], "k int, v int"), batch)
    latest = {0: 6, 1: 7, 9: 7}
    assert {r.k: r.v for r in table.read().collect()} == latest
    folder = table._current()[1]
    assert folder != table.path and spark.read.parquet(folder).count() < 16
    table.upsert(spark.createDataFrame([(1, 7), (9, 7)], "k int, v int"), 7)  # the last batch again, after a crash
    assert {r.k: r.v for r in table.read().collect()} == latest

    def crash(*_args, **_kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(type(spark), "createDataFrame", crash)  # the copy is written, the switch is not
    try:
        table.compact(8)
    except RuntimeError:
        pass
    monkeypatch.undo()
    assert table._current()[1] == folder and {r.k: r.v for r in table.read().collect()} == latest


def test_alerts_are_written_once(spark, scratch):
    t = dt.datetime(2024, 1, 1)
    schema = "sys_id string, priority string, due_at timestamp, resolved_at timestamp"
    log = KeyedTable(spark, f"{scratch}/alerts", ["sys_id"])
    a, b, b_done, c = ("A", "High", t, None), ("B", "Low", t, None), ("B", "Low", t, t + dt.timedelta(days=1)), ("C", "Low", t, None)
    for alerts, rows_written in (([a, b], 2), ([a, b], 2), ([a, b_done, c], 4), ([b_done, c], 5), ([a, b_done, c], 6)):
        stream_ops.record_alerts(spark.createDataFrame(alerts, schema), log)
        assert sorted(tuple(r) for r in stream_ops.read_alerts(log).collect()) == alerts
        assert spark.read.parquet(log.path).count() == rows_written
