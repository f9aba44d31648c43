"""Jobs follow changes of their input, and streams read tables in either layout and resume in a new session."""

from __future__ import annotations

import pytest

from deskpulse.plans import core, streams
from deskpulse.plans.workspace import Workspace
from deskpulse.plans.workspace import has_table
from deskpulse.streaming.tables import KeyedTable
from tests.compare import same_rows

TABLES = ("incident_export", "incident_delta", "incident_audit")


@pytest.fixture()
def parts(spark, data_root, scratch) -> str:
    """The smallest tables as Spark writes them: folders of several files."""
    for name in TABLES:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_reports_follow_the_export_and_stay_readable(spark, data_root, parts):
    held = core.breach_by_priority(spark, parts)
    rows = core.verify_clean(spark, parts).first()[0]
    before = held.collect()
    more = spark.read.parquet(f"{data_root}/sf0.01/incident_export.parquet")
    more.write.mode("append").parquet(f"{parts}/incident_export.parquet")
    assert core.verify_clean(spark, parts).first()[0] > rows
    core.load_incident_export(spark, parts)
    core.clean_incidents(spark, parts)
    core.quarantine_rejects(spark, parts)
    assert held.collect() == before


@pytest.mark.parametrize("job", ["stream_incident_deltas", "ingest_audit_stream", "stream_team_backlog", "stream_hourly_state_changes"])
def test_streams_read_folders_like_files(spark, data_root, parts, job):
    run = getattr(streams, job)
    one, many = run(spark, f"{data_root}/sf0.001"), run(spark, parts)
    assert not one.isEmpty()
    ok, why = same_rows(one.collect(), many.select(*one.columns).collect())
    assert ok, why


def test_stream_folders_do_not_depend_on_the_application(spark, parts, monkeypatch):
    first = Workspace(spark, parts)
    monkeypatch.setattr("deskpulse.plans.workspace.application_id", lambda _: "another")
    second = Workspace(spark, parts)
    assert first.streams == second.streams and first.database != second.database


def test_only_absence_means_no_table(spark, scratch):
    assert not has_table(spark, f"{scratch}/none")
    table = KeyedTable(spark, f"{scratch}/t", ["k"])
    table.upsert(spark.createDataFrame([], "k int, v int"), 0)
    assert table.exists() and table.read().collect() == []
    with open(f"{scratch}/broken.parquet", "w") as file:
        file.write("not a table")
    with pytest.raises(Exception):
        has_table(spark, f"{scratch}/broken.parquet")
