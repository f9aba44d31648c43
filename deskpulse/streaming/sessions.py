"""Work sessions kept up to date from the stream of ingested audit events.

A session closes once anybody's event is more than the allowed gap later.
Each micro-batch recomputes only the sessions that its events touch, so a late
event, also one that joins two closed sessions, corrects them, while all other
closed sessions stay as they were written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions import utc_date
from deskpulse.operators import audit as audit_ops
from deskpulse.streaming.tables import KeyedTable

KEY = ["changed_by", "session_start"]
EVENT = ["audit_id", "changed_by", "changed_at", "sys_id"]


def _days(start: str, end: str, gap: F.Column) -> F.Column:
    """The UTC days that a session and the gap around it lie in."""
    return F.explode(F.sequence(F.unix_date(utc_date(F.col(start) - gap)), F.unix_date(utc_date(F.col(end) + gap))))


def _touched(known: DataFrame, arrived: DataFrame, gap: F.Column) -> DataFrame:
    """Sessions of `known` at most `gap` away from one of the sessions that the arrived events form by themselves."""
    new = arrived.select(F.col("changed_by").alias("_by"), F.col("session_start").alias("_from"), F.col("session_end").alias("_to"))
    new = new.withColumn("_day", _days("_from", "_to", gap))
    near = (F.col("_from") <= F.col("session_end") + gap) & (F.col("_to") >= F.col("session_start") - gap)
    old = known.withColumn("day", _days("session_start", "session_end", gap))
    pairs = old.join(new, (F.col("changed_by") == F.col("_by")) & (F.col("day") == F.col("_day")) & near, "left_semi")
    return pairs.drop("day").dropDuplicates(KEY)


def _events_within(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """The events of the given sessions.  Only the time they span is read."""
    first, last = sessions.agg(F.min("session_start"), F.max("session_end")).first()
    if first is None:
        return events.limit(0)
    none = F.expr("INTERVAL 0 SECONDS")
    spans = sessions.select(F.col("changed_by").alias("_by"), F.col("session_start").alias("_from"), F.col("session_end").alias("_to"))
    spans = spans.withColumn("_day", _days("_from", "_to", none))
    day = F.unix_date(utc_date(F.col("changed_at")))
    inside = F.col("changed_at").between(F.col("_from"), F.col("_to"))
    return events.filter(F.col("changed_at").between(F.lit(first), F.lit(last))).join(
        spans, (F.col("changed_by") == F.col("_by")) & (day == F.col("_day")) & inside, "left_semi"
    )


def update_sessions(batch: DataFrame, batch_id: int, events: DataFrame, table: KeyedTable, gap_minutes: int = 30) -> None:
    """Bring the sessions in `table` up to date with a micro-batch of `events`, each of which arrives once.

    Rows are written for sessions that the batch touches, that close with it,
    or that are no more because they became part of another (`active` false).
    A batch may be repeated after a crash: sessions that it replaced itself
    (`changed_in`) are looked at again.
    """
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    arrived = batch.filter(F.col("changed_by").isNotNull()).select(*EVENT)
    latest = arrived.agg(F.max("changed_at")).first()[0]
    if latest is None:
        return
    if table.exists():
        arrived = arrived.persist()
        known = table.read().persist()
        latest = max(latest, known.agg(F.max("session_end")).first()[0] or latest)
        own = audit_ops.work_sessions(arrived, gap_minutes)
        touched = _touched(known.filter(F.col("active") | (F.col("changed_in") == batch_id)), own, gap).persist()
        members = _events_within(events.select(*EVENT), touched).unionByName(arrived).dropDuplicates(["audit_id"])
        sessions = audit_ops.work_sessions(members, gap_minutes)
    else:
        known, touched = None, None
        sessions = audit_ops.work_sessions(arrived, gap_minutes)
    closed = F.col("session_end") + gap < F.lit(latest)
    changes = sessions.withColumn("active", F.lit(True))
    if known is not None:
        changes = changes.persist()
        gone = touched.join(changes, KEY, "left_anti").withColumn("active", F.lit(False))
        closing = known.filter(F.col("active") & ~F.col("closed") & closed).join(touched, KEY, "left_anti").join(changes, KEY, "left_anti")
        changes = changes.unionByName(gone.select(*changes.columns)).unionByName(closing.select(*changes.columns))
    table.upsert(changes.withColumn("closed", closed).withColumn("changed_in", F.lit(batch_id).cast("long")), batch_id)
    for frame in (arrived, known, touched):
        if frame is not None:
            frame.unpersist()


def stream_sessions(ingested: DataFrame, events: DataFrame, table: KeyedTable, checkpoint: str, gap_minutes: int = 30) -> None:
    """Follow the ingested event table, given as a stream and as a table, to its present end."""
    writer = ingested.writeStream.foreachBatch(lambda batch, number: update_sessions(batch, number, events, table, gap_minutes))
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def read_sessions(table: KeyedTable) -> DataFrame:
    """All sessions, open ones included."""
    return table.read().filter("active").select(*KEY, "session_end", "events", "tickets").orderBy(*KEY)
