"""Streaming jobs over the field-change audit stream.

Every job reads the audit events as a file stream, counts each audit_id
once (`dropDuplicates` keeps seen ids in the checkpointed state store, so a
re-delivery days later is still recognised, and no event is ever dropped
for lateness), and keeps its result in a keyed table that survives stop and
restart through the query checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators import audit as audit_ops
from deskpulse.plans.workspace import has_table
from deskpulse.streaming.tables import KeyedTable

BUCKET = "_bucket"
PARTS = 16  # of a bucket, which different tasks may write
FINISHED = ("Resolved", "Closed")


def audit_stream(spark: SparkSession, folder: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Audit events arriving as Parquet files in `folder`, which may be a pattern."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def ingest_audit_stream(events: DataFrame, table_path: str, checkpoint: str, buckets: int = 16) -> None:
    """Append each audit_id once to the event table at `table_path`, from its earliest-received copy.

    The table is partitioned by a hash bucket of audit_id.  Within a
    micro-batch the earliest copy per audit_id is kept; ids already stored
    are skipped by reading only the id column of the buckets the batch
    touches, so replaying a batch appends nothing twice and a batch never
    scans the whole table.  One shuffle, by parts of buckets, brings copies
    together and keeps the files few.
    """
    spark = events.sparkSession
    mark = F.pmod(F.xxhash64("audit_id"), F.lit(buckets * PARTS))
    bucket, part = F.pmod(mark, F.lit(buckets)).cast("int"), F.floor(mark / buckets).cast("int")

    def apply(batch: DataFrame, batch_id: int) -> None:
        dealt = batch.withColumn(BUCKET, bucket).withColumn("_part", part).repartition(BUCKET, "_part")
        first = audit_ops.dedup_events(dealt, BUCKET, "_part").drop("_part")
        new = first
        if has_table(spark, table_path):
            first = first.persist()
            # At most `buckets` values.
            touched = [r[0] for r in first.select(BUCKET).distinct().collect()]
            seen = spark.read.parquet(table_path).filter(F.col(BUCKET).isin(touched)).select("audit_id")
            seen = seen.join(first.select("audit_id"), "audit_id", "left_semi")
            new = first.join(seen, "audit_id", "left_anti").hint("rebalance", BUCKET)
        new.write.mode("append").partitionBy(BUCKET).parquet(table_path)
        first.unpersist()

    _run(events.writeStream.foreachBatch(apply), checkpoint)


def read_ingested(spark: SparkSession, table_path: str, schema) -> DataFrame:
    """The ingested event table without its bucket column."""
    return spark.read.schema(schema).parquet(table_path).drop(BUCKET)


def _upsert_writer(stream: DataFrame, table: KeyedTable):
    return stream.writeStream.outputMode("update").foreachBatch(table.upsert)


def stream_current_state(events: DataFrame, table: KeyedTable, checkpoint: str) -> None:
    """Per ticket: the last state event (by changed_at, then audit_id) and the number of state events."""
    st = events.filter(F.col("field_name") == "state").dropDuplicates(["audit_id"])
    agg = st.groupBy("sys_id").agg(
        F.max(F.struct("changed_at", "audit_id", "new_value")).alias("_last"),
        F.count(F.lit(1)).alias("events"),
    )
    out = agg.select(
        "sys_id",
        F.col("_last.new_value").alias("state"),
        F.col("_last.changed_at").alias("as_of"),
        F.col("events").cast("long").alias("events"),
    )
    _run(_upsert_writer(out, table), checkpoint)


def stream_hourly_state_changes(events: DataFrame, table: KeyedTable, checkpoint: str) -> None:
    """State changes per UTC hour window of changed_at and target state; late events update their window."""
    st = events.filter(F.col("field_name") == "state").dropDuplicates(["audit_id"])
    # Tumbling windows are aligned to the epoch, so one-hour windows are UTC hours.
    out = st.groupBy(F.window("changed_at", "1 hour"), "new_value").agg(
        F.count(F.lit(1)).cast("long").alias("changes")
    ).select(F.col("window.start").alias("window_start"), "new_value", "changes")
    _run(_upsert_writer(out, table), checkpoint)


def ticket_status(events: DataFrame) -> DataFrame:
    """Streaming per-ticket status: last state event, last team event, first state time, first resolution.

    All are greatest or smallest values, which re-deliveries cannot change.
    """
    is_state = F.col("field_name") == "state"
    is_team = F.col("field_name") == "assignment_group"
    order = F.struct("changed_at", "audit_id", "new_value")
    return events.groupBy("sys_id").agg(
        F.max(F.when(is_state, order)).alias("_last_state"),
        F.max(F.when(is_team, order)).alias("_last_team"),
        F.min(F.when(is_state, F.col("changed_at"))).alias("first_state_at"),
        F.min(F.when(is_state & (F.col("new_value") == "Resolved"), F.col("changed_at"))).alias("first_resolved_at"),
        F.max("changed_at").alias("last_changed_at"),
    ).select(
        "sys_id",
        F.col("_last_state.new_value").alias("last_state"),
        F.col("_last_team.new_value").alias("last_team"),
        "first_state_at",
        "first_resolved_at",
        "last_changed_at",
    )


def stream_ticket_status(events: DataFrame, status: KeyedTable, checkpoint: str) -> None:
    """Keep the per-ticket status table up to date."""
    _run(_upsert_writer(ticket_status(events), status), checkpoint)


def team_backlog(status: DataFrame) -> DataFrame:
    """Open tickets per team (NULL a team) from per-ticket status."""
    open_ = status.filter(F.col("last_state").isNotNull() & ~F.col("last_state").isin(*FINISHED))
    return open_.groupBy(F.col("last_team").alias("team")).agg(F.count(F.lit(1)).cast("long").alias("open_tickets"))


def breach_alerts(status: DataFrame, clean: DataFrame) -> DataFrame:
    """Tickets past their SLA target without a resolution by then, as of the last event seen.

    The stream end is a single value (the greatest changed_at over all
    tickets); it is computed once and applied as a literal.
    """
    stream_end = status.agg(F.max("last_changed_at")).first()[0]
    st = status.filter(F.col("first_state_at").isNotNull())
    j = st.join(clean.select("sys_id", "priority", "sla_target_hrs"), "sys_id")
    due = F.timestamp_add("HOUR", F.col("sla_target_hrs"), F.col("first_state_at"))
    alerts = j.withColumn("due_at", due).filter(
        (F.col("due_at") <= F.lit(stream_end))
        & (F.col("first_resolved_at").isNull() | (F.col("first_resolved_at") > F.col("due_at")))
    )
    return alerts.select("sys_id", "priority", "due_at", F.col("first_resolved_at").alias("resolved_at"))


def record_alerts(alerts: DataFrame, log: KeyedTable) -> None:
    """Write the alerts that `log` lacks, one row each; those already there are left alone.

    A ticket gets another row only if its alert has changed since, for example
    by being resolved, or no longer holds because of a late event (`active`
    false).
    """
    now = alerts.withColumn("active", F.lit(True)).persist()
    if log.exists():
        known = log.read().persist()
        number = known.agg(F.max("recorded_in")).first()[0]
        number = 0 if number is None else number + 1
        same = [F.col(f"now.{c}").eqNullSafe(F.col(f"known.{c}")) for c in now.columns]
        added = now.alias("now").join(known.alias("known"), same, "left_anti")
        gone = known.filter("active").join(now, "sys_id", "left_anti").withColumn("active", F.lit(False))
        changes = added.unionByName(gone.select(*now.columns)).persist()
    else:
        number, known, changes = 0, None, now
    if known is None or not changes.isEmpty():
        log.upsert(changes.withColumn("recorded_in", F.lit(number).cast("long")), number)
    for frame in (now, known, changes):
        if frame is not None:
            frame.unpersist()


def read_alerts(log: KeyedTable) -> DataFrame:
    """The alerts that hold, one row per ticket."""
    return log.read().filter("active").drop("active", "recorded_in")
