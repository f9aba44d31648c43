"""Incremental exports: upserting deltas, keeping a state history, auditing batches.

A ticket's versions are ordered by source time (export rows and deltas
without a readable time come first), then batch (the export is batch 0),
then by earlier arrival.  The last version wins.  Because the winner is the
maximum of a total order, merging is associative and idempotent: applying a
batch twice, or in pieces, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskpulse.config import CLEAN_COLUMNS, DEFAULT_CONFIG, RAW_TEXT_COLUMNS, CleaningConfig
from deskpulse.functions import blank, fold_lower, lookup_label, pct_1dp
from deskpulse.operators.cleaning import normalize_fields, recalc_sla
from deskpulse.operators.sequences import is_last, with_position, with_previous

SOURCE_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def source_time(c: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' text to TIMESTAMP_NTZ; NULL when missing or unreadable."""
    return F.when(c.rlike(SOURCE_TIME), c.try_cast("timestamp_ntz"))


def versions(export: DataFrame, delta: DataFrame) -> DataFrame:
    """All candidate versions with a non-blank key and their order key `_version`.

    `_version` is a struct (has time, time, batch, -load_seq): greater is later.
    """
    base = export.filter(~blank("sys_id")).select(
        *RAW_TEXT_COLUMNS,
        F.lit(None).cast("timestamp_ntz").alias("_time"),
        F.lit(0).cast("long").alias("batch_no"),
        F.col("load_seq").cast("long").alias("load_seq"),
    )
    inc = delta.filter(~blank("sys_id")).select(
        *RAW_TEXT_COLUMNS,
        source_time(F.col("sys_updated_on")).alias("_time"),
        F.col("batch_no").cast("long").alias("batch_no"),
        F.col("load_seq").cast("long").alias("load_seq"),
    )
    both = base.unionByName(inc)
    order = F.struct(
        F.col("_time").isNotNull().alias("has_time"),
        F.coalesce(F.col("_time"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias("time"),
        F.col("batch_no").alias("batch"),
        (-F.col("load_seq")).alias("arrival"),
    )
    return both.withColumn("_version", order)


def latest_versions(candidates: DataFrame) -> DataFrame:
    """The greatest `_version` per exact sys_id (per-map-task limit before the shuffle)."""
    w = Window.partitionBy("sys_id").orderBy(F.col("_version").desc())
    return candidates.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def merge_incident_deltas(export: DataFrame, delta: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean table after upserting every delta: one row per key in either table, latest version cleaned."""
    winners = latest_versions(versions(export, delta))
    return winners.transform(normalize_fields, config).transform(recalc_sla, config).select(*CLEAN_COLUMNS)


def _version_bucket() -> Column:
    """Coarse, order-preserving part of `_version`: the hour of the source time, or, without one,
    the batch and a run of 100,000 arrivals, below all hours."""
    hour = F.floor(F.unix_micros(F.col("_version.time").cast("timestamp")) / F.lit(3_600_000_000)).cast("long")
    arrivals = F.col("_version.batch") * F.lit(2**40) + F.floor(F.col("_version.arrival") / F.lit(100_000)) - F.lit(2**62)
    return F.when(F.col("_version.has_time"), hour).otherwise(arrivals.cast("long"))


def ticket_version_history(export: DataFrame, delta: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Type-2 history of each ticket's clean state: a row whenever the state changes.

    Previous-state lookups and version numbers use two-level windows (within
    ticket and source hour, then across hours), and the current flag is an
    aggregation and a join, so a key with a huge number of versions is not
    ordered in a single task.
    """
    v = versions(export, delta).select(
        "sys_id", "_version", "batch_no",
        lookup_label(fold_lower("state"), config.state_vocab, "Unknown").alias("state"),
    )
    v = with_previous(v, "sys_id", "_version", _version_bucket(), "state")
    kept = v.filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("state")))
    kept = with_position(kept, "sys_id", "_version", _version_bucket(), "version")
    kept = is_last(kept, "sys_id", "_version", "is_current")
    return kept.select(
        "sys_id", "version", "state", F.col("batch_no").alias("valid_from_batch"), "is_current"
    )


def delta_batch_audit(delta: DataFrame, export: DataFrame) -> DataFrame:
    """Per delta batch: rows, keys, new keys, re-delivered rows and late rows.

    Everything is an aggregation keyed by batch or by key; the only windows
    run over per-batch summaries (one row per batch).
    """
    key_ok = ~blank("sys_id")
    exported = export.filter(key_ok).select("sys_id").distinct().withColumn("_exported", F.lit(True))
    first_batch = delta.filter(key_ok).groupBy("sys_id").agg(F.min("batch_no").alias("_first_batch"))
    new_keys = (
        first_batch.join(exported, "sys_id", "left_anti")
        .groupBy(F.col("_first_batch").alias("batch_no"))
        .agg(F.count(F.lit(1)).cast("long").alias("new_keys"))
    )
    content = F.struct(*[F.col(c) for c in RAW_TEXT_COLUMNS], F.col("sys_updated_on"))
    t = source_time(F.col("sys_updated_on"))
    per_batch = delta.groupBy("batch_no").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct(F.when(key_ok, F.col("sys_id"))).cast("long").alias("keys"),
        F.count_distinct(content).cast("long").alias("_distinct_rows"),
    )
    # One row per batch, from two columns only: adaptive execution broadcasts
    # it, so a batch holding most rows does not skew the join.
    latest = delta.groupBy("batch_no").agg(F.max(t).alias("_max_time"))
    earlier = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    limits = latest.select("batch_no", F.max("_max_time").over(earlier).alias("_earlier_max"))
    late = (
        delta.select("batch_no", t.alias("_t"))
        .join(limits, "batch_no")
        .groupBy("batch_no")
        .agg(F.count_if(F.col("_t") < F.col("_earlier_max")).cast("long").alias("late_rows"))
    )
    return (
        per_batch.join(new_keys, "batch_no", "left")
        .join(late, "batch_no", "left")
        .select(
            F.col("batch_no").cast("long").alias("batch_no"),
            "rows",
            "keys",
            F.coalesce(F.col("new_keys"), F.lit(0)).cast("long").alias("new_keys"),
            (F.col("rows") - F.col("_distinct_rows")).cast("long").alias("redelivered"),
            F.coalesce(F.col("late_rows"), F.lit(0)).cast("long").alias("late_rows"),
        )
        .orderBy("batch_no")
    )


def batch_checks(delta: DataFrame) -> DataFrame:
    """Checks of one delivery of delta rows that need no other data, per batch_no:
    rows, keys, re-delivered rows, rows without a readable source time, and `flagged`
    when any row is re-delivered or lacks a key or a readable time."""
    key_ok = ~blank("sys_id")
    content = F.struct(*[F.col(c) for c in RAW_TEXT_COLUMNS], F.col("sys_updated_on"))
    out = delta.groupBy("batch_no").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct(F.when(key_ok, F.col("sys_id"))).cast("long").alias("keys"),
        (F.count(F.lit(1)) - F.count_distinct(content)).cast("long").alias("redelivered"),
        F.count_if(~key_ok).cast("long").alias("blank_keys"),
        F.count_if(source_time(F.col("sys_updated_on")).isNull()).cast("long").alias("unreadable_times"),
    )
    return out.withColumn(
        "flagged", (F.col("redelivered") > 0) | (F.col("blank_keys") > 0) | (F.col("unreadable_times") > 0)
    )


def breach_rate_after_each_batch(export: DataFrame, delta: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tickets, finished tickets and breaches after the export alone (batch 0) and after each delta batch.

    Nothing is merged batch by batch.  Each ticket's best version so far is a
    running maximum over the batches it appears in, so a ticket only reports
    how its own counts change, and running sums over batches add these up.
    """
    cleaned = versions(export, delta).transform(normalize_fields, config).transform(recalc_sla, config)
    finished = F.coalesce(F.col("state").isin("Resolved", "Closed"), F.lit(False))
    breached = finished & F.coalesce(F.col("sla_breached_recalc") == "Yes", F.lit(False))
    candidates = cleaned.select("sys_id", "batch_no", F.struct(
        "_version", finished.cast("long").alias("finished"), breached.cast("long").alias("breached")).alias("_best"))
    per_batch = candidates.groupBy("sys_id", "batch_no").agg(F.max("_best").alias("_best"))
    batches = Window.partitionBy("sys_id").orderBy("batch_no")  # one row per batch at most
    now = F.max("_best").over(batches.rowsBetween(Window.unboundedPreceding, 0))
    before = F.max("_best").over(batches.rowsBetween(Window.unboundedPreceding, -1))
    moves = per_batch.select("batch_no", now.alias("_now"), before.alias("_before")).select(
        "batch_no",
        F.col("_before").isNull().cast("long").alias("tickets"),
        (F.col("_now.finished") - F.coalesce("_before.finished", F.lit(0))).alias("finished"),
        (F.col("_now.breached") - F.coalesce("_before.breached", F.lit(0))).alias("breached"),
    )
    listed = delta.select(F.col("batch_no").cast("long").alias("batch_no")).distinct().unionByName(
        delta.sparkSession.range(1).select(F.col("id").alias("batch_no"))).distinct()
    changes = moves.groupBy("batch_no").agg(
        F.sum("tickets").alias("tickets"), F.sum("finished").alias("finished"),
        F.count_if(F.col("breached") > 0).alias("newly_breached"), F.count_if(F.col("breached") < 0).alias("cleared"),
    )
    so_far = Window.orderBy("batch_no")  # one row per batch
    total = lambda c: F.sum(F.coalesce(c, F.lit(0))).over(so_far).cast("long")
    gained, lost = F.coalesce("newly_breached", F.lit(0)), F.coalesce("cleared", F.lit(0))
    return listed.join(changes, "batch_no", "left").select(
        "batch_no", total(F.col("tickets")).alias("tickets"), total(F.col("finished")).alias("finished"),
        total(gained - lost).alias("breached"), gained.alias("newly_breached"), lost.alias("cleared"),
    ).select(
        "batch_no", "tickets", "finished", "breached",
        F.when(F.col("finished") > 0, pct_1dp(F.col("breached"), F.col("finished"))).alias("breach_rate_pct"), "newly_breached", "cleared",
    ).orderBy("batch_no")
