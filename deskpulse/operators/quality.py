"""Quarantine of export rows that cleaning drops or cannot read fully."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.config import DEFAULT_CONFIG, UNKNOWN, CleaningConfig
from deskpulse.functions import (
    blank,
    fold_lower,
    fold_upper,
    lookup_label,
    parse_ticket_time,
    standardize_opened_text,
    standardize_resolved_text,
)

REASONS = ("blank_key", "duplicate", "bad_opened_at", "bad_resolved_at", "unknown_label")


def reject_reasons(raw: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every export row with `reason`: the first rule it breaks, or NULL when it is clean.

    Blank keys are split off first.  A row is a later copy when its order
    value is above its key's minimum, found by an aggregation (partial per
    task) and joined back, so a key repeated in a third of all rows is never
    ordered in one task.
    """
    key, order = config.key, config.order
    blanks = raw.filter(blank(key)).withColumn("reason", F.lit("blank_key"))
    keyed = raw.filter(~blank(key))
    firsts = keyed.groupBy(key).agg(F.min(order).alias("_first"))
    keyed = keyed.join(firsts, key).withColumn("_rn", F.when(F.col(order) == F.col("_first"), 1).otherwise(2)).drop(
        "_first"
    )
    opened = standardize_opened_text("opened_at")
    resolved = standardize_resolved_text("resolved_at", config.placeholders)
    unknown = (
        (lookup_label(fold_upper("priority"), config.priority_vocab, UNKNOWN) == UNKNOWN)
        | (lookup_label(fold_lower("state"), config.state_vocab, UNKNOWN) == UNKNOWN)
        | (lookup_label(fold_lower("category"), config.category_vocab, UNKNOWN) == UNKNOWN)
    )
    reason = (
        F.when(F.col("_rn") > 1, F.lit("duplicate"))
        .when(opened.isNull(), F.lit("bad_opened_at"))
        .when(resolved.isNotNull() & parse_ticket_time(resolved).isNull(), F.lit("bad_resolved_at"))
        .when(unknown, F.lit("unknown_label"))
    )
    keyed = keyed.withColumn("reason", reason).drop("_rn")
    return blanks.unionByName(keyed)


def quarantine_rejects(raw: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows with a reject reason: load_seq, sys_id, reason."""
    return reject_reasons(raw.select("sys_id", "opened_at", "resolved_at", "priority", "state", "category",
                                     config.order), config).filter(F.col("reason").isNotNull()).select(
        "load_seq", "sys_id", "reason"
    )


def reason_counts(quarantine: DataFrame) -> DataFrame:
    """Rows per reject reason."""
    return quarantine.groupBy("reason").agg(F.count(F.lit(1)).cast("long").alias("rows")).orderBy("reason")
