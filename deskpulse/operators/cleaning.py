"""Cleaning: blank keys, first copy per key, standard dates and labels, recomputed SLA.

Every step is a narrow projection except `dedup_keep_first`, which is the
only shuffle of whole rows in the clean build.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskpulse.config import CLEAN_COLUMNS, DEFAULT_CONFIG, UNKNOWN, CleaningConfig
from deskpulse.functions import (
    blank,
    elapsed_us,
    fold_lower,
    fold_upper,
    hours_from_us,
    lenient_double,
    lenient_long,
    lookup_label,
    parse_ticket_time,
    standardize_opened_text,
    standardize_resolved_text,
    trim_to_null,
)


def drop_blank_keys(df: DataFrame, key: str = "sys_id") -> DataFrame:
    """Remove rows whose key is NULL or only spaces.  Keys are not changed.

    Run before deduplication so the blank spellings, the likeliest hot key,
    never reach the shuffle.
    """
    return df.filter(~blank(key))


def dedup_keep_first(df: DataFrame, key: str = "sys_id", order: str = "load_seq") -> DataFrame:
    """Keep, for each exact key, the whole row with the smallest `order`.

    Keys compare exactly (case and spaces count).  `row_number() == 1` lets
    Spark insert a per-partition group limit before the shuffle, so even a key
    repeated in a third of all rows sends at most one row per map task.
    The result does not depend on input order or partitioning because
    `order` is unique per row.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).asc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def first_copies(raw: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """drop_blank_keys then dedup_keep_first."""
    return dedup_keep_first(drop_blank_keys(raw, config.key), config.key, config.order)


def standardize_opened_at(df: DataFrame) -> DataFrame:
    """Rewrite `opened_at` to 'YYYY-MM-DD HH:MM:SS' where its shape is known, else NULL."""
    return df.withColumn("opened_at", standardize_opened_text("opened_at"))


def standardize_resolved_at(df: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Placeholders to NULL, dashed day-first dates to ISO, other text kept."""
    return df.withColumn("resolved_at", standardize_resolved_text("resolved_at", config.placeholders))


def normalize_priority(df: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Priority spelling (trimmed, upper-cased) to its label, else 'Unknown'."""
    return df.withColumn("priority", lookup_label(fold_upper("priority"), config.priority_vocab, UNKNOWN))


def normalize_state(df: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """State spelling (trimmed, lower-cased) to its label, else 'Unknown'."""
    return df.withColumn("state", lookup_label(fold_lower("state"), config.state_vocab, UNKNOWN))


def normalize_category(df: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Category spelling (trimmed, lower-cased) to its label, else 'Unknown'."""
    return df.withColumn("category", lookup_label(fold_lower("category"), config.category_vocab, UNKNOWN))


def normalize_assignment_group(df: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Team spelling (trimmed, lower-cased) to its label, else 'Unknown'."""
    return df.withColumn(
        "assignment_group", lookup_label(fold_lower("assignment_group"), config.team_vocab, UNKNOWN)
    )


def normalize_sla_flag(df: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Source breach flag to 'Yes', 'No' or NULL."""
    return df.withColumn("sla_breached", lookup_label(fold_upper("sla_breached"), config.sla_flag_vocab, None))


def trim_text_fields(df: DataFrame, cols: Iterable[str] = ("assigned_to", "location", "short_description")) -> DataFrame:
    """Trim spaces from free-text fields; empty text becomes NULL."""
    return df.withColumns({c: trim_to_null(c) for c in cols})


def parse_resolution_hours(df: DataFrame) -> DataFrame:
    """Source hours text to a double, leniently (numeric prefix)."""
    return df.withColumn("resolution_time_hrs", lenient_double("resolution_time_hrs"))


def parse_reopen_count(df: DataFrame) -> DataFrame:
    """Reopen count text to a BIGINT, leniently; missing is 0."""
    return df.withColumn("reopen_count", lenient_long("reopen_count"))


def with_sla_target(df: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Target hours from the clean priority label; other labels get the default."""
    expr = F.lit(config.default_target).cast("long")
    for label, hours in reversed(list(config.targets.items())):
        expr = F.when(F.col("priority") == F.lit(label), F.lit(hours).cast("long")).otherwise(expr)
    return df.withColumn("sla_target_hrs", expr)


def with_elapsed(df: DataFrame) -> DataFrame:
    """Add `_elapsed_us` from the cleaned date texts, parsing each once.

    NULL when either text is NULL or does not parse.
    """
    return df.withColumn(
        "_elapsed_us", elapsed_us(parse_ticket_time("opened_at"), parse_ticket_time("resolved_at"))
    )


def with_resolution_hours(df: DataFrame) -> DataFrame:
    """calc_resolution_hrs: with both date texts present, the elapsed hours to
    2 decimals (NULL if either does not parse); otherwise the source hours."""
    both = F.col("opened_at").isNotNull() & F.col("resolved_at").isNotNull()
    return df.withColumn(
        "calc_resolution_hrs",
        F.when(both, hours_from_us(F.col("_elapsed_us"))).otherwise(F.col("resolution_time_hrs")),
    )


def with_breach_flag(df: DataFrame) -> DataFrame:
    """sla_breached_recalc: with both date texts present, 'Yes' when the unrounded
    elapsed time is strictly over target (unparseable counts as 'No');
    otherwise the normalised source flag."""
    both = F.col("opened_at").isNotNull() & F.col("resolved_at").isNotNull()
    over = F.col("_elapsed_us") > F.col("sla_target_hrs") * F.lit(3_600_000_000)
    return df.withColumn(
        "sla_breached_recalc",
        F.when(both, F.when(over, F.lit("Yes")).otherwise(F.lit("No"))).otherwise(F.col("sla_breached")),
    )


def normalize_fields(df: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """All per-row rewrites of the first copies, as one projection."""
    return (
        df.transform(standardize_opened_at)
        .transform(standardize_resolved_at, config)
        .transform(normalize_priority, config)
        .transform(normalize_state, config)
        .transform(normalize_category, config)
        .transform(normalize_assignment_group, config)
        .transform(trim_text_fields)
        .transform(parse_resolution_hours)
        .transform(normalize_sla_flag, config)
        .transform(parse_reopen_count)
    )


def recalc_sla(df: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Target hours, recomputed resolution hours and recomputed breach flag."""
    return (
        df.transform(with_sla_target, config)
        .transform(with_elapsed)
        .transform(with_resolution_hours)
        .transform(with_breach_flag)
        .drop("_elapsed_us")
    )


def clean_incidents(raw: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """The clean ticket table: one row per exact non-blank key, from its first copy.

    Columns are pruned to what the clean table keeps before the shuffle, so
    the five dropped text columns never cross the network.
    """
    needed = [c for c in raw.columns if c in set(CLEAN_COLUMNS) | {config.order}]
    firsts = first_copies(raw.select(*needed), config)
    return firsts.transform(normalize_fields, config).transform(recalc_sla, config).select(*CLEAN_COLUMNS)
