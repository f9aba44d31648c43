"""Profiling audits of the raw export and of the clean table.

Each audit is a single aggregation: partial aggregates on every partition,
then one small exchange, so none of them moves whole rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.config import FINISHED_STATES, PROFILE_PLACEHOLDERS, UNKNOWN
from deskpulse.functions import blank, fold_lower

# Raw column audited by each blank-count output column.
BLANK_AUDIT_COLUMNS = (
    ("null_sys_id", "sys_id"),
    ("null_priority", "priority"),
    ("null_state", "state"),
    ("null_category", "category"),
    ("null_resolved_at", "resolved_at"),
    ("null_sla_breached", "sla_breached"),
    ("null_assignment_group", "assignment_group"),
    ("null_resolution_hrs", "resolution_time_hrs"),
)

# Labels of the opening date shapes, in test order; '_' is any one character.
# The third shape carries a space before its second slash, as the audit has always
# reported it, so real 'YYYY/MM/DD' values fall under 'OTHER / UNKNOWN'.
DATE_SHAPES = (
    ("____-__-__ __:__:__", "YYYY-MM-DD HH:MM:SS"),
    ("__/__/____ __:__", "DD/MM/YYYY HH:MM"),
    ("____/__ /__", "YYYY/MM/DD"),
)
OTHER_SHAPE = "OTHER / UNKNOWN"


def _rows(name: str) -> F.Column:
    return F.count(F.lit(1)).cast("long").alias(name)


def row_count(raw: DataFrame) -> DataFrame:
    """One row: total_rows_loaded."""
    return raw.agg(_rows("total_rows_loaded"))


def key_uniqueness(raw: DataFrame, key: str = "sys_id") -> DataFrame:
    """One row: total_rows, unique_sys_ids (exact, NULL excluded), duplicate_sys_ids."""
    out = raw.agg(_rows("total_rows"), _unique_keys(key))
    return _with_duplicates(out)


def _unique_keys(key: str) -> F.Column:
    return F.count_distinct(F.col(key)).cast("long").alias("unique_sys_ids")


def _with_duplicates(counts: DataFrame) -> DataFrame:
    return counts.withColumn("duplicate_sys_ids", (F.col("total_rows") - F.col("unique_sys_ids")).cast("long"))


def blank_audit(raw: DataFrame, columns: Sequence[tuple[str, str]] = BLANK_AUDIT_COLUMNS) -> DataFrame:
    """One row: per audited column, rows that are NULL or only spaces.  NULLs on empty input."""
    return raw.agg(*_blank_counts(columns))


def _blank_counts(columns: Sequence[tuple[str, str]]) -> list[F.Column]:
    return [F.sum(F.when(blank(src), 1).otherwise(0)).cast("long").alias(name) for name, src in columns]


def value_frequencies(raw: DataFrame, column: str) -> DataFrame:
    """Rows per exact value of `column` (NULL is a group), most frequent first,
    then by value ascending with NULL first."""
    return (
        raw.groupBy(column)
        .agg(_rows("count"))
        .orderBy(F.col("count").desc(), F.col(column).asc_nulls_first())
    )


def priority_frequencies(raw: DataFrame) -> DataFrame:
    return value_frequencies(raw, "priority")


def state_frequencies(raw: DataFrame) -> DataFrame:
    return value_frequencies(raw, "state")


def category_frequencies(raw: DataFrame) -> DataFrame:
    return value_frequencies(raw, "category")


def sla_flag_frequencies(raw: DataFrame) -> DataFrame:
    return value_frequencies(raw, "sla_breached")


def resolved_missing_date(raw: DataFrame) -> DataFrame:
    """One row: finished raw rows whose resolution date is blank or a placeholder."""
    return raw.agg(_missing_dates())


def _missing_dates() -> F.Column:
    finished = fold_lower("state").isin("resolved", "closed")
    missing = blank("resolved_at") | fold_lower("resolved_at").isin(*PROFILE_PLACEHOLDERS)
    return F.count_if(finished & missing).cast("long").alias("resolved_missing_date")


def date_shape(c: str, shapes=DATE_SHAPES) -> F.Column:
    """Label of the whole-value shape of a date text; OTHER / UNKNOWN otherwise."""
    col = F.col(c)
    expr = None
    for pattern, label in shapes:
        expr = F.when(col.like(pattern), F.lit(label)) if expr is None else expr.when(col.like(pattern), F.lit(label))
    return expr.otherwise(F.lit(OTHER_SHAPE))


def date_format_profile(raw: DataFrame, column: str = "opened_at") -> DataFrame:
    """Rows per opening date shape, most frequent first, then label ascending."""
    return (
        raw.groupBy(date_shape(column).alias("date_format"))
        .agg(_rows("count"))
        .orderBy(F.col("count").desc(), F.col("date_format").asc())
    )


def audit_counts(raw: DataFrame) -> DataFrame:
    """One row with the counts behind all one-row audits, from a single scan."""
    return raw.agg(_rows("total_rows"), _unique_keys("sys_id"), *_blank_counts(BLANK_AUDIT_COLUMNS), _missing_dates())


def audit_frequencies(raw: DataFrame) -> DataFrame:
    """Rows per field and value behind all frequency audits, from a single scan."""
    values = {c: F.col(c) for c in ("priority", "state", "category", "sla_breached")} | {"date_format": date_shape("opened_at")}
    pairs = raw.select(F.inline(F.array(*[F.struct(F.lit(f).alias("field"), v.alias("value")) for f, v in values.items()])))
    return pairs.groupBy("field", "value").agg(_rows("count"))


def audits_from(counts: DataFrame, frequencies: DataFrame) -> dict[str, DataFrame]:
    """The nine audits of the raw export by name, in run order, from what `audit_counts` and `audit_frequencies` return."""

    def ranked(field: str) -> DataFrame:
        rows = frequencies.filter(F.col("field") == field).select(F.col("value").alias(field), "count")
        return rows.orderBy(F.col("count").desc(), F.col(field).asc_nulls_first())

    return {
        "row_count": counts.select(F.col("total_rows").alias("total_rows_loaded")),
        "key_uniqueness": _with_duplicates(counts.select("total_rows", "unique_sys_ids")),
        "blank_audit": counts.select(*[name for name, _ in BLANK_AUDIT_COLUMNS]),
        "priority_frequencies": ranked("priority"),
        "state_frequencies": ranked("state"),
        "category_frequencies": ranked("category"),
        "resolved_missing_date": counts.select("resolved_missing_date"),
        "date_format_profile": ranked("date_format"),
        "sla_flag_frequencies": ranked("sla_breached"),
    }


def column_profile(raw: DataFrame) -> DataFrame:
    """One row per column: nulls, blanks (white space only), exact distinct values, longest value.

    The table is unpivoted into (column, value) pairs so one aggregation covers
    every column; distinct counting then shuffles on (column, value).
    """
    names = raw.columns
    as_text = raw.select(*[F.col(c).cast("string").alias(c) for c in names])
    long_form = as_text.unpivot([], names, "column_name", "value")
    per_value = long_form.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    out = per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).cast("long").alias("nulls"),
        F.sum(F.when(F.col("value").isNotNull() & (F.regexp_replace("value", r"\s", "") == ""), F.col("_n")).otherwise(0))
        .cast("long")
        .alias("blanks"),
        F.count("value").cast("long").alias("distinct_values"),
        F.max(F.char_length("value")).cast("long").alias("max_length"),
    )
    order = F.array_position(F.array(*[F.lit(c) for c in names]), F.col("column_name"))
    return out.orderBy(order).select("column_name", "nulls", "blanks", "distinct_values", "max_length")


def verify_clean(clean: DataFrame) -> DataFrame:
    """One row: clean rows, residual Unknown labels, finished tickets with no resolution date."""
    return clean.agg(
        F.count(F.lit(1)).cast("long").alias("total_clean_rows"),
        F.count_if(F.col("priority") == UNKNOWN).cast("long").alias("unknown_priority"),
        F.count_if(F.col("state") == UNKNOWN).cast("long").alias("unknown_state"),
        F.count_if(F.col("category") == UNKNOWN).cast("long").alias("unknown_category"),
        F.count_if(F.col("resolved_at").isNull() & F.col("state").isin(*FINISHED_STATES))
        .cast("long")
        .alias("resolved_missing_date"),
    )
