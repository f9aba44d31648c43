"""Column expressions shared by every operator.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from deskpulse.functions.dates import (
    elapsed_us,
    hours_from_us,
    parse_ticket_time,
    standardize_opened_text,
    standardize_resolved_text,
    utc_date,
    utc_hour_start,
)
from deskpulse.functions.metrics import (
    breach_count,
    exact_mean_1dp,
    is_finished,
    pct_1dp,
    pct_2dp,
)
from deskpulse.functions.numbers import lenient_double, lenient_long
from deskpulse.functions.text import blank, fold_lower, fold_upper, lookup_label, trim_to_null

__all__ = [
    "blank",
    "breach_count",
    "elapsed_us",
    "exact_mean_1dp",
    "fold_lower",
    "fold_upper",
    "hours_from_us",
    "is_finished",
    "lenient_double",
    "lenient_long",
    "lookup_label",
    "parse_ticket_time",
    "pct_1dp",
    "pct_2dp",
    "standardize_opened_text",
    "standardize_resolved_text",
    "trim_to_null",
    "utc_date",
    "utc_hour_start",
]
