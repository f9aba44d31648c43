"""Report measures: breach counts, rates and means with exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskpulse.config import FINISHED_STATES


def is_finished(state: Column | str = "state") -> Column:
    """True for tickets whose clean state is Resolved or Closed."""
    state = F.col(state) if isinstance(state, str) else state
    return state.isin(*FINISHED_STATES)


def breach_count(flag: Column | str = "sla_breached_recalc", value: str = "Yes") -> Column:
    """Aggregate: rows whose flag equals value.  0 on empty groups."""
    flag = F.col(flag) if isinstance(flag, str) else flag
    return F.count_if(flag == F.lit(value)).cast("long")


def exact_div(num: Column, den: Column) -> Column:
    """Floor division of non-negative longs without a floating-point step."""
    safe = F.when(den > 0, den)
    return ((num - num % safe) / safe).cast("long")


def _pct(part: Column, whole: Column, decimals: int) -> Column:
    """100 * part / whole rounded half away from zero, in integer arithmetic.

    part and whole are non-negative counts; NULL when whole is 0.
    """
    scale = 10**decimals
    num = F.lit(200 * scale) * part.cast("long") + whole.cast("long")
    den = F.lit(2) * whole.cast("long")
    units = exact_div(num, den)
    return F.when(whole > 0, units / F.lit(float(scale))).cast("double")


def pct_1dp(part: Column, whole: Column) -> Column:
    """Percentage rounded to 1 decimal, halves away from zero."""
    return _pct(part, whole, 1)


def pct_2dp(part: Column, whole: Column) -> Column:
    """Percentage rounded to 2 decimals, halves away from zero."""
    return _pct(part, whole, 2)


def exact_mean_1dp(c: Column | str) -> Column:
    """Aggregate: mean of non-NULL values rounded to 1 decimal, halves away from zero.

    The sum is taken in decimal so that it does not depend on the order in
    which partitions are combined; a value too large for the decimal falls
    back to a floating-point mean.
    """
    c = F.col(c) if isinstance(c, str) else c
    as_dec = c.try_cast("decimal(38,8)")
    dec_mean = F.round(F.try_avg(as_dec), 1).cast("double")
    lost = F.count_if(c.isNotNull() & as_dec.isNull())
    return F.when(lost > 0, F.round(F.avg(c), 1)).otherwise(dec_mean)
