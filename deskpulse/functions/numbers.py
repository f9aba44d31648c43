"""Lenient number reading: the longest numeric prefix, as a database reads text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskpulse.functions.text import blank

# Optional sign, digits with an optional point and digits (or a point and digits),
# then an optional exponent, after leading white space.
DECIMAL_PREFIX = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"
# Optional sign and digits, after leading white space.
INTEGER_PREFIX = r"^\s*([+-]?\d+)"


def lenient_double(c: Column | str) -> Column:
    """NULL for NULL or spaces-only text; else the numeric prefix as a double, 0.0 without one.

    '12.5h' reads as 12.5, '3.5 hrs' as 3.5, 'N/A' and 'NaN' as 0.0.
    """
    c = F.col(c) if isinstance(c, str) else c
    prefix = F.regexp_extract(c, DECIMAL_PREFIX, 1)
    value = F.coalesce(prefix.try_cast("double"), F.lit(0.0))
    return F.when(blank(c), F.lit(None).cast("double")).otherwise(value)


def lenient_long(c: Column | str) -> Column:
    """0 for NULL or spaces-only text; else the integer prefix, 0 without one or on overflow.

    '2.7' reads as 2, ' 1' as 1, '-1' as -1, 'one' as 0.  Never NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    prefix = F.regexp_extract(c, INTEGER_PREFIX, 1)
    return F.when(blank(c), F.lit(0).cast("long")).otherwise(F.coalesce(prefix.try_cast("long"), F.lit(0).cast("long")))
