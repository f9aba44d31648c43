"""Ticket date handling.

Exported dates are text in several shapes.  Cleaning rewrites a few known
shapes to 'YYYY-MM-DD HH:MM:SS' and keeps the text; arithmetic parses the
cleaned text on use.  Parsing yields TIMESTAMP_NTZ values so that no session
time zone or clock change can shift a duration.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskpulse.config import RESOLVED_PLACEHOLDERS

# 'YYYY-MM-DD', optionally a space or 'T' and 'HH:MM', optional ':SS' with an
# optional fraction, then an optional 'Z' or '+HH:MM' / '-HH:MM', then trailing spaces.
TICKET_TIME = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[ T](\d{2}:\d{2})(?::(\d{2}(?:\.\d+)?))?(Z|[+-]\d{2}:\d{2})?)? *\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _rewrite_day_first(c: Column) -> Column:
    """'DD?MM?YYYY HH:MM' (any separators) to 'YYYY-MM-DD HH:MM:00'."""
    return F.concat(
        F.substring(c, 7, 4),
        F.lit("-"),
        F.substring(c, 4, 2),
        F.lit("-"),
        F.substring(c, 1, 2),
        F.lit(" "),
        F.substring(c, 12, 5),
        F.lit(":00"),
    )


def standardize_opened_text(c: Column | str) -> Column:
    """Opening date text to 'YYYY-MM-DD HH:MM:SS' by whole-value shape, untrimmed.

    'NNNN-NN-NN NN:NN:NN' is kept as is; 'NN/NN/NNNN NN:NN' is read day
    first; 'NNNN/NN/NN' gets dashes and midnight; anything else is NULL.
    N is any single character, so a well-shaped impossible date is kept.
    """
    c = _col(c)
    return (
        F.when(c.like("____-__-__ __:__:__"), c)
        .when(c.like("__/__/____ __:__"), _rewrite_day_first(c))
        .when(c.like("____/__/__"), F.concat(F.replace(c, F.lit("/"), F.lit("-")), F.lit(" 00:00:00")))
        .otherwise(F.lit(None).cast("string"))
    )


def standardize_resolved_text(c: Column | str, placeholders=RESOLVED_PLACEHOLDERS) -> Column:
    """Resolution date text: placeholders become NULL, 'NN-NN-NNNN NN:NN' is
    read day first, anything else is kept exactly as given.

    Placeholders are compared after trimming spaces and case-sensitively.
    """
    c = _col(c)
    return (
        F.when(c.isNull() | F.trim(c).isin(*placeholders), F.lit(None).cast("string"))
        .when(c.like("__-__-____ __:__"), _rewrite_day_first(c))
        .otherwise(c)
    )


def parse_ticket_time(c: Column | str) -> Column:
    """Parse cleaned date text to TIMESTAMP_NTZ, or NULL when it does not parse.

    Accepts the shapes in TICKET_TIME.  The calendar is checked (no 30
    February, hours 0-23).  An offset is subtracted, giving UTC wall time.
    """
    c = _col(c)
    matched = c.rlike(TICKET_TIME)
    day = F.regexp_extract(c, TICKET_TIME, 1)
    hm = F.regexp_extract(c, TICKET_TIME, 2)
    sec = F.regexp_extract(c, TICKET_TIME, 3)
    zone = F.regexp_extract(c, TICKET_TIME, 4)
    text = F.concat(
        day,
        F.lit(" "),
        F.when(hm == "", F.lit("00:00")).otherwise(hm),
        F.lit(":"),
        F.when(sec == "", F.lit("00")).otherwise(sec),
    )
    local = text.try_cast("timestamp_ntz")
    offset_minutes = F.when(
        zone.rlike(r"^[+-]"),
        (F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1)))
        * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int")),
    ).otherwise(F.lit(0))
    shifted = F.timestamp_add("MINUTE", -offset_minutes, local)
    # Most cleaned dates are exactly 'YYYY-MM-DD HH:MM:SS': one cheap test and a cast.
    exact = c.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z")
    return (
        F.when(exact, c.try_cast("timestamp_ntz"))
        .when(matched, shifted)
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


def elapsed_us(start: Column, end: Column) -> Column:
    """Microseconds from start to end (both TIMESTAMP_NTZ); NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", start, end)


def hours_from_us(us: Column) -> Column:
    """Microseconds to hours rounded to 2 decimals, halves away from zero.

    Integer arithmetic on the magnitude, so no floating-point tie is lost.
    """
    shifted = F.abs(us) + F.lit(18_000_000)
    hundredths = ((shifted - shifted % F.lit(36_000_000)) / F.lit(36_000_000)).cast("long")
    return (F.signum(us) * hundredths / F.lit(100.0)).cast("double")


def wall_micros(c: Column) -> Column:
    """Microseconds since 1970 of a TIMESTAMP_NTZ read as UTC, whatever the session time zone."""
    minutes = F.unix_date(c.cast("date")).cast("long") * 1440 + F.hour(c) * 60 + F.minute(c)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant (TIMESTAMP), whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour containing an instant, as an instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
