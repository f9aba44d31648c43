"""Working time between two instants, by the working hours of support regions.

Hours are given per weekday on a local clock.  They are turned into spans of
UTC time, cut at UTC midnight, and summed up day by day.  How long a region has
worked until some instant is then the sum before its day plus a look into that
day's spans, so a ticket of any length costs two lookups.  The table of days
grows with the time the tickets cover, not with their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.dates import parse_ticket_time, wall_micros
from deskpulse.operators.reports import finished

MINUTE = 60_000_000
QUARTER = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MOST_OFFSET = 15 * HOUR  # no local clock is further from UTC


def _utc_offset(at: Column, zone: Column) -> Column:
    """Microseconds by which the local clock is ahead of UTC at an instant."""
    return F.unix_micros(F.from_utc_timestamp(F.timestamp_micros(at), zone)) - at


def _utc_spans(opens: Column, closes: Column, zone: Column) -> Column:
    """UTC spans during which the local clock shows `opens` up to `closes`, all in microseconds.

    A clock change can shorten, lengthen or split a span.  Around one, each
    quarter of an hour is looked at by itself, as clocks change between two.
    """
    before, after = _utc_offset(opens - DAY, zone), _utc_offset(closes + DAY, zone)
    span = lambda start, end: F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))
    quarters = F.sequence(F.floor((opens - MOST_OFFSET) / QUARTER) * QUARTER, closes + MOST_OFFSET, F.lit(QUARTER))
    cut = F.transform(quarters, lambda q: span(
        F.greatest(q, opens - _utc_offset(q, zone)), F.least(q + QUARTER, closes - _utc_offset(q, zone))
    ))
    return F.when(before == after, F.array(span(opens - before, closes - before))).otherwise(
        F.filter(cut, lambda s: s["start"] < s["end"])
    )


def working_days(calendar: DataFrame, first: Column, last: Column) -> DataFrame:
    """One row per region of `calendar` and UTC day from `first` to `last` (days since 1970).

    `worked` is the working time since the first day, `spans` the day's own
    spans, without overlaps.
    """
    hours = calendar.select("region", "time_zone", "weekday", "opens_min", "closes_min", F.explode(
        F.sequence(first - 1, last + 1)).alias("date")).filter(F.pmod(F.col("date") + 3, F.lit(7)) + 1 == F.col("weekday"))
    local = lambda minute: F.col("date") * F.lit(DAY) + F.col(minute) * F.lit(MINUTE)
    spans = hours.filter("opens_min < closes_min").select(
        "region", F.inline(_utc_spans(local("opens_min"), local("closes_min"), F.col("time_zone")))
    )
    day_of = lambda at: F.floor(at / F.lit(DAY)).cast("long")
    by_day = spans.select("region", "start", "end", F.explode(F.sequence(day_of(F.col("start")), day_of(F.col("end") - 1))).alias("day"))
    by_day = by_day.select("region", "day", F.greatest("start", F.col("day") * DAY).alias("start"),
                           F.least("end", (F.col("day") + 1) * DAY).alias("end"))
    earlier = Window.partitionBy("region", "day").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    apart = by_day.withColumn("start", F.greatest("start", F.max("end").over(earlier))).filter("start < end")
    sums = apart.groupBy("region", "day").agg(
        F.collect_list(F.struct("start", "end")).alias("spans"), F.sum(F.col("end") - F.col("start")).alias("_own")
    )
    every_day = calendar.select("region", first.alias("_first"), last.alias("_last")).distinct().select(
        "region", F.explode(F.sequence("_first", "_last")).alias("day"))
    so_far = Window.partitionBy("region").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return every_day.join(sums, ["region", "day"], "left").select(
        "region", "day", F.coalesce(F.sum("_own").over(so_far), F.lit(0)).alias("worked"), "spans"
    )


def _worked_until(at: Column, worked: Column, spans: Column) -> Column:
    inside = F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + F.greatest(F.lit(0), F.least(at, s["end"]) - s["start"]))
    return F.coalesce(worked, F.lit(0)) + F.coalesce(inside, F.lit(0))


def with_working_time(rows: DataFrame, calendar: DataFrame, region: str, start: str, end: str, name: str) -> DataFrame:
    """Add `name`: microseconds of working time of the row's region from `start` to `end` (TIMESTAMP_NTZ in UTC).

    Negative if `end` is earlier, 0 for a region without working hours, NULL
    if the region or an instant is.
    """
    timed = rows.withColumns({"_from": wall_micros(F.col(start)), "_to": wall_micros(F.col(end))}).withColumns(
        {"_from_day": F.floor(F.col("_from") / F.lit(DAY)).cast("long"), "_to_day": F.floor(F.col("_to") / F.lit(DAY)).cast("long")}
    )
    known = timed.filter(F.col(region).isNotNull() & F.col("_from").isNotNull() & F.col("_to").isNotNull())
    first = known.select(F.min(F.least("_from_day", "_to_day"))).scalar()
    last = known.select(F.max(F.greatest("_from_day", "_to_day"))).scalar()
    bounded = calendar.withColumns({"_first": first, "_last": last})
    days = working_days(bounded, F.col("_first"), F.col("_last"))
    for side in ("_from", "_to"):
        own = days.select(F.col("region").alias("_region"), F.col("day").alias("_day"), F.col("worked").alias(f"{side}_worked"),
                          F.col("spans").alias(f"{side}_spans"))
        timed = timed.join(own, (F.col(region) == F.col("_region")) & (F.col(f"{side}_day") == F.col("_day")), "left").drop("_region", "_day")
    until = lambda side: _worked_until(F.col(side), F.col(f"{side}_worked"), F.col(f"{side}_spans"))
    worked = F.when(F.col(region).isNotNull() & F.col("_from").isNotNull() & F.col("_to").isNotNull(), until("_to") - until("_from"))
    return timed.withColumn(name, worked).select(*rows.columns, name)


def breach_by_business_hours(clean: DataFrame, groups: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per team: resolution time and SLA breaches in its region's working hours, next to breaches by the calendar."""
    regions = groups.groupBy("group_name").agg(F.min_by("region", "group_id").alias("region"))
    tickets = finished(clean).select(
        "assignment_group", "sla_target_hrs", "sla_breached_recalc", parse_ticket_time("opened_at").alias("_opened"),
        parse_ticket_time("resolved_at").alias("_resolved"),
    ).join(regions, F.col("assignment_group") == F.col("group_name"), "left")
    timed = with_working_time(tickets, calendar, "region", "_opened", "_resolved", "_worked")
    worked = F.col("_worked")
    out = timed.groupBy("assignment_group").agg(
        F.min("region").alias("region"),
        F.count(F.lit(1)).cast("long").alias("total_incidents"),
        F.count(worked).cast("long").alias("measured"),
        (F.sum(worked) / F.count(worked) / F.lit(float(HOUR))).alias("avg_business_hrs"),
        F.count_if(worked > F.col("sla_target_hrs") * F.lit(HOUR)).cast("long").alias("business_breached"),
        F.count_if(worked.isNotNull() & (F.col("sla_breached_recalc") == "Yes")).cast("long").alias("calendar_breached"),
    )
    rate = F.when(F.col("measured") > 0, F.col("business_breached") * 100.0 / F.col("measured"))
    return out.withColumn("business_breach_rate_pct", rate).orderBy("assignment_group")
