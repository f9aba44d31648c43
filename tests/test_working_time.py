"""Working time equals a count of every minute on the local clocks."""

from __future__ import annotations

import datetime as dt
import random
from zoneinfo import ZoneInfo

from deskpulse.operators.working_time import breach_by_business_hours, with_working_time

CALENDAR = "calendar_id long, region string, time_zone string, weekday long, opens_min long, closes_min long"
# Berlin's clock goes back on 27 October 2024 and forward on 30 March 2025, both on Sundays.
HOURS = [
    *[("EU", "Europe/Berlin", d, 480, 720) for d in range(1, 6)], *[("EU", "Europe/Berlin", d, 690, 1020) for d in range(1, 5)],
    ("EU", "Europe/Berlin", 7, 95, 155), ("EU", "Europe/London", 7, 60, 130), ("EU", "Europe/Berlin", 6, 1380, 1440),
    *[("ROUND", "Asia/Kolkata", d, 0, 1440) for d in range(1, 8)], ("NZ", "Pacific/Auckland", 1, 540, 1020), ("SHUT", "UTC", 1, 600, 600),
]


def minutes_worked(region: str, start: dt.datetime, end: dt.datetime) -> int:
    if end < start:
        return -minutes_worked(region, end, start)
    total, at = 0, start
    while at < end:
        for own, zone, weekday, opens, closes in HOURS:
            local = at.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(zone))
            if own == region and local.isoweekday() == weekday and opens <= local.hour * 60 + local.minute < closes:
                total += 1
                break
        at += dt.timedelta(minutes=1)
    return total


def calendar(spark):
    return spark.createDataFrame([(i, *row) for i, row in enumerate(HOURS)], CALENDAR)


def test_every_minute(spark):
    draw = random.Random(5)
    rows = []
    for around in (dt.datetime(2024, 10, 27), dt.datetime(2025, 3, 30), dt.datetime(2024, 7, 3)):
        for region in ("EU", "EU", "ROUND", "NZ", "SHUT", "NOWHERE"):
            start = around + dt.timedelta(minutes=draw.randrange(-2000, 2000))
            rows.append((region, start, start + dt.timedelta(minutes=draw.randrange(-500, 4000))))
    rows += [("EU", dt.datetime(2024, 10, 27), dt.datetime(2024, 10, 27, 3)), (None, rows[0][1], rows[0][2]), ("EU", None, rows[0][2])]
    frame = spark.createDataFrame(rows, "region string, a timestamp_ntz, b timestamp_ntz")
    got = with_working_time(frame, calendar(spark), "region", "a", "b", "worked").collect()
    assert len(got) == len(rows)
    for r in got:
        want = None if None in (r.region, r.a, r.b) else minutes_worked(r.region, r.a, r.b) * 60_000_000
        assert r.worked == want, r


def test_report(spark):
    clean = spark.createDataFrame([
        # Friday noon to Monday: 0 and 24 hours of the calendar, 5 working hours at most.
        ("Desk", "Closed", "2024-07-05 10:00:00", "2024-07-08 08:00:00", 4, "Yes"),
        ("Desk", "Resolved", "2024-07-01 06:00:00", "2024-07-01 15:00:00", 8, "Yes"),
        ("Desk", "Resolved", "2024-07-01 06:00:00", "soon", 8, "No"),
        ("Desk", "New", "2024-07-01 06:00:00", "2024-07-01 15:00:00", 8, "Yes"),
        ("Unknown", "Closed", "2024-07-01 06:00:00", "2024-07-01 15:00:00", 8, "Yes"),
    ], "assignment_group string, state string, opened_at string, resolved_at string, sla_target_hrs long, sla_breached_recalc string")
    groups = spark.createDataFrame([(1, "Desk", "EU"), (2, "desk", "NZ")], "group_id long, group_name string, region string")
    got = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in breach_by_business_hours(clean, groups, calendar(spark)).collect()]
    first = minutes_worked("EU", dt.datetime(2024, 7, 5, 10), dt.datetime(2024, 7, 8, 8)) / 60
    assert got == [("Desk", "EU", 3, 2, round((first + 9) / 2, 9), 1 + (first > 4), 2, 50.0 * (1 + (first > 4))), ("Unknown", None, 1, 0, None, 0, 0, None)]


def test_no_tickets(spark):
    none = spark.createDataFrame([], "region string, a timestamp_ntz, b timestamp_ntz")
    assert with_working_time(none, calendar(spark), "region", "a", "b", "worked").collect() == []
