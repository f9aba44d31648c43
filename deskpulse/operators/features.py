"""What was known about a ticket's team and requester at the moment it was opened."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskpulse.config import DEFAULT_CONFIG, CleaningConfig
from deskpulse.functions import is_finished, parse_ticket_time
from deskpulse.functions.dates import wall_micros
from deskpulse.operators.cleaning import first_copies, normalize_fields, recalc_sla

DAY = 86_400_000_000


def totals_before(moments: DataFrame, changes: DataFrame, key: str, measures: list[str]) -> DataFrame:
    """Add to `moments` (`key`, `at` in microseconds) the sums of each measure over the key's changes strictly before `at`.

    Sums run within each day and then over days, so a key with many rows is
    shared out among tasks.
    """
    none = [F.lit(0).cast("long").alias(m) for m in measures]
    summed = changes.groupBy(key, "at").agg(*[F.sum(m).cast("long").alias(m) for m in measures])
    rows = summed.withColumn("_moment", F.lit(None).cast(moments.select(F.struct("*")).schema[0].dataType)).unionByName(
        moments.select(key, "at", *none, F.struct("*").alias("_moment"))
    ).withColumn("_day", F.floor(F.col("at") / DAY))
    earlier = Window.partitionBy(key, "_day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    within = rows.select(key, "_day", "_moment", *[F.coalesce(F.sum(m).over(earlier), F.lit(0)).alias(m) for m in measures])
    days = rows.groupBy(key, "_day").agg(*[F.sum(m).alias(m) for m in measures])
    past = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)  # one row per day
    days = days.select(key, "_day", *[F.coalesce(F.sum(m).over(past), F.lit(0)).alias(f"_{m}") for m in measures])
    return within.filter(F.col("_moment").isNotNull()).join(days, [key, "_day"]).select(
        "_moment.*", *[(F.col(m) + F.col(f"_{m}")).cast("long").alias(m) for m in measures]
    )


def _changes(tickets: DataFrame, key: str, at: Column, measures: list[str], **counted: Column) -> DataFrame:
    """One change per ticket at time `at`: the given measures, 0 for the others."""
    columns = [counted.get(m, F.lit(0)).cast("long").alias(m) for m in measures]
    return tickets.select(key, at.alias("at"), *columns).filter(F.col("at").isNotNull())


def risk_features_at_opening(export: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per ticket with a readable opening time: its team's open tickets and record of 28 days, its requester's tickets of 90 days.

    Everything is a count of changes before the opening time: a ticket joins
    its team's open ones when opened, leaves them when resolved, and leaves
    the record 28 days later, but never before it was opened itself.  So no
    later ticket can change a row.
    """
    requester = F.when(F.trim("opened_by") != "", F.col("opened_by"))
    tickets = first_copies(export).withColumn("_requester", requester).transform(normalize_fields, config).transform(recalc_sla, config)
    tickets = tickets.select(
        "sys_id", "assignment_group", "_requester", parse_ticket_time("opened_at").alias("_opened"),
        wall_micros(parse_ticket_time("resolved_at")).alias("_resolved"),
        is_finished().alias("_done"), (F.col("sla_breached_recalc") == "Yes").alias("_breached"),
    ).withColumn("at", wall_micros(F.col("_opened"))).filter(F.col("at").isNotNull())
    opened, resolved = F.col("at"), F.col("_resolved")

    measures = ["team_open", "team_resolved_28d", "_breached_28d"]
    breached = F.coalesce(F.col("_breached"), F.lit(False)).cast("long")
    solved = tickets.filter(resolved.isNotNull())
    waiting = tickets.filter(resolved.isNotNull() | ~F.coalesce("_done", F.lit(False)))
    team = [
        _changes(waiting, "assignment_group", opened, measures, team_open=F.lit(1)),
        _changes(solved, "assignment_group", F.greatest(opened, resolved), measures,
                 team_open=F.lit(-1), team_resolved_28d=F.lit(1), _breached_28d=breached),
        _changes(solved, "assignment_group", F.greatest(opened, resolved + 28 * DAY), measures,
                 team_resolved_28d=F.lit(-1), _breached_28d=-breached),
    ]
    known = tickets.select("sys_id", "assignment_group", "_requester", "at")
    known = totals_before(known, reduce(DataFrame.unionByName, team), "assignment_group", measures)

    asked = ["requester_opened_90d"]
    named = tickets.filter(F.col("_requester").isNotNull())
    requests = _changes(named, "_requester", opened, asked, requester_opened_90d=F.lit(1)).unionByName(
        _changes(named, "_requester", opened + 90 * DAY, asked, requester_opened_90d=F.lit(-1)))
    with_requester = totals_before(known.filter(F.col("_requester").isNotNull()), requests, "_requester", asked)
    without = known.filter(F.col("_requester").isNull()).withColumn(asked[0], F.lit(None).cast("long"))
    return with_requester.unionByName(without).select(
        "sys_id", F.timestamp_micros("at").alias("opened_at"), "team_open", "team_resolved_28d",
        F.when(F.col("team_resolved_28d") > 0, F.col("_breached_28d") / F.col("team_resolved_28d")).alias("team_breach_rate_28d"),
        "requester_opened_90d",
    )
