"""Reports that look behind the breach rate: how long tickets stay unresolved, what moved the rate, and repaired dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskpulse.functions import parse_ticket_time
from deskpulse.functions.dates import wall_micros
from deskpulse.operators.audit import MICROS_PER_HOUR, state_events
from deskpulse.operators.reports import finished


def _marks(events: DataFrame) -> DataFrame:
    """Per ticket with state events: the times of its first state event and its first resolution."""
    resolved = F.when(F.col("new_value") == "Resolved", F.col("changed_at"))
    return state_events(events).groupBy("sys_id").agg(F.min("changed_at").alias("_first"), F.min(resolved).alias("_resolved"))


def unresolved_share_by_age(events: DataFrame, clean: DataFrame) -> DataFrame:
    """Per priority and age in hours: tickets still unresolved before it, those resolved in it, and the share left after it.

    Tickets without a resolution count up to the end of the audit trail, so
    the share (a Kaplan-Meier estimate) isn't skewed towards quick ones.
    """
    end = events.agg(F.max(F.unix_micros("changed_at"))).first()[0]
    tickets = _marks(events).join(clean.select("sys_id", "priority"), "sys_id")
    age = F.coalesce(F.unix_micros("_resolved"), F.lit(end).cast("long")) - F.unix_micros("_first")
    hour = F.greatest(F.lit(1), F.ceil(age / F.lit(MICROS_PER_HOUR))).cast("long")
    per_hour = tickets.groupBy("priority", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("_tickets"), F.count("_resolved").cast("long").alias("resolved")
    )
    # One row per hour and priority is left, however many tickets there are.
    by_hour = Window.partitionBy("priority").orderBy("hour")
    curve = per_hour.withColumn(
        "at_risk", F.sum("_tickets").over(by_hour.rowsBetween(0, Window.unboundedFollowing)).cast("long")
    ).filter("resolved > 0")
    left = F.product(F.lit(1.0) - F.col("resolved") / F.col("at_risk")).over(by_hour.rowsBetween(Window.unboundedPreceding, 0))
    return curve.select("priority", "hour", "at_risk", "resolved", left.alias("unresolved_share")).orderBy("priority", "hour")


def repair_missing_dates(clean: DataFrame, events: DataFrame) -> DataFrame:
    """Finished tickets with the dates they lack taken from the audit trail, and their breach judged anew."""

    def repaired(exported: str, audited: str, name: str) -> list[Column]:
        source = F.when(F.col(exported).isNotNull(), "export").when(F.col(audited).isNotNull(), "audit")
        return [F.coalesce(exported, audited).alias(f"{name}_at"), source.alias(f"{name}_from")]

    times = {c: F.timestamp_micros(wall_micros(parse_ticket_time(c))) for c in ("opened_at", "resolved_at")}
    tickets = finished(clean).select(
        "sys_id", times["opened_at"].alias("_o"), times["resolved_at"].alias("_r"), "sla_target_hrs", "sla_breached",
        F.col("sla_breached_recalc").alias("breached_before"),
    )
    dated = tickets.join(_marks(events), "sys_id", "left").select(
        "sys_id", *repaired("_o", "_first", "opened"), *repaired("_r", "_resolved", "resolved"),
        "sla_target_hrs", "sla_breached", "breached_before",
    )
    over = F.unix_micros("resolved_at") - F.unix_micros("opened_at") > F.col("sla_target_hrs") * F.lit(MICROS_PER_HOUR)
    return dated.select(
        "sys_id", "opened_at", "opened_from", "resolved_at", "resolved_from",
        F.when(over, "Yes").when(~over, "No").otherwise(F.col("sla_breached")).alias("breached"), "breached_before",
    )


def breach_rate_change_drivers(clean: DataFrame) -> DataFrame:
    """Per month, team and priority: its part in the change of the breach rate since the month before.

    rate_effect comes from its own breach rate, mix_effect from its share of
    the tickets, both in percentage points; a month's effects add up to the
    whole change.
    """
    opened = parse_ticket_time("opened_at")
    tickets = finished(clean).select(
        opened.cast("string").substr(1, 7).alias("month"), "assignment_group", "priority",
        F.coalesce(F.col("sla_breached_recalc") == "Yes", F.lit(False)).cast("long").alias("_breach"),
    ).filter(F.col("month").isNotNull())
    segment = ["assignment_group", "priority"]
    counts = tickets.groupBy("month", *segment).agg(F.count(F.lit(1)).alias("n"), F.sum("_breach").alias("b"))
    months = counts.groupBy("month").agg(F.sum("n").alias("all"), F.sum("b").alias("bad"))
    in_order = Window.orderBy("month")  # one row per month
    months = months.select(
        "month", F.lead("month").over(in_order).alias("_next"), F.col("all").alias("all1"), F.col("bad").alias("bad1"),
        F.lag("all").over(in_order).alias("all0"), F.lag("bad").over(in_order).alias("bad0"),
    )
    none = F.lit(0).cast("long")
    now = counts.select("month", *segment, F.col("n").alias("n1"), F.col("b").alias("b1"), none.alias("n0"), none.alias("b0"))
    before = counts.join(months.select("month", "_next"), "month").filter(F.col("_next").isNotNull()).select(
        F.col("_next").alias("month"), *segment, none.alias("n1"), none.alias("b1"), F.col("n").alias("n0"), F.col("b").alias("b0")
    )
    both = now.unionByName(before).groupBy("month", *segment).agg(*[F.sum(c).alias(c) for c in ("n1", "b1", "n0", "b0")])
    both = both.join(months.filter(F.col("all0").isNotNull()), "month")

    def rate(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole))

    r1, r0 = F.coalesce(rate("b1", "n1"), rate("b0", "n0")), F.coalesce(rate("b0", "n0"), rate("b1", "n1"))
    s1, s0 = F.col("n1") / F.col("all1"), F.col("n0") / F.col("all0")
    rates = rate("bad0", "all0") + rate("bad1", "all1")
    return both.select(
        "month", *segment, F.col("n1").alias("tickets"), F.col("b1").alias("breached"),
        F.round(F.lit(50.0) * (r1 - r0) * (s0 + s1), 6).alias("rate_effect"),
        F.round(F.lit(50.0) * (s1 - s0) * (r0 + r1 - rates), 6).alias("mix_effect"),
    ).orderBy("month", *segment)
