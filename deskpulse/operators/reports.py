"""SLA reports over the clean ticket table.

Each report filters finished tickets, aggregates on a few low-cardinality
keys (partial aggregation before the exchange, so a team holding a third of
all tickets costs one row per map task), and sorts a small result.  Windows
used after aggregation run over groups, never over tickets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskpulse.config import UNKNOWN
from deskpulse.functions import breach_count, exact_mean_1dp, is_finished, parse_ticket_time, pct_1dp, pct_2dp
from deskpulse.operators.ranking import grand_total, rank_desc


def finished(clean: DataFrame) -> DataFrame:
    """Clean tickets in state Resolved or Closed."""
    return clean.filter(is_finished("state"))


def breach_summary(df: DataFrame, keys: list[Column | str], with_hours: bool = False,
                   total: str = "total_incidents", extra: list[Column] | None = None) -> DataFrame:
    """Per group: row count, breached count, rate (1 decimal) and optionally mean hours."""
    aggs = [F.count(F.lit(1)).cast("long").alias(total), breach_count().alias("breached")]
    if with_hours:
        aggs.append(exact_mean_1dp("calc_resolution_hrs").alias("_hrs"))
    if extra:
        aggs.extend(extra)
    out = df.groupBy(*keys).agg(*aggs)
    return out.withColumn("breach_rate_pct", pct_1dp(F.col("breached"), F.col(total)))


def breach_by_priority(clean: DataFrame) -> DataFrame:
    """Breach rate per priority with its target hours, worst first."""
    src = finished(clean).filter(F.col("priority") != UNKNOWN)
    out = breach_summary(src, ["priority", "sla_target_hrs"], extra=[breach_count(value="No").alias("met")])
    return out.select(
        "priority",
        F.col("sla_target_hrs").cast("long").alias("sla_limit_hrs"),
        "total_incidents",
        "breached",
        "met",
        "breach_rate_pct",
    ).orderBy(F.col("breach_rate_pct").desc(), F.col("priority").asc(), F.col("sla_limit_hrs").asc())


def breach_by_team(clean: DataFrame, min_tickets: int = 20) -> DataFrame:
    """Breach rate and mean hours per team with at least `min_tickets` finished tickets."""
    src = finished(clean).filter(F.col("assignment_group") != UNKNOWN)
    out = breach_summary(src, ["assignment_group"], with_hours=True).filter(F.col("total_incidents") >= min_tickets)
    return out.select(
        "assignment_group", "total_incidents", "breached", "breach_rate_pct", F.col("_hrs").alias("avg_resolution_hrs")
    ).orderBy(F.col("breach_rate_pct").desc(), F.col("assignment_group").asc())


def monthly_breach_trend(clean: DataFrame, window: int = 3) -> DataFrame:
    """Breach rate per opening month and the mean of the last `window` months' rates.

    The moving mean runs over months present (one row per month), so its
    single-partition window holds a few hundred rows whatever the data size.
    """
    src = finished(clean).filter(F.col("opened_at").isNotNull())
    opened = parse_ticket_time("opened_at")
    month = F.when(opened.isNotNull(), F.format_string("%04d-%02d", F.year(opened), F.month(opened)))
    monthly = src.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("total"), breach_count().alias("breached")
    )
    raw_rate = F.lit(100.0) * F.col("breached") / F.col("total")
    frame = Window.orderBy(F.col("month").asc_nulls_first()).rowsBetween(-(window - 1), 0)
    return (
        monthly.withColumn("breach_rate_pct", pct_1dp(F.col("breached"), F.col("total")))
        .withColumn("rolling_3m_breach_pct", F.round(F.avg(raw_rate).over(frame), 1))
        .select("month", "total", "breached", "breach_rate_pct", "rolling_3m_breach_pct")
        .orderBy(F.col("month").asc_nulls_first())
    )


def top_breaching_assignees(clean: DataFrame, min_tickets: int = 10, top: int = 10) -> DataFrame:
    """Rank (assignee, team) pairs with at least `min_tickets` finished tickets by rounded rate.

    Ties share a rank and every pair ranked `top` or better is kept.  Ranks
    come from the histogram of rounded rates, so no step holds all pairs.
    """
    src = finished(clean).filter(F.col("assigned_to").isNotNull())
    pairs = breach_summary(src, ["assigned_to", "assignment_group"], with_hours=True, total="total_assigned")
    pairs = pairs.filter(F.col("total_assigned") >= min_tickets)
    ranked = rank_desc(pairs, "breach_rate_pct", "breach_rank")
    return (
        ranked.filter(F.col("breach_rank") <= top)
        .select(
            "breach_rank",
            "assigned_to",
            "assignment_group",
            "total_assigned",
            "breached",
            F.col("_hrs").alias("avg_hrs"),
            "breach_rate_pct",
        )
        .orderBy("breach_rank", "assigned_to", "assignment_group")
    )


def risk_tier(rate: Column, high: float = 60, medium: float = 35) -> Column:
    """HIGH RISK at or above `high`, MEDIUM RISK at or above `medium`, else LOW RISK."""
    return (
        F.when(rate >= high, F.lit("HIGH RISK")).when(rate >= medium, F.lit("MEDIUM RISK")).otherwise(F.lit("LOW RISK"))
    )


def breach_heatmap(clean: DataFrame, min_tickets: int = 5, limit: int = 20, tiers=(60, 35)) -> DataFrame:
    """Category x priority cells with at least `min_tickets` tickets; the `limit` worst, tiered."""
    src = finished(clean).filter((F.col("category") != UNKNOWN) & (F.col("priority") != UNKNOWN))
    cells = breach_summary(src, ["category", "priority"], total="total").filter(F.col("total") >= min_tickets)
    return (
        cells.withColumn("risk_tier", risk_tier(F.col("breach_rate_pct"), *tiers))
        .select("category", "priority", "total", "breached", "breach_rate_pct", "risk_tier")
        .orderBy(F.col("breach_rate_pct").desc(), F.col("category").asc(), F.col("priority").asc())
        .limit(limit)
    )


def reopen_tier(count: Column) -> Column:
    """0 Never reopened, 1 Reopened once, anything else Reopened 2+ times."""
    return (
        F.when(count == 0, F.lit("Never reopened")).when(count == 1, F.lit("Reopened once")).otherwise(F.lit("Reopened 2+ times"))
    )


def breach_by_reopen_tier(clean: DataFrame) -> DataFrame:
    """Breach rate and mean hours by reopen tier, worst first."""
    out = breach_summary(finished(clean), [reopen_tier(F.col("reopen_count")).alias("reopen_tier")], with_hours=True)
    return out.select(
        "reopen_tier", "total_incidents", "breached", "breach_rate_pct", F.col("_hrs").alias("avg_resolution_hrs")
    ).orderBy(F.col("breach_rate_pct").desc(), F.col("reopen_tier").asc())


def breach_by_location(clean: DataFrame) -> DataFrame:
    """Breach rate and mean hours per site (NULL is a site of its own)."""
    out = breach_summary(finished(clean), ["location"], with_hours=True)
    return out.select(
        "location", "total_incidents", "breached", "breach_rate_pct", F.col("_hrs").alias("avg_resolution_hrs")
    ).orderBy(F.col("breach_rate_pct").desc(), F.col("location").asc_nulls_first())


def breach_by_category(clean: DataFrame) -> DataFrame:
    """Breach rate and mean hours per category label, Unknown included."""
    out = breach_summary(finished(clean), ["category"], with_hours=True)
    return out.select(
        "category", "total_incidents", "breached", "breach_rate_pct", F.col("_hrs").alias("avg_resolution_hrs")
    ).orderBy(F.col("breach_rate_pct").desc(), F.col("category").asc())


def weekly_breach_trend(clean: DataFrame, weeks: int = 4) -> DataFrame:
    """Breach counts per ISO opening week, with a volume-weighted moving rate over
    the calendar weeks [week_start - 7*(weeks-1) days, week_start]."""
    opened = parse_ticket_time("opened_at")
    src = finished(clean).withColumn("_opened", opened).filter(F.col("_opened").isNotNull())
    week_start = F.date_trunc("week", F.col("_opened")).cast("date")
    weekly = src.groupBy(week_start.alias("week_start")).agg(
        F.count(F.lit(1)).cast("long").alias("total"), breach_count().alias("breached")
    )
    day_no = F.unix_date(F.col("week_start"))
    frame = Window.orderBy(day_no).rangeBetween(-7 * (weeks - 1), 0)
    return (
        weekly.withColumn("breach_rate_pct", pct_1dp(F.col("breached"), F.col("total")))
        .withColumn(
            "rolling_4w_breach_pct",
            pct_1dp(F.sum("breached").over(frame), F.sum("total").over(frame)),
        )
        .select("week_start", "total", "breached", "breach_rate_pct", "rolling_4w_breach_pct")
        .orderBy("week_start")
    )


def breach_cube_team_priority(clean: DataFrame) -> DataFrame:
    """Breach counts for every (team, priority) cell, each team, each priority and the total."""
    cube = finished(clean).cube("assignment_group", "priority").agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        breach_count().alias("breached"),
        F.grouping_id("assignment_group", "priority").alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("cell"))
        .when(F.col("_gid") == 1, F.lit("team"))
        .when(F.col("_gid") == 2, F.lit("priority"))
        .otherwise(F.lit("total"))
    )
    return cube.select(
        level.alias("level"),
        "assignment_group",
        "priority",
        "total",
        "breached",
        pct_1dp(F.col("breached"), F.col("total")).alias("breach_rate_pct"),
    ).orderBy("level", F.col("assignment_group").asc_nulls_first(), F.col("priority").asc_nulls_first())


def breach_by_weekday_hour(clean: DataFrame) -> DataFrame:
    """Breach rate by weekday (1 Monday .. 7 Sunday) and hour of opening."""
    src = finished(clean).withColumn("_opened", parse_ticket_time("opened_at")).filter(F.col("_opened").isNotNull())
    weekday = ((F.dayofweek("_opened") + 5) % 7 + 1).cast("long")
    out = breach_summary(src, [weekday.alias("weekday"), F.hour("_opened").cast("long").alias("hour")], total="total")
    return out.select("weekday", "hour", "total", "breached", "breach_rate_pct").orderBy("weekday", "hour")


def source_flag_disagreement(clean: DataFrame) -> DataFrame:
    """Finished tickets per (source flag, recomputed flag) pair and their share."""
    src = finished(clean)
    pairs = src.groupBy(F.col("sla_breached").alias("source_flag"), F.col("sla_breached_recalc").alias("recalc_flag")).agg(
        F.count(F.lit(1)).cast("long").alias("tickets")
    )
    return pairs.withColumn("share_pct", pct_2dp(F.col("tickets"), grand_total(pairs, "tickets"))).orderBy(
        F.col("tickets").desc(), F.col("source_flag").asc_nulls_first(), F.col("recalc_flag").asc_nulls_first()
    )


def resolution_hours_drift(clean: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Per team: finished tickets whose source hours differ from recomputed hours by more than `tolerance`."""
    src = finished(clean).filter(
        F.col("resolution_time_hrs").isNotNull()
        & F.col("calc_resolution_hrs").isNotNull()
        & F.col("opened_at").isNotNull()
        & F.col("resolved_at").isNotNull()
    )
    out = src.groupBy("assignment_group").agg(
        F.count(F.lit(1)).cast("long").alias("compared"),
        F.count_if(F.abs(F.col("resolution_time_hrs") - F.col("calc_resolution_hrs")) > tolerance).cast("long").alias("drifted"),
    )
    return out.withColumn("drift_pct", pct_1dp(F.col("drifted"), F.col("compared"))).orderBy(
        F.col("drift_pct").desc(), F.col("assignment_group").asc()
    )


def open_backlog_by_team(clean: DataFrame) -> DataFrame:
    """Unfinished tickets per (team, state) and the oldest parseable opening time."""
    src = clean.filter(~is_finished("state"))
    out = src.groupBy("assignment_group", "state").agg(
        F.count(F.lit(1)).cast("long").alias("open_tickets"),
        F.min(parse_ticket_time("opened_at")).alias("_oldest"),
    )
    return out.select(
        "assignment_group",
        "state",
        "open_tickets",
        F.substring(F.col("_oldest").cast("string"), 1, 19).alias("oldest_opened_at"),
    ).orderBy(F.col("open_tickets").desc(), "assignment_group", "state")


def daily_opened_resolved(clean: DataFrame) -> DataFrame:
    """Tickets opened and resolved per calendar day, with the running backlog.

    Each ticket contributes one +1 row on its opening day and one -1 row on
    its resolution day; the running sum runs over days, not tickets.
    """
    opened = clean.select(F.to_date(parse_ticket_time("opened_at")).alias("day")).filter(F.col("day").isNotNull())
    resolved = clean.select(F.to_date(parse_ticket_time("resolved_at")).alias("day")).filter(F.col("day").isNotNull())
    flows = opened.select("day", F.lit(1).alias("o"), F.lit(0).alias("r")).unionByName(
        resolved.select("day", F.lit(0).alias("o"), F.lit(1).alias("r"))
    )
    per_day = flows.groupBy("day").agg(F.sum("o").cast("long").alias("opened"), F.sum("r").cast("long").alias("resolved"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn(
        "running_backlog", F.sum(F.col("opened") - F.col("resolved")).over(running).cast("long")
    ).orderBy("day")


def agent_workload_share(clean: DataFrame) -> DataFrame:
    """Tickets per assignee (NULL a group), finished count, share of all clean tickets, load rank."""
    per = clean.groupBy("assigned_to").agg(
        F.count(F.lit(1)).cast("long").alias("tickets"), F.count_if(is_finished("state")).cast("long").alias("finished")
    )
    shared = per.withColumn("share_pct", pct_2dp(F.col("tickets"), grand_total(per, "tickets")))
    return rank_desc(shared, "tickets", "load_rank").orderBy("load_rank", F.col("assigned_to").asc_nulls_first())


def value_bucket(v: Column) -> Column:
    """Log-scale bucket of a double, non-decreasing in v: 64 buckets per doubling.

    The whole double range maps to about 130,000 buckets, so a table of
    bucket counts stays small whatever the values are.
    """
    return (F.signum(v) * F.floor(F.log2(F.lit(1.0) + F.abs(v)) * F.lit(64.0))).cast("long")


def exact_percentiles(df: DataFrame, group: str, value: str, percents=(50, 90, 99)) -> DataFrame:
    """Nearest-rank percentiles per group, exactly, without ordering a whole group in one task.

    pK is the value at rank ceil(K * n / 100).  Pass one counts rows per log
    bucket of the value and finds, per group and K, the bucket holding that
    rank and the rank within it.  Pass two orders only the distinct values of
    those few buckets.  Both ordered windows run over aggregated rows: at
    most ~130,000 buckets per group, then the distinct values of one bucket.
    """
    counts = df.groupBy(group, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    counts = counts.withColumn("_b", value_bucket(F.col("_v")))
    per_bucket = counts.groupBy(group, "_b").agg(F.sum("_c").alias("_bc"))
    upto = Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    per_bucket = per_bucket.withColumn("_end", F.sum("_bc").over(upto)).withColumn(
        "_n", F.sum("_bc").over(Window.partitionBy(group))
    )
    wanted = per_bucket.withColumn("_k", F.explode(F.array(*[F.lit(k) for k in percents])))
    rank = F.ceil(F.col("_n") * F.col("_k") / F.lit(100)).cast("long")
    targets = wanted.withColumn("_r", rank).filter(
        (F.col("_end") - F.col("_bc") < F.col("_r")) & (F.col("_r") <= F.col("_end"))
    ).select(group, "_b", "_k", (F.col("_r") - (F.col("_end") - F.col("_bc"))).alias("_offset"), "_n")
    # One target row per group and percentile, derived from `counts` itself: a
    # plain join lets adaptive execution broadcast it once measured, and both
    # branches share the shuffle of `counts` instead of computing it twice.
    chosen = counts.join(targets, [group, "_b"])
    within = Window.partitionBy(group, "_k").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    picked = (
        chosen.withColumn("_cum", F.sum("_c").over(within))
        .filter(F.col("_cum") >= F.col("_offset"))
        .groupBy(group, "_k", "_n")
        .agg(F.min("_v").alias("_p"))
    )
    return picked.groupBy(group).agg(
        F.first("_n").cast("long").alias("n"),
        *[F.max(F.when(F.col("_k") == k, F.col("_p"))).alias(f"p{k}") for k in percents],
    )


def resolution_hours_percentiles(clean: DataFrame, percents=(50, 90, 99)) -> DataFrame:
    """Exact nearest-rank percentiles of recomputed hours of finished tickets per priority."""
    src = finished(clean).filter(F.col("calc_resolution_hrs").isNotNull())
    return exact_percentiles(src, "priority", "calc_resolution_hrs", percents).orderBy("priority")


def reopen_breach_uplift(clean: DataFrame) -> DataFrame:
    """Per team: breach rate of reopened versus never-reopened finished tickets and the difference.

    Reopened means a reopen count other than 0.  uplift_pct is the reopened
    rate minus the never-reopened rate, in points, from the rounded rates;
    NULL when either side has no tickets.
    """
    reopened = F.col("reopen_count") != 0
    yes = F.col("sla_breached_recalc") == "Yes"
    out = finished(clean).groupBy("assignment_group").agg(
        F.count_if(reopened).cast("long").alias("reopened"),
        F.count_if(reopened & yes).cast("long").alias("reopened_breached"),
        F.count_if(~reopened).cast("long").alias("never_reopened"),
        F.count_if(~reopened & yes).cast("long").alias("never_reopened_breached"),
    )
    out = out.withColumn("reopened_rate_pct", pct_1dp(F.col("reopened_breached"), F.col("reopened"))).withColumn(
        "never_reopened_rate_pct", pct_1dp(F.col("never_reopened_breached"), F.col("never_reopened"))
    )
    uplift = F.round(F.col("reopened_rate_pct") - F.col("never_reopened_rate_pct"), 1)
    return out.withColumn("uplift_pct", uplift).orderBy(
        F.col("uplift_pct").desc_nulls_last(), F.col("assignment_group").asc()
    )
