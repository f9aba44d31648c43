"""Reports that join tickets with the agent roster, the support groups and table-held vocabularies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.config import DEFAULT_TARGET_HOURS, UNKNOWN
from deskpulse.functions import blank, breach_count, fold_lower, fold_upper, pct_1dp
from deskpulse.operators.reports import finished

AMBIGUOUS = "Ambiguous"
UNMATCHED = "Unmatched"


def roster_teams(roster: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per roster display name: its team name, or 'Ambiguous' when the name is shared."""
    by_name = roster.groupBy("display_name").agg(
        F.count(F.lit(1)).alias("_matches"), F.min("group_id").alias("group_id")
    )
    names = groups.select("group_id", "group_name")
    return by_name.join(names, "group_id", "left").select(
        "display_name",
        F.when(F.col("_matches") > 1, F.lit(AMBIGUOUS)).otherwise(F.col("group_name")).alias("roster_team"),
    )


def with_roster_team(clean: DataFrame, roster: DataFrame, groups: DataFrame) -> DataFrame:
    """Add `roster_team`: the assignee's roster team, 'Ambiguous', or 'Unmatched'."""
    teams = roster_teams(roster, groups).select(F.col("display_name").alias("_name"), F.col("roster_team").alias("_team"))
    joined = clean.join(teams, F.col("assigned_to") == F.col("_name"), "left")
    team = F.when(F.col("_name").isNull(), F.lit(UNMATCHED)).otherwise(F.col("_team"))
    return joined.withColumn("roster_team", team).drop("_name", "_team")


def breach_by_roster_team(clean: DataFrame, roster: DataFrame, groups: DataFrame) -> DataFrame:
    """Breach rate of finished tickets by the assignee's roster team."""
    src = with_roster_team(finished(clean), roster, groups)
    out = src.groupBy("roster_team").agg(F.count(F.lit(1)).cast("long").alias("total"), breach_count().alias("breached"))
    return out.withColumn("breach_rate_pct", pct_1dp(F.col("breached"), F.col("total"))).orderBy(
        F.col("breach_rate_pct").desc(), F.col("roster_team").asc_nulls_first()
    )


def team_mismatch_report(clean: DataFrame, roster: DataFrame, groups: DataFrame) -> DataFrame:
    """Tickets whose typed team differs from the assignee's roster team, per pair of teams."""
    src = with_roster_team(clean, roster, groups)
    real = ~F.col("roster_team").isin(AMBIGUOUS, UNMATCHED) & F.col("roster_team").isNotNull()
    mism = src.filter(real & (F.col("roster_team") != F.col("assignment_group")))
    return (
        mism.groupBy("roster_team", F.col("assignment_group").alias("ticket_team"))
        .agg(F.count(F.lit(1)).cast("long").alias("tickets"))
        .orderBy(F.col("tickets").desc(), "roster_team", "ticket_team")
    )


def breach_by_region(clean: DataFrame, groups: DataFrame) -> DataFrame:
    """Breach rate of finished tickets per support region of the ticket's team (NULL when unknown)."""
    regions = groups.groupBy("group_name").agg(F.min_by("region", "group_id").alias("region"))
    src = finished(clean).join(regions, F.col("assignment_group") == F.col("group_name"), "left")
    out = src.groupBy("region").agg(F.count(F.lit(1)).cast("long").alias("total"), breach_count().alias("breached"))
    return out.withColumn("breach_rate_pct", pct_1dp(F.col("breached"), F.col("total"))).orderBy(
        F.col("region").asc_nulls_first()
    )


# Label fields of the vocabulary table and how each is folded before lookup.
LABEL_FIELDS = (
    ("priority", "upper", UNKNOWN),
    ("state", "lower", UNKNOWN),
    ("category", "lower", UNKNOWN),
    ("assignment_group", "lower", UNKNOWN),
    ("sla_breached", "upper", None),
)


def vocabulary(aliases: DataFrame, field: str, fold: str) -> DataFrame:
    """(_spelling, _label) of a field: folded spellings, each with the label of its smallest alias_id."""
    folder = fold_upper if fold == "upper" else fold_lower
    return (
        aliases.filter(F.col("field_name") == field)
        .groupBy(folder("spelling").alias("_spelling"))
        .agg(F.min_by("label", "alias_id").alias("_label"))
    )


def normalize_labels_by_table(firsts: DataFrame, aliases: DataFrame, policy: DataFrame) -> DataFrame:
    """Normalise the five label columns through the vocabulary table and the target table.

    Each field joins a per-field map of folded spelling -> label (the smallest
    alias_id wins when a spelling has two labels).
    """
    out = firsts.select("sys_id", *[f for f, _, _ in LABEL_FIELDS])
    for field, fold, default in LABEL_FIELDS:
        folder = fold_upper if fold == "upper" else fold_lower
        vocab = vocabulary(aliases, field, fold)
        out = (
            out.withColumn("_folded", folder(field))
            .join(vocab, F.col("_folded") == F.col("_spelling"), "left")
            .withColumn(field, F.coalesce(F.col("_label"), F.lit(default).cast("string")))
            .drop("_folded", "_spelling", "_label")
        )
    targets = policy.groupBy(F.col("priority").alias("_p")).agg(F.min_by("target_hrs", "policy_id").alias("_t"))
    out = out.join(targets, F.col("priority") == F.col("_p"), "left").withColumn(
        "sla_target_hrs", F.coalesce(F.col("_t"), F.lit(DEFAULT_TARGET_HOURS)).cast("long")
    )
    return out.select("sys_id", "priority", "state", "category", "assignment_group", "sla_breached", "sla_target_hrs")


def breach_by_policy_target(clean: DataFrame, policy: DataFrame) -> DataFrame:
    """Breach rate per priority with targets read from the policy table instead of fixed rules.

    Tickets whose dates both parse are judged against the policy target
    (default 24 hours when the priority has no policy row); tickets without
    both dates keep their recomputed flag.  Shows what a policy change would
    do before it ships: `breached_now` is the current count for comparison.
    """
    from deskpulse.functions import elapsed_us, parse_ticket_time

    targets = policy.groupBy(F.col("priority").alias("_p")).agg(F.min_by("target_hrs", "policy_id").alias("_t"))
    src = finished(clean).join(targets, F.col("priority") == F.col("_p"), "left")
    target = F.coalesce(F.col("_t"), F.lit(DEFAULT_TARGET_HOURS)).cast("long")
    both = F.col("opened_at").isNotNull() & F.col("resolved_at").isNotNull()
    us = elapsed_us(parse_ticket_time("opened_at"), parse_ticket_time("resolved_at"))
    flag = F.when(both, F.when(us > target * F.lit(3_600_000_000), "Yes").otherwise("No")).otherwise(
        F.col("sla_breached_recalc")
    )
    out = src.groupBy("priority", target.alias("policy_target_hrs")).agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        F.count_if(flag == "Yes").cast("long").alias("breached"),
        breach_count().alias("breached_now"),
    )
    return out.withColumn("breach_rate_pct", pct_1dp(F.col("breached"), F.col("total"))).orderBy(
        F.col("breach_rate_pct").desc(), "priority"
    )


def suggest_label_aliases(export: DataFrame, delta: DataFrame, aliases: DataFrame) -> DataFrame:
    """For each spelling that the vocabulary lacks, the label most of its tickets carry in their other exports.

    Tickets vote: one that was exported both with the unknown spelling and
    with a known one counts once for that label.  State is left out, as it
    changes between exports.
    """
    fields = [(f, fold) for f, fold, _ in LABEL_FIELDS if f in ("priority", "category", "assignment_group")]
    columns = ["sys_id", *[f for f, _ in fields]]
    rows = export.select(columns).unionAll(delta.select(columns)).filter(~blank("sys_id"))
    folded = [F.struct(F.lit(f).alias("field_name"), (fold_upper if fold == "upper" else fold_lower)(f).alias("spelling"))
              for f, fold in fields]
    seen = rows.select("sys_id", F.inline(F.array(*folded))).filter("spelling != ''")
    seen = seen.groupBy("field_name", "spelling", "sys_id").agg(F.count(F.lit(1)).alias("_rows"))
    known = reduce(DataFrame.unionByName, [
        vocabulary(aliases, f, fold).select(F.lit(f).alias("field_name"), F.col("_spelling").alias("spelling"), "_label") for f, fold in fields
    ])
    seen = seen.join(known, ["field_name", "spelling"], "left")
    unknown = seen.filter(F.col("_label").isNull())
    labelled = seen.filter(F.col("_label").isNotNull()).select("field_name", "sys_id", "_label").distinct()
    votes = unknown.join(labelled.withColumnRenamed("_label", "suggested_label"), ["field_name", "sys_id"]).groupBy(
        "field_name", "spelling", "suggested_label").agg(F.count(F.lit(1)).cast("long").alias("support"))
    best = Window.partitionBy("field_name", "spelling").orderBy(F.col("support").desc(), "suggested_label")  # one row per label
    chosen = votes.withColumn("_rank", F.row_number().over(best)).filter("_rank = 1").drop("_rank")
    totals = unknown.groupBy("field_name", "spelling").agg(
        F.sum("_rows").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("tickets"))
    return totals.join(chosen, ["field_name", "spelling"], "left").select(
        "field_name", "spelling", "rows", "tickets", "suggested_label", F.coalesce("support", F.lit(0)).cast("long").alias("support")
    ).orderBy("field_name", F.col("rows").desc(), "spelling")
