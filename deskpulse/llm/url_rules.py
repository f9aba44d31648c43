"""Allow and block rules for hosts and path prefixes, applied to any number of URLs.

A rule and a URL get comparable keys: host labels in reverse order, then the
path.  All paths that start with a rule's path lie in one interval of the
sorted keys behind the rule, and intervals nest or are disjoint.  URLs and
rules are therefore sorted together, and each URL takes the stack of nested
rules that the last rule before it opened; the deepest one still open at the
URL's path fits.  As a rule also covers subdomains, a URL is looked up once
for each parent domain that has rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, with A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def reversed_host(host: Column) -> Column:
    """`www.example.com` as `com.example.www`, so that subdomains follow their domain."""
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def _with_parents(rules: DataFrame) -> DataFrame:
    """Rules (domain, path, rule, verdict) with the stack of rules of the same domain that enclose them, outermost first."""
    lengths = F.sequence(F.lit(0), F.length("path"))
    prefixes = rules.select("domain", F.col("path").alias("inner"), F.explode(lengths).alias("_n")).select(
        "domain", "inner", F.expr("left(inner, _n)").alias("path")
    )
    entry = F.struct(F.length("path").alias("depth"), "path", "rule", "verdict")
    return prefixes.join(rules, ["domain", "path"]).groupBy("domain", "inner").agg(
        F.array_sort(F.collect_list(entry)).alias("stack")
    ).withColumnRenamed("inner", "path")


def judge_urls(pages: DataFrame, url: str, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to `pages`.

    `rules` has host, path and verdict.  A rule fits URLs of its host and of
    all its subdomains whose path starts with the rule's path.  The longest
    rule (host and path together, then host) decides; without one, rule is
    null and the verdict is `default`.  Of rules with equal host and path the
    smallest verdict in text order counts; rules with a null in them are
    passed over.  Null URLs and those without `://` have an empty host and
    path, which only a rule with an empty host fits.  Columns of these names
    in the input are replaced.
    """
    spark = pages.sparkSession
    rules = stored(
        rules.filter("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL").groupBy("host", "path").agg(
            F.min("verdict").alias("verdict")
        ).select(reversed_host(F.col("host")).alias("domain"), "path", F.concat("host", "path").alias("rule"), "verdict"),
        "url-rules",
    )
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parsed = pages.select(F.struct(*kept).alias("_page"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))

    labels = F.split(reversed_host(F.col("host")), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, 1, n), "."))
    points = parsed.select("host", "path").distinct().select("host", "path", F.explode(domains).alias("domain"))
    points = stored(points.join(rules.select("domain").distinct(), "domain", "left_semi"), "url-points")

    # A domain with many URLs is swept in several lanes, as many as its share of all URLs; each lane sees all its rules.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = max(1, points.count())
    lanes = points.groupBy("domain").agg(F.ceil(F.count(F.lit(1)) * partitions / total).cast("int").alias("lanes"))
    opened = _with_parents(rules).join(lanes, "domain").select(
        "domain", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane"), "path", F.lit(None).cast("string").alias("host"),
        "stack",
    )
    looked_up = points.join(lanes, "domain").select(
        "domain", F.pmod(F.xxhash64("host", "path"), F.col("lanes")).cast("int").alias("lane"), "path", "host",
        F.lit(None).cast(opened.schema["stack"].dataType).alias("stack"),
    )
    sweep = Window.partitionBy("domain", "lane").orderBy("path", F.col("host").asc_nulls_first())
    swept = opened.unionByName(looked_up).withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
    fitting = F.filter("stack", lambda r: F.startswith(F.col("path"), r["path"]))
    deepest = swept.filter("host IS NOT NULL").select("host", "path", F.try_element_at(fitting, F.lit(-1)).alias("_fit"))
    best = deepest.filter("_fit IS NOT NULL").groupBy("host", "path").agg(
        F.max(F.struct(F.length("_fit.rule"), -F.col("_fit.depth"), "_fit.rule", "_fit.verdict")).alias("_best")
    ).select(F.col("host").alias("_host"), F.col("path").alias("_path"), "_best.rule", "_best.verdict")
    judged = parsed.join(best, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left")
    return judged.select("_page.*", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
