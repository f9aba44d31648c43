"""Quality rules whose cutoffs are certified on labelled documents.

Fixed base rules reject very short and very repetitive texts.  Further rules
compare a ratio with a cutoff, chosen per stratum (such as a language) from
a list.  Cutoffs may be used only if an exact binomial test on labelled good
documents shows that together they wrongly reject fewer than an allowed share.
Tests tighten all rules in turn, in a fixed order, and stop at the first
failure, so only strata share the error level.  A small part of it is kept
for tests of fewer rules, as one rule that misfires in a stratum would
otherwise stop the others.  All chosen cutoffs hold with the stated confidence.
"""

from __future__ import annotations

from itertools import combinations
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.storage import stored

SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_FALSE_REJECTION = 0.05
CONFIDENCE = 0.95
#: Part of a stratum's error level for tests of all rules together; the smaller sets of rules share the rest.
ALL_RULES_PART = 0.95

#: Ratio of each rule, and its cutoffs from loosest to strictest; larger values are rejected.
RULES: dict[str, tuple[str, tuple[float, ...]]] = {
    "symbols_per_word": ("n_symbols / nullif(n_words, 0)", (1.0, 0.5, 0.3, 0.2, 0.1, 0.05)),
    "chars_per_word": ("word_chars / nullif(n_words, 0)", (12.0, 10.0, 9.0, 8.0, 7.5, 7.0)),
    "repeated_share": ("n_repeat_words / nullif(n_words, 0)", (0.45, 0.4, 0.35, 0.3, 0.25, 0.2)),
}

# Words in three-word windows that occur twice or more.  Windows are compared by hash.  If none repeats the answer is
# 0; otherwise they are sorted by hash, and the places of those equal to a neighbour are merged in text order.
# transform(array(x), v -> ...)[0] names a value, so that it is computed once.
REPEATED = """
transform(array(transform(slice(w, 1, greatest(size(w) - 2, 0)),
                          (word, i) -> xxhash64(word, get(w, i + 1), get(w, i + 2)))), hashes ->
    CASE WHEN size(array_distinct(hashes)) = size(hashes) THEN 0L ELSE
        transform(array(sort_array(transform(hashes, (hash, i) -> struct(hash, i)))), sorted ->
            aggregate(
                sort_array(transform(
                    filter(sorted, (x, k) -> x.hash = get(sorted, k - 1).hash OR x.hash = get(sorted, k + 1).hash),
                    x -> x.i)),
                struct(-3 AS last, 0L AS total),
                (seen, i) -> struct(i AS last, seen.total + least(3, i - seen.last) AS total),
                seen -> seen.total))[0]
    END)[0]
"""
WORD_STATISTICS = f"""
transform(array(array_remove(split(_text, '[ \\\\x09-\\\\x0D]+'), '')), w ->
    struct(bigint(size(w)) AS n_words, bigint(length(array_join(w, ''))) AS word_chars, {REPEATED} AS n_repeat_words))[0]
"""


def measure(docs: DataFrame, text: str) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (long) to `docs`.

    Words are runs of characters other than ASCII white space.  word_chars
    counts their characters, n_symbols the characters #*$%&|<> in the text,
    n_dup_lines the lines with a word that equal an earlier line, and
    n_repeat_words the words in three-word windows that occur twice or more.
    Null and empty texts have 0 of each.  Columns of these names are replaced.
    """
    kept = [c for c in docs.columns if c not in STATISTICS]
    whole = docs.select(F.struct(*kept).alias("_doc"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]"))
    counted = whole.select(
        "_doc", F.expr(WORD_STATISTICS).alias("_words"),
        F.length(F.regexp_replace("_text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0].cast("long").alias("n_dup_lines"),
    )
    return counted.select("_doc.*", *[f"_words.{c}" if c not in counted.columns else c for c in STATISTICS])


def base_failed() -> Column:
    """Whether a measured document is too short or mostly repeats itself."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _chance_of_at_most(k: Column, n: Column, share: float) -> Column:
    """Binomial probability of `k` or fewer hits in `n` draws of chance `share`, summed term by term."""
    start = F.struct((n * F.log(F.lit(1 - share))).alias("log"), F.lit(0.0).alias("total"))
    odds = F.log(F.lit(share / (1 - share)))
    add = lambda acc, i: F.struct(
        (acc["log"] + F.log((n - i) / (i + 1)) + odds).alias("log"), (acc["total"] + F.exp(acc["log"])).alias("total")
    )
    # More hits than expected can never certify a cutoff, so their sum is not needed.
    return F.when(k >= n * share, 1.0).otherwise(F.aggregate(F.sequence(F.lit(0).cast("long"), k), start, add, lambda a: a["total"]))


def _tests() -> Column:
    """Every test: its set of rules, the cutoff it adds, and how many cutoffs of each rule then hold."""
    names = list(RULES)
    sets = [chosen for size in range(len(names), 0, -1) for chosen in combinations(range(len(names)), size)]
    tests = []
    for number, chosen in enumerate(sets):
        part = ALL_RULES_PART if number == 0 else (1 - ALL_RULES_PART) / (len(sets) - 1)
        in_force = [0] * len(names)
        for step in range(max(len(cutoffs) for _, cutoffs in RULES.values())):
            for place in chosen:
                cutoffs = RULES[names[place]][1]
                if step < len(cutoffs):
                    in_force[place] = step + 1
                    tests.append(F.struct(
                        F.lit(number).alias("rule_set"), F.lit(part).alias("part"), F.lit(place).alias("place"),
                        F.lit(cutoffs[step]).alias("cutoff"), F.array(*map(F.lit, in_force)).alias("in_force"),
                    ))
    return F.array(*tests)


def certified_cutoffs(
    labelled: DataFrame, stratum: str, good: str,
    max_false_rejection: float = MAX_FALSE_REJECTION, confidence: float = CONFIDENCE,
) -> DataFrame:
    """One row per stratum with the cutoff of each rule, null where none is both certified and useful.

    `labelled` holds measured documents that passed the base rules, with a
    boolean column `good`.  All cutoffs of a stratum together may wrongly
    reject `max_false_rejection`.  Of a rule's certified cutoffs the one that
    best tells poor from good documents is taken, the loosest if several do.
    """
    # How many cutoffs of each rule, from the loosest on, a document passes; few combinations occur.
    passed = F.array(*[
        sum((F.when(F.expr(ratio) > cutoff, 0).otherwise(1) for cutoff in cutoffs), F.lit(0)) for ratio, cutoffs in RULES.values()
    ])
    counts = stored(
        labelled.groupBy(F.col(stratum).alias("stratum"), F.col(good).alias("good"), passed.alias("passed")).agg(
            F.count(F.lit(1)).alias("n")
        ),
        "holdout-counts",
    )
    # Strata with too few good labels for any test can't err, so they need no part of the error level.
    least = log(1 - confidence) / log(1 - max_false_rejection)
    testable = counts.filter("good").groupBy("stratum").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).count()
    level = (1 - confidence) / max(1, testable)

    is_good, is_poor = F.col("good"), ~F.col("good")
    alone = F.get("passed", F.col("place")) < F.get("in_force", F.col("place"))
    together = F.exists(F.zip_with("passed", "in_force", lambda has, needs: has < needs), lambda fails: fails)
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    tried = counts.select("*", F.inline(_tests())).groupBy("stratum", "rule_set", "part", "place", "cutoff").agg(
        total(is_good).alias("n_good"), total(is_poor).alias("n_poor"),
        total(is_good & alone).alias("wrong"), total(is_poor & alone).alias("right"),
        total(is_good & together).alias("all_wrong"), total(is_poor & together).alias("all_right"),
    )
    gain = lambda right, wrong: F.col(right) / F.greatest("n_poor", F.lit(1)) - F.col(wrong) / F.greatest("n_good", F.lit(1))
    certified = _chance_of_at_most(F.col("all_wrong"), F.col("n_good"), max_false_rejection) <= level * F.col("part")
    useful = certified & (gain("right", "wrong") > 0)
    best = lambda place: F.max(F.when(useful & (F.col("place") == place), F.struct(gain("right", "wrong").alias("gain"), "cutoff")))["cutoff"]
    by_set = tried.groupBy("stratum", "rule_set").agg(
        F.max(F.when(certified, gain("all_right", "all_wrong"))).alias("gain"), *[best(i).alias(rule) for i, rule in enumerate(RULES)]
    )
    chosen = by_set.groupBy("stratum").agg(F.max_by(F.struct(*RULES), F.struct("gain", -F.col("rule_set"))).alias("cutoffs"))
    return stored(chosen.select("stratum", "cutoffs.*"), "cutoffs")


def apply_rules(measured: DataFrame, labels: DataFrame, id: str, stratum: str) -> DataFrame:
    """Add base_failed and kept to measured documents, with cutoffs certified on `labels`.

    `labels` has the column `id` and a boolean column good.  Documents whose
    stratum has too few labels to certify a cutoff are judged by the base
    rules alone; a null stratum is a stratum of its own.  `measured` is read
    twice, so it should be stored.  Columns of these names are replaced.
    """
    kept = [c for c in measured.columns if c not in ("base_failed", "kept")]
    judged = measured.select(F.col(id).alias("_id"), F.col(stratum).alias("_stratum"), *STATISTICS).filter(~base_failed())
    known = labels.select(F.col(id).alias("_label_id"), F.col("good").alias("_good")).filter("_good IS NOT NULL")
    cutoffs = certified_cutoffs(judged.join(known, F.col("_id") == F.col("_label_id")), "_stratum", "_good")
    cutoffs = cutoffs.select("stratum", F.struct(*RULES).alias("_cutoffs"))
    joined = measured.select(F.struct(*kept).alias("_doc"), *STATISTICS, F.col(stratum).alias("_stratum")).join(
        cutoffs, F.col("_stratum").eqNullSafe(F.col("stratum")), "left"
    )
    passed = F.lit(True)
    for rule, (ratio, _) in RULES.items():
        passed = passed & F.coalesce(F.expr(ratio) <= F.col("_cutoffs")[rule], F.lit(True))
    return joined.select("_doc.*", base_failed().alias("base_failed"), F.when(base_failed(), False).otherwise(passed).alias("kept"))
