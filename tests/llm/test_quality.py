"""Text statistics, and cutoffs that keep their promise on documents they have not seen."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from deskpulse.llm.quality import RULES, STATISTICS, _chance_of_at_most, apply_rules, certified_cutoffs, measure
from tests.llm.rows import DOCS, odd_documents, prose


def slow_statistics(text: str | None) -> tuple:
    text = text or ""
    word = r"[^\x20\x09-\x0D]+"
    words = re.findall(word, text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(word, line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_statistics(spark):
    more = ["a b c a b c a b c", "a a a a", "x y z x y", "l1\nl1\n \n \nl2\r\nl2", "# * $%&|<>\x85\u2003\U0001F600", "a b a b a b a",
            prose(41, 500) + "\n" + prose(41, 500)]
    rows = odd_documents() + [(300 + i, t, "en", "s", 1) for i, t in enumerate(more)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("n_words", F.lit("theirs"))
    found = measure(docs, "text").collect()
    assert len(found) == len(rows)
    for row in found:
        assert tuple(row[c] for c in STATISTICS) == slow_statistics(row.text), row.text


def test_binomial_bound(spark):
    from math import comb

    cases = [(k, n) for n in (1, 50, 400) for k in (0, 1, 3, 7) if k <= n]
    df = spark.createDataFrame(cases, "k long, n long").select("k", "n", _chance_of_at_most(F.col("k"), F.col("n"), 0.05).alias("p"))
    for k, n, p in df.collect():
        exact = sum(comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(k + 1))
        assert p == pytest.approx(1.0 if k >= 0.05 * n else exact, rel=1e-9)


def measured(spark, n: int, seed: int):
    """Made-up statistics: poor documents (one in four) hold many symbols."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        good = i % 4 != 0
        rows.append((i, "en", good, 100, 500, int(draw.gauss(4, 2) if good else draw.gauss(40, 15)) % 100, 0, 0))
    names = ["doc_id long", "lang string", "good boolean", *(f"{c} long" for c in STATISTICS)]
    return spark.createDataFrame(rows, ", ".join(names))


def test_cutoffs_hold_on_new_documents(spark):
    seen, unseen = measured(spark, 4000, 1), measured(spark, 4000, 2)
    rated = apply_rules(unseen.drop("good"), unseen.select("doc_id", "good").limit(0), "doc_id", "lang")
    assert rated.filter("NOT kept").isEmpty()  # without labels no cutoff is certified
    cutoffs = certified_cutoffs(seen, "lang", "good").first()
    assert cutoffs["symbols_per_word"] is not None and cutoffs["chars_per_word"] is None
    ratio = F.expr(RULES["symbols_per_word"][0]) > cutoffs["symbols_per_word"]
    rejected = unseen.filter(ratio)
    assert rejected.filter("good").count() <= 0.05 * unseen.filter("good").count()
    assert rejected.filter("NOT good").count() >= 0.8 * unseen.filter("NOT good").count()


def test_ninety_good_labels_certify_cutoffs_in_each_of_four_strata(spark):
    seen = measured(spark, 480, 3).withColumn("lang", F.format_string("l%d", F.floor(F.col("doc_id") / 120)))
    seen = seen.withColumn("n_symbols", F.when(F.col("good"), F.least("n_symbols", F.lit(9).cast("long"))).otherwise(F.col("n_symbols")))
    cutoffs = certified_cutoffs(seen, "lang", "good").collect()
    assert len(cutoffs) == 4 and all(c["symbols_per_word"] is not None for c in cutoffs)


def test_a_rule_that_misfires_does_not_stop_the_others(spark):
    seen = measured(spark, 400, 4).withColumn("word_chars", F.lit(3000).cast("long"))  # words as long as in texts without spaces
    cutoffs = certified_cutoffs(seen, "lang", "good").first()
    assert cutoffs["symbols_per_word"] <= 0.3 and cutoffs["chars_per_word"] is None


def test_odd_rows(spark):
    rows = odd_documents()
    docs = measure(spark.createDataFrame(rows, DOCS), "text").withColumn("kept", F.lit("theirs"))
    labels = spark.createDataFrame([(8, True), (9, None), (None, False), (8, True)], "doc_id long, good boolean")
    rated = apply_rules(docs, labels, "doc_id", "lang").collect()
    assert len(rated) == len(rows)
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) and r.kept != r.base_failed for r in rated)
    assert apply_rules(docs.limit(0), labels, "doc_id", "lang").collect() == []
