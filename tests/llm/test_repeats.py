"""Removed words equal those found by comparing every window with all earlier ones."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from deskpulse.llm import repeats
from tests.llm.rows import DOCS, odd_documents, prose


def slow_repeats(rows: list[tuple], length: int) -> list[tuple]:
    """(id, words, words left) of every (id, text); documents that share an id don't see each other."""
    split = [(float("inf") if id is None else id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for id, text in rows]
    first: dict[tuple, float] = {}
    for id, words in split:
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            first[window] = min(id, first.get(window, id))
    out = []
    for (id, words), row in zip(split, rows):
        gone, seen = set(), set()
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            if first[window] < id or window in seen:
                gone |= set(range(i, i + length))
            seen.add(window)
        out.append((row[0], len(words), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def key(row) -> tuple:
    return tuple((x is None, x or 0) for x in row[:2]) + (row[2],)


def test_documents(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 5_000)
    passage, other = prose(71, 60), prose(72, 45)
    words = passage.split()
    texts = [f"{prose(500 + i, 40)} {passage if i % 2 else ''} {prose(600 + i, 30)} {other if i % 3 else ''}" for i in range(20)]
    texts += [passage, " \n".join(words[:20]), " ".join(words[1:20]), " ".join(words[5:30]) + " new " + " ".join(words[25:]),
              "ha " * 50, "ha " * 19, f"{other} {other}", passage.upper(), passage + "\x85" + passage]
    rows = odd_documents() + [(100 + i * 7 % 29, t, "en", "s", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS).repartition(6).withColumn("n_words", F.lit("theirs")).withColumn("value", F.lit("x"))
    for length in (20, 4):
        found = repeats.remove_repeats(docs, "text", "doc_id", length)
        assert found.columns == [*docs.columns[:5], "value", "n_words", "n_removed", "kept_text"]
        got = found.collect()
        assert all(r.n_removed == r.n_words - len(re.findall(r"[^\x20\x09-\x0D]+", r.kept_text)) for r in got)
        expected = slow_repeats([(r[0], r[1]) for r in rows], length)
        assert sorted(((r.doc_id, r.n_words, r.kept_text) for r in got), key=key) == sorted(expected, key=key)


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], DOCS), "text", "doc_id").collect() == []
