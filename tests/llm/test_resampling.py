"""Weights, scores and ranks equal those of a plain count of every word run."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskpulse.llm import resampling
from tests.llm.rows import DOCS, odd_documents, prose


def features(text: str | None) -> list[str]:
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def slow_resample(rows: list[tuple], targets: list[str | None]) -> list[tuple]:
    """(id, n_features, weight, score, rank) of every (id, text)."""
    bucket = lambda f: crc32(f.encode()) % 10_000
    s = Counter(bucket(f) for _, text in rows for f in features(text))
    t = Counter(bucket(f) for text in targets for f in features(text))
    all_s, all_t = s.total() + 10_000, t.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t)))
    out = []
    for doc, text in rows:
        own = features(text)
        weight = sum(gain(bucket(f)) for f in own)
        h = int(hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        n_words = (len(own) + 3) // 3 if len(own) > 3 else len([f for f in own if " " not in f])
        out.append([doc, len(own), weight, score, n_words])
    fit = sorted((r for r in out if r[4] >= 20), key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    rank = {id(r): n for n, r in enumerate(fit[: 5 * len(fit) // 100], 1)}
    return [(*r[:4], rank.get(id(r))) for r in out]


@pytest.fixture(scope="module")
def documents() -> list[tuple]:
    more = [(300 + i, prose(i, 15 + i), "en", "web", 1) for i in range(60)]
    return odd_documents() + more + [(400, "green green green green", "en", "web", 1)]


def key(row) -> tuple:
    return tuple((x is None, x or 0) for x in row)


def test_documents(spark, documents, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_WORDS", 500)
    targets = [prose(7, 300), None, "", "green hills"]
    docs = spark.createDataFrame(documents, DOCS).repartition(5).withColumn("weight", F.lit("theirs")).withColumn("_id", F.lit("x"))
    target = spark.createDataFrame([(t,) for t in targets], "text string")
    found = resampling.resample(docs, "text", "doc_id", target, "text")
    assert found.columns == ["doc_id", "lang", "source", "n_chars", "_id", "n_words", "n_features", "weight", "score", "rank"]
    rows = [tuple(r) for r in found.select("doc_id", "n_features", "weight", "score", "rank").collect()]
    assert sorted(rows, key=key) == sorted(slow_resample([(r[0], r[1]) for r in documents], targets), key=key)


def test_drawn_documents_resemble_the_target(spark):
    # Made-up documents: one in ten speaks the target's language.
    rows = [(i, ("river stone hills " if i % 10 == 0 else "invoice total due ") * 10) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = spark.createDataFrame([("stone hills river stone hills",)], "text string")
    drawn = resampling.resample(docs, "text", "doc_id", target, "text").filter("rank IS NOT NULL").collect()
    assert len(drawn) == 50 and all(r.doc_id % 10 == 0 for r in drawn)


def test_slots_hold_one_content_each_even_if_keys_collide():
    content = np.random.default_rng(1).integers(0, 40, 500)
    slot, owner = resampling.fill_table(np.zeros(500, np.uint64), content)
    assert (content[owner[slot]] == content).all()
    assert len(set(slot.tolist())) == len(set(content.tolist()))


def test_joined_checksums():
    parts = [(b"", b" a"), (b"river", b" stone"), ("é".encode(), b" " + bytes(63))]
    first, second = (np.array([crc32(p[k]) for p in parts], np.uint32) for k in (0, 1))
    joined = resampling.joined_crc(first, second, np.array([len(b) for _, b in parts]))
    assert joined.tolist() == [crc32(a + b) for a, b in parts]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert resampling.resample(none, "text", "doc_id", none, "text").collect() == []
