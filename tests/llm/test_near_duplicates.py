"""Groups equal those found by comparing all fingerprints bit by bit."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from deskpulse.llm import near_duplicates as nd
from tests.llm.rows import DOCS, odd_documents, prose


def slow_simhash(text: str, k: int = 3) -> int:
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    for space in "\t\n\x0b\x0c\r":
        low = low.replace(space, " ")
    words = [w for w in low.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints: list[int], bits: int = 2) -> list[int]:
    """Index of the first member of each one's group."""
    root = list(range(len(prints)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(prints))]


def test_fingerprints():
    for text in ["", " \t", "one", "One two", "a b c d a b c d", prose(7, 500), "É é x\x85y z"]:
        assert nd.simhash(text.encode(), 3) & (2**64 - 1) == slow_simhash(text)


def test_links_are_all_pairs_at_most_two_bits_apart(spark):
    draw = random.Random(3)
    prints = [0, 2**64 - 1]
    for _ in range(40):
        prints.append(draw.getrandbits(64))
        for _ in range(draw.randrange(6)):
            near = prints[-1]
            for bit in draw.sample(range(64), draw.choice([1, 2, 2, 3, 4])) if draw.random() < 0.7 else (2 * (b := draw.randrange(32)), 2 * b + 1):
                near ^= 1 << bit
            prints.append(near)
    prints = sorted(set(prints))
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    edges = [(r.src, r.dst) for r in nd._links(spark.createDataFrame([(p,) for p in signed], "print long")).collect()]
    place = {p: i for i, p in enumerate(signed)}
    root = list(range(len(prints)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a, b in edges:
        low, high = sorted((find(place[a]), find(place[b])))
        root[high] = low
    assert [find(i) for i in range(len(prints))] == groups_of(prints)


def test_documents(spark):
    rows = odd_documents()
    base = prose(11, 400)
    rows += [(100, base, "en", "a", 1), (101, base + " tail", "en", "a", 1), (102, base.replace("river", "River"), "en", "a", 1)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("component_id", F.lit("theirs")).withColumn("print", F.lit("x"))
    found = nd.near_duplicates(docs, "text", "doc_id").collect()
    assert len(found) == len(rows)
    groups = groups_of([slow_simhash(r.text or "") for r in found])
    for i, row in enumerate(found):
        members = [found[j] for j in range(len(found)) if groups[j] == groups[i]]
        ids = [m.doc_id for m in members if m.doc_id is not None]
        assert row.component_id == (min(ids) if ids else None)
        assert sum(m.is_first for m in members) == 1
        assert row["print"] == "x"


def test_empty_table_and_other_distances(spark):
    docs = spark.createDataFrame([], DOCS)
    assert nd.near_duplicates(docs, "text", "doc_id").collect() == []
    with pytest.raises(ValueError):
        nd.near_duplicates(docs, "text", "doc_id", max_bits=3)
