"""Shards are contiguous, nearly equal in bytes and keep copies together."""

from __future__ import annotations

import random
from collections import defaultdict

from deskpulse.llm.shards import assign_shards

SCHEMA = "id long, size long, text string, shard string"


def check(rows, shards: int) -> dict:
    slots, sizes = defaultdict(list), defaultdict(int)
    for row in rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size or 0
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(shards))
    return sizes


def test_equal_sizes_with_a_hot_group(spark):
    draw = random.Random(1)
    rows = [(i, draw.choice([10, 100, 1000]), "copy" if i % 3 == 0 else f"text {draw.randrange(9000)}", "theirs") for i in range(12_000)]
    found = assign_shards(spark.createDataFrame(rows, SCHEMA), "size", 16, "text").collect()
    assert sorted(r.id for r in found) == list(range(12_000))
    sizes = check(found, 16)
    target = sum(r[1] for r in rows) / 16
    assert max(abs(s - target) for s in sizes.values()) <= 0.01 * target * 2 + 1000
    places = defaultdict(set)
    for row in found:
        places[row.text].add(row.shard)
    assert sum(len(p) > 1 for text, p in places.items()) <= 1 and len(places["copy"]) > 1


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, None, None, None), (None, 0, "", None), (2, 10**6, "large", None), (3, 1, "a", None)]
    found = assign_shards(spark.createDataFrame(rows, SCHEMA), "size", 4, "text").collect()
    assert len(found) == len(rows)
    check(found, 4)
    assert assign_shards(spark.createDataFrame([], SCHEMA), "size", 4, "text").collect() == []
