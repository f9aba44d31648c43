"""Hard negatives equal those found by scoring every pair."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from deskpulse.llm import negatives
from deskpulse.llm.negatives import Goal, grow_tree, hard_negatives, search_block

ROWS = "vec_id long, embedding array<float>, label int"


def embeddings(n: int, seed: int = 1, width: int = 8) -> list[tuple]:
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(4, width))
    labels = draw.integers(0, 4, n)
    vectors = centres[labels] + draw.normal(size=(n, width)) * 0.7
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    return [(i, v.astype(np.float32).tolist(), int(k)) for i, (v, k) in enumerate(zip(vectors, labels))]


def slow_negatives(rows: list[tuple], step: int) -> list[tuple]:
    usable = [(i, [math.floor(256 * x) for x in v], k) for i, v, k in rows
              if None not in (i, v, k) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, v, k in usable:
        if a % step:
            continue
        scores = sorted(((-sum(x * y for x, y in zip(v, w)), i, other == k) for i, w, other in usable if i != a))
        for p, positive, _ in [s for s in scores if s[2]][:5]:
            near = [s for s in scores if not s[2] and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            out += [(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(near, 1)]
    return sorted(out)


def test_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(negatives, "TREE_ANCHORS", 7)
    rows = embeddings(600)
    nan, inf = float("nan"), float("inf")
    rows += [(1000, None, 1), (1010, rows[10][1], None), (None, rows[3][1], 1), (1020, [None] * 8, 1), (1030, [nan] + [0.1] * 7, 1),
             (1040, [-inf] + [0.1] * 7, 2), (1050, [], 1), (1060, [0.5, 0.5], 2), (1070, [0.0] * 8, 0), (1080, rows[20][1], rows[20][2]),
             (1081, rows[20][1], rows[20][2]), (1091, rows[5][1], 9), (1100, rows[5][1], 77)]
    frame = spark.createDataFrame(rows, ROWS).repartition(5).withColumn("id", F.lit("x")).withColumn("row", F.lit("y"))
    expected = slow_negatives(rows, 10)
    assert len(expected) > 1000
    for part_bytes in (10**9, 3000):
        found = hard_negatives(frame, "vec_id", "embedding", "label", "vec_id % 10 = 0", part_bytes=part_bytes)
        assert sorted(map(tuple, found.collect())) == expected


def test_bounds_spare_most_scores():
    rows = embeddings(3000, width=3)
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    vectors = np.floor(np.array([r[1] for r in rows]) * 256)
    tree = grow_tree(ids[:100], ids[:100], labels[:100], vectors[:100])
    goals = [[Goal(55_000, 60_000)] for _ in range(100)]
    assert search_block(tree, goals, ids, labels, vectors, False, 10) < 0.5 * 100 * 3000


def test_repeated_rows_and_empty_table(spark):
    none = spark.createDataFrame([], ROWS)
    assert hard_negatives(none, "vec_id", "embedding", "label", "true").collect() == []
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [0.9, 0.1], 0), (3, [0.5, 0.0], 1), (3, [0.5, 0.0], 1)]
    found = hard_negatives(spark.createDataFrame(rows, ROWS), "vec_id", "embedding", "label", "vec_id = 1").collect()
    assert sorted((r.anchor_id, r.positive_id, r["rank"], r.negative_id) for r in found) == [(1, 2, 1, 3)] * 2 + [(1, 2, 2, 3)] * 2
