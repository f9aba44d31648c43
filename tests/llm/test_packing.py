"""Every token of every document is placed once, and few sequences are needed."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from deskpulse.llm import packing
from deskpulse.llm.packing import exact_patterns, fit_counts, pack, plan_sequences, token_pieces
from deskpulse.llm.storage import small_batches
from deskpulse.llm.tokens import encode, load_vocabulary
from tests.llm.rows import DOCS, odd_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check_placement(rows, capacity: int) -> int:
    """Sequences are filled from 0 without gaps or overlaps; returns how many there are."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_documents_come_back_from_their_sequences(spark):
    rows = odd_documents()
    pieces = token_pieces(spark.createDataFrame(rows, DOCS), "text", PATH, 512, 0)
    packed = pack(pieces, 512).collect()
    check_placement(packed, 512)
    vocabulary = load_vocabulary(PATH)
    expected = Counter(tuple(encode(r[1] or "", vocabulary).tolist() + [0]) for r in rows)
    documents = defaultdict(list)
    for row in packed:
        documents[row.doc_id, row.text].append(row)
    found = Counter()
    for (_, text), parts in documents.items():
        copies = sum(p.piece == 0 for p in parts)
        one = {p.piece: p for p in parts}
        assert len(parts) == copies * len(one)
        ids = np.concatenate([np.frombuffer(one[i].ids, "<u4") for i in range(len(one))])
        assert [one[i].start for i in range(len(one))] == np.cumsum([0, *(one[i].length for i in range(len(one) - 1))]).tolist()
        assert all(one[i].length == 512 for i in range(1, len(one)))
        found[tuple(ids.tolist())] += copies
    assert found == expected


@pytest.mark.parametrize("seed", range(4))
def test_plan_uses_each_piece_once_and_few_sequences(seed):
    draw = random.Random(seed)
    capacity = 256
    lengths = [min(capacity, 1 + int(draw.expovariate(1 / draw.choice([15, 60, 150])))) for _ in range(20_000)]
    histogram = np.bincount(lengths, minlength=capacity + 1)
    plan = plan_sequences(histogram)
    used = Counter()
    for pattern, times in plan:
        assert 0 < sum(pattern) <= capacity and times > 0
        for n in pattern:
            used[n] += times
    assert used == Counter(lengths)
    fewest = -(-sum(lengths) // capacity)
    assert sum(times for _, times in plan) <= fewest * 1.01 + 2


def test_fit_reproduces_a_histogram_made_of_patterns():
    capacity = 40
    patterns = exact_patterns(capacity)
    assert (patterns.sum(axis=1) == capacity).all() and len(np.unique(patterns, axis=0)) == len(patterns)
    made = np.bincount(patterns[::3].ravel(), minlength=capacity + 1) * 50.0
    made[0] = 0
    x = fit_counts(patterns, made, steps=400)
    used = np.bincount(patterns.ravel(), weights=np.repeat(x, 3), minlength=capacity + 1)
    assert (x >= 0).all()
    assert np.abs(used[1:] - made[1:]).sum() < 0.02 * made.sum()


def test_equal_pieces_clashing_names_and_bad_lengths(spark):
    rows = spark.createDataFrame([(3, 9)] * 5, "length long, offset long")
    placed = pack(rows, 7)
    assert placed.columns == ["length", "sequence_id", "offset"]
    assert check_placement(placed.collect(), 7) == 3
    assert pack(rows.limit(0), 7).collect() == []
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([(8,)], "length long"), 7)


def test_pieces_are_numbered_beside_a_single_python_step(spark, monkeypatch):
    """A second one in the same stage would double the Python processes of every executor."""
    written, stored = {}, packing.stored

    def noted(df, label):
        written[label] = df
        return stored(df, label)

    monkeypatch.setattr(packing, "stored", noted)
    pack(token_pieces(spark.createDataFrame(odd_documents(), DOCS), "text", PATH, 512, 0), 512)
    plan = written["pieces"]._jdf.queryExecution().executedPlan().toString()
    assert sum("EvalPython" in line and "[" in line for line in plan.splitlines()) == 1


def test_batches_of_long_texts_are_small(spark):
    """Else a Python process would hold ten thousand texts of any length at once."""

    @F.pandas_udf("long")
    def together(texts: pd.Series) -> pd.Series:
        return pd.Series([len(texts)] * len(texts))

    texts = spark.range(400, numPartitions=1).select(together(F.repeat(F.col("id").cast("string"), F.lit(50_000))).alias("n"))
    with small_batches(spark):
        assert texts.agg(F.max("n")).first()[0] < 200
