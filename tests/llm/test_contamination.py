"""Hits equal those of a search through every word of every document."""

from __future__ import annotations

import re
import tracemalloc

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from deskpulse.llm import contamination
from deskpulse.llm.contamination import _Block, _compile, build_index, find_contamination, item_windows, search
from deskpulse.llm.storage import LARGE_ROWS, briefly_stored
from tests.llm.rows import DOCS, odd_documents, prose

ITEMS = "item_id long, text string"


def words_of(text: str | None) -> list[str]:
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def slow_search(text: str | None, items: list[tuple], length: int) -> tuple[int, int, list[int]]:
    """Number of words, of words hit, and the items found."""
    words, hit, found = words_of(text), set(), set()
    for item, content in items:
        own = words_of(content)
        for i in range(max(1, len(own) - length + 1) if own and item is not None else 0):
            window = own[i : i + length]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(item)
    return len(words), len(hit), sorted(found)


@pytest.fixture(scope="module")
def benchmark() -> list[tuple]:
    long = prose(21, 40)
    return [(1, long), (2, "Short, item!"), (3, None), (4, ""), (None, prose(22, 12)), (5, long), (5, "green hills"), (6, prose(23, 10)),
            (7, "a a a a a a a a a a a a")]


@pytest.fixture(scope="module")
def documents(benchmark) -> list[tuple]:
    passage = " ".join(benchmark[0][1].split()[5:25])
    more = [prose(31, 30) + " " + passage + " " + prose(32, 30), passage.upper(), "short; ITEM", "short", "item short",
            f"{passage} {passage}", "a " * 40, benchmark[7][1], " ".join(benchmark[0][1].split()[:9])]
    return [r for r in odd_documents() if len(r[1] or "") < 20_000] + [(200 + i, t, "en", "s", 1) for i, t in enumerate(more)]


def check(found, benchmark) -> None:
    for row in found:
        n_hit = sum(h.end - h.start for h in row.hits)
        assert (row.n_words, n_hit, row["items"]) == slow_search(row.text, benchmark, 10), row.doc_id


def test_documents(spark, benchmark, documents):
    docs = spark.createDataFrame(documents, DOCS)
    found = find_contamination(docs, "text", spark.createDataFrame(benchmark, ITEMS), "text", "item_id", window=10)
    rows = found.collect()
    assert len(rows) == len(documents) and any(r["items"] for r in rows)
    check(rows, benchmark)


def test_many_parts_give_the_same_hits(spark, benchmark, documents):
    rows = [(i, r[1]) for i, r in enumerate(documents)]
    index = build_index(spark.createDataFrame(rows, "row long, text string"), "text", "row")
    windows = item_windows(spark.createDataFrame(benchmark, ITEMS), "text", "item_id", 10)
    one, many = (sorted(search(index, windows, part_bytes=size).collect()) for size in (10**9, 500))
    assert one == many


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "x y one two and three z"), (2, "three two one"), (3, "one q q q q two three")], "row long, text string")
    items = spark.createDataFrame([(9, "one two three")], ITEMS)
    index, windows = build_index(docs, "text", "row"), item_windows(items, "text", "item_id", 3)
    assert {r.row for r in search(index, windows, slop=1).collect() if r["items"]} == {1}
    assert {r.row for r in search(index, windows).collect() if r["items"]} == set()


def test_empty_tables(spark, benchmark, documents):
    docs, items = spark.createDataFrame(documents, DOCS), spark.createDataFrame(benchmark, ITEMS)
    assert find_contamination(docs.limit(0), "text", items, "text", "item_id").collect() == []
    assert all(r.hits == [] for r in find_contamination(docs, "text", items.limit(0), "text", "item_id").collect())


def test_large_ids_stay_exact_beside_nulls(spark):
    large = 2**60 + 1
    passage = prose(41, 30)
    items = spark.createDataFrame([(large, passage), (None, passage)], ITEMS).coalesce(1)
    docs = spark.createDataFrame([(1, passage)], "doc_id long, text string")
    assert find_contamination(docs, "text", items, "text", "item_id").first()["items"] == [large]


def test_blocks_pass_over_windows_they_cannot_hold():
    windows = _compile([(f"common words {i} {'x' * (i % 3 + 1)}".encode(), i) for i in range(1000)])
    held = np.array([w in (b"common", b"words", b"x", b"7", b"9") for w in windows.vocabulary])
    assert [windows.items[n] for n in windows.within(held)] == [[9]]


def test_stored_index_has_small_row_groups(spark):
    """Else tasks would hold a hundred blocks of a million words at once."""
    blocks = spark.range(12, numPartitions=1).select(F.expr("transform(sequence(1, 100000), i -> uuid())").cast("string").cast("binary").alias("words"))
    with briefly_stored(blocks, "blocks", **LARGE_ROWS) as stored_blocks:
        (file,) = stored_blocks.inputFiles()
        assert pq.ParquetFile(file.removeprefix("file://")).num_row_groups > 1 and stored_blocks.count() == 12


def test_many_documents_with_hits_are_not_broadcast(spark, monkeypatch, benchmark, documents):
    docs, items = spark.createDataFrame(documents, DOCS), spark.createDataFrame(benchmark, ITEMS)
    few = find_contamination(docs, "text", items, "text", "item_id")
    monkeypatch.setattr(contamination, "BROADCAST_ROWS", 1)
    many = find_contamination(docs, "text", items, "text", "item_id")
    assert "BroadcastHashJoin" not in many._jdf.queryExecution().executedPlan().toString()
    assert sorted(many.collect(), key=str) == sorted(few.collect(), key=str)


def test_words_of_a_block_take_few_bytes_each():
    """As objects they would take about fifty each, for every task at once."""
    text = prose(51, 1000).encode()
    tracemalloc.start()
    try:
        block = _Block()
        for row in range(200):
            block.add(row, text)
        held, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(block.term_of) >= 200_000 and held < 10 * len(block.term_of)
