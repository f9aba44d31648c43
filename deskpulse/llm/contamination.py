"""Benchmark passages in training documents, found through a positional inverted index.

The index can be stored and then serves any number of benchmark sets.  Each
of its rows covers a block of whole documents: the block's distinct words in
order, and for each the positions where it occurs.  A search cuts benchmark
items into windows of consecutive words.  In every block, a window's position
lists are shifted by the words' places in the window and intersected, rarest
word first, so most windows end after one or two short lists.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.storage import LARGE_ROWS, briefly_stored, small_batches, stored

BLOCK_WORDS = 1_000_000
BLOCK_ROWS = 100_000
GAP = 1_000  # unused positions between documents, so that no match spans two; bounds window length plus slop
PART_BYTES = 64_000_000  # of benchmark windows searched for at once
BROADCAST_ROWS = 100_000  # documents with hits that may be sent to every executor
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
INDEX_SCHEMA = "rows array<long>, sizes array<long>, words binary, counts binary, positions binary"
HITS_SCHEMA = "row long, n_words long, hits array<struct<start:long,end:long>>, items array<long>"


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return (text or b"").translate(FOLD).split()


class _Block:
    """Inverted file of some documents in the making.

    Words are kept as numbers, as a million of them would take far more memory as objects.
    """

    def __init__(self) -> None:
        self.rows: list[int] = []
        self.sizes: list[int] = []
        self.terms: dict[bytes, int] = defaultdict(count().__next__)
        self.term_of = array("i")

    def add(self, row: int, text: bytes | None) -> None:
        words = words_of(text)
        self.rows.append(row)
        self.sizes.append(len(words))
        self.term_of.extend(map(self.terms.__getitem__, words))

    def is_full(self) -> bool:
        return len(self.term_of) >= BLOCK_WORDS or len(self.rows) >= BLOCK_ROWS

    def finished(self) -> pa.RecordBatch:
        """The block as one row.  Positions are kept as differences, which compress well."""
        term_of = np.asarray(self.term_of, dtype=np.int32)
        gaps = np.repeat(np.arange(len(self.sizes), dtype=np.int64) * GAP, self.sizes)
        order = np.argsort(term_of, kind="stable")
        return pa.RecordBatch.from_pydict({
            "rows": [self.rows], "sizes": [self.sizes], "words": [b" ".join(self.terms)],
            "counts": [np.bincount(term_of, minlength=len(self.terms)).astype("<i4").tobytes()],
            "positions": [np.diff((np.arange(len(term_of)) + gaps)[order], prepend=0).astype("<i4").tobytes()],
        })


def build_index(docs: DataFrame, text: str, row: str) -> DataFrame:
    """Word positions of all documents, in blocks of about a million words.

    Store the result, with LARGE_ROWS, if it is searched more than once.  `row` is a long that tells rows apart.  Null texts have no words.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Block()
        for batch in batches:
            for key, content in zip(*batch.columns):  # one text at a time becomes a Python object
                block.add(key.as_py(), content.as_py())
                if block.is_full():
                    yield block.finished()
                    block = _Block()
        if block.rows:
            yield block.finished()

    content = docs.select(F.col(row).alias("row"), F.col(text).cast("binary").alias("text"))
    return content.mapInArrow(build, INDEX_SCHEMA)


def item_windows(items: DataFrame, text: str, key: str, length: int) -> DataFrame:
    """(window, item): every run of `length` words of each item, or all words of a shorter one."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, content in zip(batch["item"], batch["text"]):
                words = words_of(content)
                spans = range(max(1, len(words) - length + 1) if words else 0)
                yield pd.DataFrame({"window": [b" ".join(words[i : i + length]) for i in spans], "item": item})

    # Without null ids, which would turn the others into floating-point numbers.
    source = items.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("item"), F.col(text).cast("binary").alias("text"))
    return source.mapInPandas(cut, "window binary, item long").distinct()


class Windows(NamedTuple):
    """Distinct windows as word numbers, and the items that hold each.

    A window is filed under its word that fewest windows have, so that a block
    of documents passes over most windows at one look.
    """

    vocabulary: dict[bytes, int]
    words: np.ndarray  # a row per window, filled up with its first word
    lengths: np.ndarray
    rarest: np.ndarray
    items: list[list[int]]

    def within(self, held: np.ndarray) -> np.ndarray:
        """Numbers of the windows of which all words are held."""
        likely = np.flatnonzero(held[self.rarest])
        return likely[held[self.words[likely]].all(axis=1)]


def _compile(rows: list) -> Windows:
    items: dict[bytes, list[int]] = defaultdict(list)
    for window, item in rows:
        items[bytes(window)].append(item)
    vocabulary: dict[bytes, int] = {}
    split = [[vocabulary.setdefault(w, len(vocabulary)) for w in window.split()] for window in items]
    lengths = np.array([len(w) for w in split], dtype=np.int64)
    longest = int(lengths.max(initial=1))
    words = np.array([w + w[:1] * (longest - len(w)) for w in split], dtype=np.int32).reshape(-1, longest)
    uses = np.bincount(words.ravel(), minlength=len(vocabulary))
    rarest = np.take_along_axis(words, uses[words].argmin(axis=1)[:, None], axis=1)[:, 0] if len(words) else np.zeros(0, np.int64)
    return Windows(vocabulary, words, lengths, rarest, list(items.values()))


def _near(sorted_values: np.ndarray, wanted: np.ndarray, slop: int) -> np.ndarray:
    """Which of `wanted` have a value at most `slop` away."""
    low = np.searchsorted(sorted_values, wanted - slop, side="left")
    return np.searchsorted(sorted_values, wanted + slop, side="right") > low


def _search_block(block, windows: Windows, slop: int) -> pd.DataFrame:
    """Hits of all windows in one block, one row per document."""
    counts = np.frombuffer(block.counts, dtype="<i4").astype(np.int64)
    positions = np.cumsum(np.frombuffer(block.positions, dtype="<i4"), dtype=np.int64)
    ends = np.cumsum(counts)
    place = np.full(len(windows.vocabulary), -1, dtype=np.int64)
    for i, word in enumerate(block.words.split()):
        number = windows.vocabulary.get(word)
        if number is not None:
            place[number] = i
    sizes = np.asarray(block.sizes, dtype=np.int64)
    starts = np.cumsum(sizes) - sizes + np.arange(len(sizes)) * GAP
    spans: dict[int, list[tuple[int, int]]] = defaultdict(list)
    found: dict[int, set[int]] = defaultdict(set)
    for number in windows.within(place >= 0).tolist():
        items, terms = windows.items[number], place[windows.words[number, : windows.lengths[number]]]
        at = None
        for k in np.argsort(counts[terms], kind="stable"):
            listed = positions[ends[terms[k]] - counts[terms[k]] : ends[terms[k]]]
            at = listed - k if at is None else at[_near(listed, at + k, slop)]
            if not len(at):
                break
        for doc, start in zip((np.searchsorted(starts, at + slop, side="right") - 1).tolist(), at.tolist()):
            first = max(0, start - int(starts[doc]))
            spans[doc].append((first, min(int(sizes[doc]), start - int(starts[doc]) + len(terms))))
            found[doc].update(items)
    hits = [[{"start": a, "end": b} for a, b in _merged(spans[d])] if d in spans else [] for d in range(len(sizes))]
    return pd.DataFrame({"row": block.rows, "n_words": sizes, "hits": hits,
                         "items": [sorted(found[d]) if d in found else [] for d in range(len(sizes))]})


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of half-open spans."""
    joined: list[list[int]] = []
    for a, b in sorted(spans):
        if joined and a <= joined[-1][1]:
            joined[-1][1] = max(b, joined[-1][1])
        else:
            joined.append([a, b])
    return [(a, b) for a, b in joined]


def search(index: DataFrame, windows: DataFrame, slop: int = 0, part_bytes: int = PART_BYTES) -> DataFrame:
    """One row per indexed document: row, n_words, hits (spans of word numbers) and items.

    With `slop` 0 a window must occur word for word.  Otherwise its words may
    each stand up to `slop` places from where an exact match would have them,
    counted from the rarest word.  Windows are searched in parts of about
    `part_bytes`, so any number of benchmark items can be given.
    """
    spark = index.sparkSession
    windows = stored(windows.filter(F.col("item").isNotNull()), "windows")
    total = windows.agg(F.sum(F.octet_length("window") + 16)).first()[0] or 0
    parts = total // (part_bytes) + 1
    found = None
    for part in range(parts):
        rows = windows.filter(F.pmod(F.xxhash64("window"), F.lit(parts)) == part).collect()  # about part_bytes
        shared = spark.sparkContext.broadcast(_compile(rows))

        def look(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for block in batch.itertuples(index=False):
                    yield _search_block(block, shared.value, slop)

        hits = index.mapInPandas(look, HITS_SCHEMA)
        if parts > 1:  # so that no two parts stay in memory
            hits = stored(hits, "part-hits")
            shared.unpersist()
        found = hits if found is None else found.unionByName(hits)
    if parts == 1:
        return found
    union = F.udf(lambda spans: [{"start": a, "end": b} for a, b in _merged([(s["start"], s["end"]) for s in spans])],
                  "array<struct<start:long,end:long>>", useArrow=True)
    return found.groupBy("row").agg(
        F.first("n_words").alias("n_words"), union(F.flatten(F.collect_list("hits"))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )


def find_contamination(
    docs: DataFrame, text: str, benchmark: DataFrame, item_text: str, item_id: str, window: int = 10, slop: int = 0
) -> DataFrame:
    """Add n_words, hits and items to `docs`: which words lie in passages of which benchmark items.

    hits has half-open spans of word numbers; items the ids (long) of items
    with a window in the document, each once.  Items with fewer words than
    `window` are searched for whole; items without words or id are passed
    over.  Null and empty texts have no words and no hits.  Columns of these
    names in the input are replaced.
    """
    if not 1 <= window + slop < GAP:
        raise ValueError(f"window plus slop must be below {GAP}")
    kept = [c for c in docs.columns if c not in ("n_words", "hits", "items")]
    rows = stored(docs.select(F.struct(*kept).alias("_doc"), F.monotonically_increasing_id().alias("_row")), "documents")
    index = build_index(rows.select("_row", F.col(f"_doc.{text}").alias("text")), "text", "_row")
    with small_batches(docs.sparkSession), briefly_stored(index, "word-positions", **LARGE_ROWS) as index:
        found = search(index, item_windows(benchmark, item_text, item_id, window), slop)
        found = stored(found.filter(F.size("hits") > 0).select("row", "hits", "items"), "passages")
    if found.count() > BROADCAST_ROWS:  # Spark would judge by the files, which are far smaller than the rows in memory
        found = found.hint("merge")
    n_words = F.coalesce(F.regexp_count(F.col(f"_doc.{text}"), F.lit(WORD)), F.lit(0)).cast("long")
    listed = [F.coalesce(c, F.array().cast(found.schema[c].dataType)).alias(c) for c in ("hits", "items")]
    return rows.join(found, F.col("_row") == F.col("row"), "left").select("_doc.*", n_words.alias("n_words"), *listed)
