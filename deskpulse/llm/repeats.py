"""Removal of passages that already stand earlier in the documents.

A window is a fixed number of consecutive words.  Of all windows with equal
words, the one that starts first stays and the others go.  Comparing every
window with every other through a shuffle would move far more bytes than the
documents hold, so windows are sifted first:

1. A window's mark is the lowest hash among its short word runs.  Equal windows
   have equal marks, and neighbouring windows mostly share theirs, so marks
   are few.  Those found in one document only clear all their windows.
2. Windows left in doubt are grouped by hash, and each document learns which
   of its windows are the first of their kind.
3. Every other window in doubt is removed, as are repeats inside a document.

All groups are counts or minima, which Spark combines within each task, so a
passage found in every document costs one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK_WORDS = 6
BLOCK_BYTES = 4_000_000  # of text hashed at once; a text stays whole
LAST = 2**63 - 1  # stands for a null id


class Windows(NamedTuple):
    """The windows of a block of texts, in order."""

    text: np.ndarray  # number of the text
    start: np.ndarray  # place of the first word in the block
    hash: np.ndarray
    mark: np.ndarray


def _run_hashes(digest: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of `length` words, given the words' hashes."""
    n = max(0, len(digest) - length + 1)
    value = np.zeros(n, np.uint64)
    for k in range(length):
        value ^= digest[k : k + n]
        value *= np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(32)
    return value


def find_windows(texts: list[list[bytes]], length: int) -> Windows:
    """All windows of `length` words of texts given as words."""
    n_words = np.fromiter(map(len, texts), np.int64, len(texts))
    total = int(n_words.sum())
    digest = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(texts)), np.uint64, total)
    whole = _run_hashes(digest, length)
    short = min(MARK_WORDS, length)
    runs = _run_hashes(digest, short)
    lowest = runs[: len(whole)].copy()
    for k in range(1, length - short + 1):
        np.minimum(lowest, runs[k : k + len(whole)], out=lowest)
    left = np.repeat(np.cumsum(n_words), n_words) - np.arange(total)
    start = np.flatnonzero(left[: len(whole)] >= length)
    text = np.repeat(np.arange(len(texts)), n_words)[start]
    return Windows(text, start, whole[start].view(np.int64), lowest[start].view(np.int64))


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[list[bytes]]]]:
    """Rows a few megabytes at a time, with the words of their texts."""
    for batch in batches:
        size = batch["text"].map(lambda t: len(t or b"")).cumsum() // BLOCK_BYTES
        for _, part in batch.groupby(size, sort=False):
            yield part.reset_index(drop=True), [(t or b"").split() for t in part["text"]]


def _listed(windows: np.ndarray, text: np.ndarray, lists: pd.Series) -> np.ndarray:
    """Whether each window's value is in the list of its text."""
    lists = [np.zeros(0, np.int64) if x is None else x for x in lists]
    owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    of_text = lambda values, text: values ^ (text * 0x2545F4914F6CDD1D)
    with np.errstate(over="ignore"):
        return np.isin(of_text(windows, text), of_text(np.concatenate([np.zeros(0, np.int64), *lists]), owner))


def _distinct(part: pd.DataFrame, text: np.ndarray, value: np.ndarray) -> pd.DataFrame:
    """(id, value), each once per text."""
    pairs = pd.DataFrame({"text": text, "value": value}).drop_duplicates()
    return pd.DataFrame({"id": part["id"].to_numpy()[pairs["text"]], "value": pairs["value"].to_numpy()})


def remove_repeats(docs: DataFrame, text: str, id: str, length: int = 20) -> DataFrame:
    """Remove every word covered by a window of `length` words that also starts earlier.

    Earlier means in a document of a smaller `id` (a whole number), or further
    up in the same document.  Windows are compared in the given texts, not in
    what is left of them.  Words are separated by white space and compared as
    they are.  Adds n_words, n_removed and kept_text, the words left over,
    joined by one space.

    Null, empty and short texts have no windows and lose nothing; null ids come
    last.  Documents that share an id aren't earlier than one another, so all
    of them keep what they share.  Columns of the added names in the input are
    replaced.  Windows are told apart by 64-bit hashes.
    """
    kept = [c for c in docs.columns if c not in ("n_words", "n_removed", "kept_text")]
    order = F.coalesce(F.col(id).cast("long"), F.lit(LAST))
    rows = docs.select(F.struct(*kept).alias("_doc"), order.alias("id"))

    def marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, words in _blocks(batches):
            found = find_windows(words, length)
            yield _distinct(part, found.text, found.mark)

    def doubtful(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Takes whole rows, so that Spark shuffles the documents once for this step and the last.
        frames = (
            pd.DataFrame({"id": b["id"].to_numpy(), "text": b["_doc"].field(text).cast(pa.binary()).to_pylist(),
                          "cleared": b["cleared"].to_pandas()})
            for b in batches
        )
        for part, words in _blocks(frames):
            found = find_windows(words, length)
            doubt = ~_listed(found.mark, found.text, part["cleared"])
            yield pa.RecordBatch.from_pandas(_distinct(part, found.text[doubt], found.hash[doubt]), preserve_index=False)

    def shorten(contents: pd.Series, cleared: pd.Series, firsts: pd.Series) -> pd.DataFrame:
        results = []
        for part, words in _blocks(iter([pd.DataFrame({"text": contents, "cleared": cleared, "firsts": firsts})])):
            found = find_windows(words, length)
            again = pd.DataFrame({"text": found.text, "hash": found.hash}).duplicated().to_numpy()
            gone = again | ~(_listed(found.mark, found.text, part["cleared"]) | _listed(found.hash, found.text, part["firsts"]))
            ends = np.cumsum([0, *map(len, words)])
            edges = np.zeros(ends[-1] + length + 1, np.int64)
            edges[found.start[gone]] += 1
            edges[found.start[gone] + length] -= 1
            left = np.cumsum(edges) == 0
            for own, a, b in zip(words, ends[:-1].tolist(), ends[1:].tolist()):
                stay = own if left[a:b].all() else [w for w, stays in zip(own, left[a:b].tolist()) if stays]
                results.append((b - a, b - a - len(stay), b" ".join(stay).decode()))
        return pd.DataFrame(results, columns=["n_words", "n_removed", "kept_text"])

    lists = lambda pairs, name: pairs.groupBy("id").agg(F.collect_list("value").alias(name))  # no longer than the document
    texts = docs.select(order.alias("id"), F.col(text).cast("binary").alias("text"))
    shared = texts.mapInPandas(marks, "id long, value long").groupBy("value").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id"))
    judged = rows.join(lists(shared.filter("n = 1"), "cleared"), "id", "left")
    first = judged.mapInArrow(doubtful, "id long, value long").groupBy("value").agg(F.min("id").alias("id"))

    shorten = F.pandas_udf(shorten, "n_words long, n_removed long, kept_text string")
    return judged.join(lists(first, "firsts"), "id", "left").select(
        "_doc", shorten(F.col(f"_doc.{text}").cast("binary"), "cleared", "firsts").alias("_new")
    ).select("_doc.*", "_new.*")
