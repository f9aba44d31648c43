"""Importance resampling: draw documents so that the sample resembles a target collection.

Documents and target texts are compared by their runs of one to three words,
hashed into buckets.  A bucket's gain is the logarithm of its share in the
target over its share in the documents; a document's weight is the sum of
gains over its runs.  Adding Gumbel noise to the weights and taking the
greatest sums draws without replacement in proportion to the weights.

Texts repeat most of their runs, so a run's bucket is computed once per block
of texts: runs are kept in an open-addressed table, and each occurrence only
remembers its slot there.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import repeat
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.contamination import words_of
from deskpulse.llm.storage import stored

LONGEST_RUN = 3
BUCKETS = 10_000
BLOCK_WORDS = 100_000
SHORT_WORD = 64  # bytes
GAIN_SCALE = 1000  # gains and noise are whole thousandths, so sums don't depend on their order


class Piece(NamedTuple):
    """Part of a text; runs count that start in its first `own` words."""

    text: int
    words: list[bytes]
    own: int


class Runs(NamedTuple):
    """The word runs of some pieces."""

    text: np.ndarray  # of each occurrence: number of its text
    slot: np.ndarray  # of each occurrence
    bucket: np.ndarray  # of each slot
    count: np.ndarray  # of each slot: occurrences


def fill_table(keys: np.ndarray, content: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slot of every value of `content`, and for every slot the place of one value that it stands for (-1: free).

    Equal values share a slot, different ones never do.  Values start at the
    slot their key names.  In each round, values at a free slot claim it, those
    that equal the slot's owner stay, and all others move on to the next slot.
    """
    size = 1 << (2 * len(keys)).bit_length()
    slot = (keys & np.uint64(size - 1)).astype(np.int64)
    owner = np.full(size, -1)
    moving = np.arange(len(keys))
    while len(moving):
        at = slot[moving]
        free = owner[at] < 0
        owner[at[free]] = moving[free]
        moving = moving[content[owner[at]] != content[moving]]
        slot[moving] = (slot[moving] + 1) % size
    return slot, owner


@lru_cache(maxsize=SHORT_WORD + 1)
def _crc_shift(n_bytes: int) -> np.ndarray:
    """What a CRC-32 turns into when `n_bytes` zero bytes follow, for each of its four bytes."""
    zeros = bytes(n_bytes)
    return np.array([[crc32(zeros, b << 8 * k) ^ crc32(zeros) for b in range(256)] for k in range(4)], np.uint32)


def joined_crc(first: np.ndarray, second: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """CRC-32 of two texts in a row from the CRC-32 of each and the size of the second, at most SHORT_WORD bytes."""
    sizes, kind = np.unique(n_bytes, return_inverse=True)
    shift = np.array([_crc_shift(int(n)) for n in sizes], np.uint32).reshape(-1, 4, 256)
    moved = second.copy()
    for k in range(4):
        moved ^= shift[kind, k, (first >> np.uint32(8 * k)) & np.uint32(255)]
    return moved


def find_runs(pieces: list[Piece]) -> Runs:
    """All runs of 1 to LONGEST_RUN consecutive words."""
    words = [w for piece in pieces for w in piece.words]
    sizes = np.fromiter((len(p.words) for p in pieces), np.int64, len(pieces))
    own = np.fromiter((p.own for p in pieces), np.int64, len(pieces))
    text = np.repeat(np.fromiter((p.text for p in pieces), np.int64, len(pieces)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(words))  # words from here to the piece's end
    starts = left > np.repeat(sizes - own, sizes)

    coded = pa.array(words, pa.binary()).dictionary_encode()
    terms, term = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    digest = np.fromiter(map(xxhash.xxh64_intdigest, terms), np.uint64, len(terms))[term]
    # A run is named by its words' numbers, as digits of one number; a piece has too few words for an overflow.
    places, keys, names = [], [], []
    key, name = np.zeros(len(words), np.uint64), np.zeros(len(words), np.int64)
    for n in range(LONGEST_RUN):
        key, name = key[: len(words) - n], name[: len(words) - n]
        key = (key ^ digest[n:]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(32)
        name = name * (len(terms) + 1) + term[n:] + 1
        place = np.flatnonzero(starts[: len(name)] & (left[: len(name)] > n))
        places.append(place)
        keys.append(key[place])
        names.append(name[place])
    place = np.concatenate(places)
    slot, owner = fill_table(np.concatenate(keys), np.concatenate(names))

    taken = np.flatnonzero(owner >= 0)
    first, length = place[owner[taken]], 1 + np.searchsorted(np.cumsum([len(p) for p in places]), owner[taken], side="right")
    alone = np.fromiter(map(crc32, terms), np.uint32, len(terms))
    spaced = np.fromiter(map(crc32, terms, repeat(crc32(b" "))), np.uint32, len(terms))  # with a space before the word
    width = np.fromiter(map(len, terms), np.int64, len(terms)) + 1
    value, far = alone[term[first]] if len(terms) else alone, np.zeros(len(taken), bool)
    for n in range(1, LONGEST_RUN):
        longer = np.flatnonzero(length > n)
        further = term[first[longer] + n]
        far[longer] |= width[further] > SHORT_WORD
        value[longer] = joined_crc(value[longer], spaced[further], np.minimum(width[further], SHORT_WORD))
    for k in np.flatnonzero(far).tolist():  # the few runs with an overlong word
        value[k] = crc32(b" ".join(words[first[k] : first[k] + length[k]]))
    bucket = np.zeros(len(owner), np.int64)
    bucket[taken] = value % BUCKETS
    return Runs(text[place], slot, bucket, np.bincount(slot, minlength=len(owner)))


def _blocks(texts: Iterable[bytes | None]) -> Iterator[list[Piece]]:
    """All texts in order, BLOCK_WORDS at a time; longer ones are cut into pieces that overlap by a run less one word."""
    block, size = [], 0
    for number, text in enumerate(texts):
        words = words_of(text)
        for at in range(0, max(1, len(words)), BLOCK_WORDS):
            own = min(BLOCK_WORDS, len(words) - at)
            block.append(Piece(number, words[at : at + own + LONGEST_RUN - 1], own))
            size += own
            if size >= BLOCK_WORDS:
                yield block
                block, size = [], 0
    if block:
        yield block


def bucket_counts(docs: DataFrame, text: str) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for block in _blocks(batch["text"]):
                runs = find_runs(block)
                np.add.at(total, runs.bucket, runs.count)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    per_task = docs.select(F.col(text).cast("binary").alias("text")).mapInPandas(count, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in per_task.groupBy("bucket").agg(F.sum("n")).collect():  # at most BUCKETS rows
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in `target` over that in `source`, one added to every count."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([
        math.floor(GAIN_SCALE * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
        for s, t in zip(source.tolist(), target.tolist())
    ])


def weigh(text: Column, gains: np.ndarray) -> Column:
    """Struct of n_words, n_features (word runs) and weight (their summed gains) of a text column."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def measure(texts: pd.Series) -> pd.DataFrame:
        total = np.zeros((3, len(texts)))
        for block in _blocks(texts):
            runs = find_runs(block)
            np.add.at(total[0], [p.text for p in block], [p.own for p in block])
            total[1] += np.bincount(runs.text, minlength=len(texts))
            total[2] += np.bincount(runs.text, weights=gains[runs.bucket][runs.slot], minlength=len(texts))
        return pd.DataFrame(total.T.astype(np.int64), columns=["n_words", "n_features", "weight"])

    return measure(text.cast("binary"))


def resample(
    docs: DataFrame, text: str, id: str, target: DataFrame, target_text: str, percent: int = 5, min_words: int = 20, seed: int = 42
) -> DataFrame:
    """Draw `percent` of the documents with at least `min_words` words, the more likely the more they resemble `target`.

    Returns the columns of `docs` but the text, with n_words, n_features,
    weight, score and rank: 1, 2, 3... for drawn documents in falling order of
    score (ties: smaller id first), null for others.  To get the drawn texts,
    join the ids back.  The noise depends on `seed` and id only, so a run can be
    repeated.  Null and wordless texts have weight 0 and are never drawn while
    `min_words` is positive.  Null ids share one noise value and come last among
    ties; equal rows are drawn separately.  An empty target makes rare buckets
    weigh more.  Columns of the added names in the input are replaced.
    """
    added = ("n_words", "n_features", "weight", "score", "rank")
    kept = [c for c in docs.columns if c not in (text, *added)]
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, target_text))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-GAIN_SCALE * F.log(-F.log(uniform)))
    weighed = docs.select(
        F.struct(*kept, F.lit(None).alias("_")).alias("_doc"), F.col(id).alias("_id"), noise.alias("_noise"),
        weigh(F.col(text), gains).alias("_m"),
    )
    weighed = stored(weighed, "weights").select(  # finding ranges reads all rows twice
        "_doc", "_id", "_m", (F.col("_m.weight") + F.col("_noise")).alias("_score"), (F.col("_m.n_words") >= min_words).alias("_fit")
    )

    # One global order, cut into ranges; a row's rank is its place in its range plus the rows of earlier ranges.
    order = [F.col("_fit").desc(), F.col("_score").desc(), F.col("_id").asc_nulls_last()]
    ranges = stored(weighed.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ordered-weights")
    totals = ranges.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.count_if("_fit").alias("_fits"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    bases = totals.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    drawn = (totals.agg(F.sum("_fits")).first()[0] or 0) * percent // 100
    place = F.col("_before") + F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return ranges.join(bases, "_part").withColumn("_place", place).select(
        *[F.col("_doc")[c].alias(c) for c in kept], "_m.*", F.col("_score").alias("score"),
        F.when(F.col("_fit") & (F.col("_place") <= drawn), F.col("_place")).alias("rank"),
    )
