"""Packing of tokenised documents into fixed-length training sequences.

Only the histogram of piece lengths decides the plan, so its size depends on
the sequence length and not on the number of documents:

1. list every pattern of two or three lengths that fills a sequence exactly;
2. fit how often each pattern is used to the histogram by non-negative least
   squares, short lengths weighing less because they fit anywhere;
3. round the fitted counts, largest first, to what the histogram still holds;
4. pack the lengths left over by best fit, whole groups of equal pieces at a time.

Pieces are then numbered within their length, and number ranges map to
sequences.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.storage import small_batches, stored
from deskpulse.llm.tokens import token_ids

FIT_STEPS = 40


class Slots(NamedTuple):
    """Runs of equal pieces: pieces `first`.. of `length` go to sequences `sequence`.. at `offset`."""

    key: np.ndarray  # length * 2**40 + first, ascending
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def exact_patterns(capacity: int) -> np.ndarray:
    """Rows (a, b, c) with a >= b >= c >= 0, b >= 1 and a + b + c == capacity."""
    b = np.arange(1, capacity)
    rows = []
    for c in range(0, capacity // 3 + 1):
        middle = b[(b >= max(c, 1)) & (capacity - b - c >= b)]
        rows.append(np.column_stack([capacity - middle - c, middle, np.full(len(middle), c)]))
    return np.concatenate(rows)


def fit_counts(patterns: np.ndarray, histogram: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """Non-negative x with small weighted squares of (pieces used by x) - histogram.

    Multiplicative steps keep x non-negative and never raise the error.
    """
    capacity = len(histogram) - 1
    weight = np.linspace(0.1, 1.0, capacity + 1)
    weight[0] = 0.0
    flat = patterns.ravel()
    per_pattern = lambda v: v[flat].reshape(patterns.shape).sum(axis=1)
    target = per_pattern(weight * histogram)
    x = target / max(target.sum(), 1e-300) * histogram[1:].sum() / 2
    for _ in range(steps):
        used = np.bincount(flat, weights=np.repeat(x, patterns.shape[1]), minlength=capacity + 1)
        x *= target / np.maximum(per_pattern(weight * used), 1e-12)
    return x


def plan_sequences(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in one sequence, number of such sequences) that use up the histogram.

    `histogram[n]` is the number of pieces of n tokens; its last index is the
    capacity of a sequence.
    """
    left = [int(n) for n in histogram]
    capacity = len(left) - 1
    plan: list[tuple[tuple[int, ...], int]] = []
    if left[capacity]:
        plan.append(((capacity,), left[capacity]))
        left[capacity] = 0
    if not any(left[1:]):
        return plan
    patterns = exact_patterns(capacity)
    present = np.array([True, *(n > 0 for n in left[1:])])
    patterns = patterns[present[patterns].all(axis=1)]
    if len(patterns):
        x = fit_counts(patterns, np.array(left, dtype=float))
        used = np.flatnonzero(x > 0.5)
        for i in used[np.argsort(-x[used], kind="stable")]:
            pattern = tuple(int(n) for n in patterns[i] if n)
            times = min(round(x[i]), *(left[n] // pattern.count(n) for n in pattern))
            if times:
                plan.append((pattern, times))
                for n in pattern:
                    left[n] -= times
    return plan + _best_fit(left)


def _best_fit(left: list[int]) -> list[tuple[tuple[int, ...], int]]:
    """Longest pieces first, each into the fullest open sequences that take it."""
    capacity = len(left) - 1
    open_by_room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    rooms: list[int] = []

    def put(pattern: tuple[int, ...], times: int, room: int) -> None:
        if times:
            if not open_by_room[room]:
                insort(rooms, room)
            open_by_room[room].append((pattern, times))

    for n in range(capacity, 0, -1):
        while left[n]:
            at = bisect_left(rooms, n)
            room = rooms[at] if at < len(rooms) else capacity
            if at < len(rooms):
                pattern, times = open_by_room[room].pop()
                if not open_by_room[room]:
                    rooms.pop(at)
            else:
                pattern, times = (), -(-left[n] // (capacity // n))
            each = room // n
            full = min(times, left[n] // each)
            put(pattern + (n,) * each, full, room - n * each)
            left[n] -= full * each
            rest = min(left[n], each) if full < times else 0
            put(pattern + (n,) * rest, 1 if rest else 0, room - n * rest)
            left[n] -= rest
            put(pattern, times - full - (1 if rest else 0), room)
    return [group for groups in open_by_room.values() for group in groups if group[0]]


def slots_of(plan: list[tuple[tuple[int, ...], int]]) -> Slots:
    """Where the pieces of each length go, by their number within the length."""
    used: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for pattern, times in plan:
        offset = 0
        for n in pattern:
            rows.append((n * 2**40 + used[n], used[n], sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
    return Slots(*table.T)


def token_pieces(docs: DataFrame, text: str, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Documents as token pieces of at most `capacity` tokens.

    Adds piece (from 0), start (tokens of the document before it), length and
    ids (little-endian unsigned 32-bit).  A document that fits is one piece;
    of a longer one every piece but the first is full.  Null texts count as
    empty; an empty text is one piece holding only `end_id`.  Columns of these
    names in the input are replaced.
    """
    added = ("piece", "start", "length", "ids")
    kept = [c for c in docs.columns if c not in added]
    whole = docs.select(F.struct(*kept).alias("_doc"), token_ids(F.col(text), tokenizer, end_id).alias("_ids"))
    n = (F.octet_length("_ids") / 4).cast("long")
    count = F.ceil(n / capacity).cast("int")
    split = whole.select("_doc", "_ids", n.alias("_n"), F.explode(F.sequence(F.lit(0), count - 1)).alias("piece"))
    first = F.col("_n") - F.floor((F.col("_n") - 1) / capacity) * capacity
    start = F.when(F.col("piece") == 0, 0).otherwise(first + (F.col("piece") - 1) * capacity).cast("long")
    length = F.when(F.col("piece") == 0, first).otherwise(capacity).cast("long")
    ids = F.substring("_ids", (start * 4 + 1).cast("int"), (length * 4).cast("int"))
    return split.select("_doc.*", "piece", start.alias("start"), length.alias("length"), ids.alias("ids"))


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Place every row of `pieces` in a sequence of at most `capacity` tokens.

    Adds sequence_id (from 0) and offset (tokens before the row in its
    sequence; no gaps).  `length` must lie between 1 and `capacity`.  Equal
    rows are placed separately; an empty table stays empty.  Columns named
    sequence_id or offset in the input are replaced.
    """
    spark = pieces.sparkSession
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    # Sorted by length within each task, equal pieces stand side by side, so places tell them apart without a second Python
    # process per task beside the one that may be making the pieces.
    cut = pieces.select(F.struct(*kept).alias("_piece"), F.col(length).cast("long").alias("_n"))
    in_order = cut.withColumn("_at", F.monotonically_increasing_id()).sortWithinPartitions("_n", "_at")
    numbered = in_order.select("_piece", "_n", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_place"))
    with small_batches(spark):
        rows = stored(numbered, "pieces")
    per_part = rows.groupBy("_n", "_part").agg(F.count(F.lit(1)).alias("_count"), F.min("_place").alias("_first"))
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for n, count in per_part.groupBy("_n").agg(F.sum("_count")).collect():  # at most `capacity` rows
        if n is None or not 1 <= n <= capacity:
            raise ValueError(f"{count} pieces have a length of {n}, outside 1 to {capacity}")
        histogram[n] = count
    slots = spark.sparkContext.broadcast(slots_of(plan_sequences(histogram)))  # as large as the patterns, not the data

    earlier = Window.partitionBy("_n").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    base = F.coalesce(F.sum("_count").over(earlier), F.lit(0))
    bases = per_part.select("_n", "_part", (base - F.col("_first")).alias("_shift"))
    # Stored, so that Spark knows its size and shuffles the pieces only if it is too large to broadcast.
    ranked = rows.join(stored(bases, "piece-numbers"), ["_n", "_part"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(n: pd.Series, rank: pd.Series) -> pd.DataFrame:
        table = slots.value
        at = np.searchsorted(table.key, n.to_numpy() * 2**40 + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": table.sequence[at] + rank.to_numpy() - table.first[at],
                             "offset": table.offset[at]})

    placed = ranked.select("_piece", place("_n", F.col("_place") + F.col("_shift")).alias("_slot"))
    return placed.select("_piece.*", "_slot.sequence_id", "_slot.offset")
