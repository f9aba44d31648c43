"""Hard negatives for contrastive training: rows of another label that score close below a positive.

Every anchor is compared with all rows, in blocks.  Anchors are linked into
spanning trees of short edges.  A row's score at an anchor differs from its
score at the parent anchor by at most the edge's length times the row's norm
(Cauchy-Schwarz), so known scores bound those of the next anchor, and only
rows whose bounds meet the window of wanted scores are scored exactly.  The
window closes in as better rows are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.storage import new_folder, stored

TREE_ANCHORS = 128
PART_BYTES = 32_000_000  # of anchors sent to all tasks at once
SLACK = 1e-9  # relative, for rounding in edge lengths and norms
FOUND_SCHEMA = "anchor_row long, anchor_id long, goal_id long, goal_score long, id long, score long"


@dataclass
class Goal:
    """Scores wanted for an anchor, from `low` to `high`, and the best rows found so far."""

    low: float
    high: float
    id: int | None = None  # the positive that sets the window
    score: int | None = None
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def take(self, scores: np.ndarray, ids: np.ndarray, most: int) -> None:
        """Keep the `most` first of all rows seen: high scores before low ones, then small ids."""
        wanted = (scores >= self.low) & (scores <= self.high)
        if wanted.any():
            scores, ids = np.append(self.scores, scores[wanted]), np.append(self.ids, ids[wanted])
            first = np.lexsort((ids, -scores))[:most]
            self.scores, self.ids = scores[first], ids[first]
            if len(first) == most:
                self.low = max(self.low, self.scores[-1])


@dataclass
class Tree:
    """Anchors, each after its parent."""

    rows: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parents: np.ndarray
    edges: np.ndarray


def grow_tree(rows: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Tree:
    """Minimum spanning tree: always add the anchor nearest to one that is already in."""
    squares = (vectors**2).sum(axis=1)
    far = np.sqrt(np.maximum(squares[:, None] + squares - 2 * vectors @ vectors.T, 0))
    order, parents, edges = [0], [0], [0.0]
    nearest, place = far[0].copy(), np.zeros(len(ids), np.int64)  # place: of the nearest anchor, in the order
    nearest[0] = np.inf
    while len(order) < len(ids):
        at = int(nearest.argmin())
        parents.append(int(place[at]))
        edges.append(float(nearest[at]))
        closer = far[at] < nearest
        nearest[closer], place[closer] = far[at][closer], len(order)
        order.append(at)
        nearest[order] = np.inf
    return Tree(rows[order], ids[order], labels[order], vectors[order], np.array(parents), np.array(edges))


def search_block(
    tree: Tree, goals: list[list[Goal]], ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, same_label: bool, most: int
) -> int:
    """Offer a block of rows to the goals of all anchors of a tree; returns how many scores were computed."""
    norms = np.sqrt((vectors**2).sum(axis=1))
    bounds: list[tuple[np.ndarray, np.ndarray]] = []
    scored = 0
    for k, own in enumerate(goals):
        if k == 0:
            low = high = vectors @ tree.vectors[0]
            low, high = low.copy(), high.copy()
            scored += len(ids)
        else:
            reach = tree.edges[k] * norms * (1 + SLACK) + SLACK
            low, high = bounds[tree.parents[k]][0] - reach, bounds[tree.parents[k]][1] + reach
        if own:
            partner = ((labels == tree.labels[k]) == same_label) & (ids != tree.ids[k])
            near = np.flatnonzero(partner & (high >= min(g.low for g in own)) & (low <= max(g.high for g in own)))
            exact = vectors[near] @ tree.vectors[k]
            low[near] = high[near] = exact
            scored += len(near)
            for goal in own:
                goal.take(exact, ids[near], most)
        bounds.append((low, high))
    return scored


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64)


def _trees(anchors: DataFrame) -> DataFrame:
    """One row per tree; anchors of a label and neighbouring ids share trees."""

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TREE_ANCHORS):
                part = batch.iloc[at : at + TREE_ANCHORS]
                tree = grow_tree(part["row"].to_numpy(), part["id"].to_numpy(), part["label"].to_numpy(), _matrix(part["vector"]))
                yield pd.DataFrame([{**vars(tree), "vectors": tree.vectors.ravel()}])

    ordered = anchors.repartitionByRange("label", "id").sortWithinPartitions("label", "id")
    return ordered.mapInPandas(grow, "rows array<long>, ids array<long>, labels array<long>, vectors array<double>, "
                                     "parents array<long>, edges array<double>")


def _search(rows: DataFrame, trees: list[Tree], goals: list[list[list[Goal]]], same_label: bool, most: int) -> DataFrame:
    """The `most` first rows for each goal, with their rank."""
    shared = rows.sparkSession.sparkContext.broadcast((trees, goals))

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees, wanted = shared.value
        # Goals change in the search, and tasks of one worker share the broadcast.
        goals = [[[Goal(g.low, g.high, g.id, g.score) for g in own] for own in tree] for tree in wanted]
        for batch in batches:
            if len(batch):
                ids, labels, vectors = batch["id"].to_numpy(), batch["label"].to_numpy(), _matrix(batch["vector"])
                for tree, own in zip(trees, goals):
                    search_block(tree, own, ids, labels, vectors, same_label, most)
        for tree, own in zip(trees, goals):
            parts = [
                pd.DataFrame({"anchor_row": tree.rows[k], "anchor_id": tree.ids[k], "goal_id": goal.id, "goal_score": goal.score,
                              "id": goal.ids, "score": goal.scores.astype(np.int64)})
                for k, each in enumerate(own) for goal in each if len(goal.ids)
            ]
            if parts:
                yield pd.concat(parts).astype({"goal_id": "Int64", "goal_score": "Int64"})

    first = Window.partitionBy("anchor_row", "goal_id").orderBy(F.col("score").desc(), "id")  # `most` rows of each task
    found = rows.select("id", "label", "vector").mapInPandas(look, FOUND_SCHEMA)
    return found.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= most)


def hard_negatives(
    rows: DataFrame, id: str, vector: str, label: str, is_anchor: str, positives: int = 5, negatives: int = 10,
    low: int = 30, high: int = 90, scale: int = 256, part_bytes: int = PART_BYTES,
) -> DataFrame:
    """For each anchor and each of its first `positives` rows of the same label, the first `negatives` of other labels.

    `is_anchor` is an SQL condition on the columns of `rows`.  Vectors are
    multiplied by `scale` and rounded down, so that scores (inner products)
    are whole numbers, exact below 2**53; high scores come first, ties by
    smaller id.  A negative's score must lie between `low` and `high` percent
    of the positive's.  Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score.

    Ids and labels are whole numbers.  Rows with a null id or label, a null
    vector, or a null or non-finite component take no part; vectors shorter
    than the longest are filled with zeros.  Rows that share an anchor's id are
    never its partners; other repeated rows count separately.

    Anchors pass through the driver `part_bytes` at a time, and each part reads
    all rows once.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    usable = rows.filter(F.col(id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        F.coalesce(F.expr(is_anchor), F.lit(False)).alias("is_anchor"), F.monotonically_increasing_id().alias("row"),
    )
    usable = stored(usable, "vectors")
    width, anchors = usable.agg(F.max(F.size("vector")), F.count_if("is_anchor")).first()
    width = max(width or 0, 1)
    usable = usable.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))))
    trees = stored(_trees(usable.filter("is_anchor")), "anchor-trees")
    parts = anchors * (width + 8) * 8 // part_bytes + 1
    result = new_folder(rows.sparkSession, "hard-negatives")
    for part in range(parts):
        held = trees.filter(F.pmod(F.xxhash64("rows"), F.lit(parts)) == part).collect()  # about part_bytes
        grown = [Tree(*(np.array(c) for c in (t.rows, t.ids, t.labels)), np.array(t.vectors).reshape(-1, width),
                      np.array(t.parents), np.array(t.edges)) for t in held]
        anything = [[[Goal(-np.inf, np.inf)] for _ in tree.ids] for tree in grown]
        best: dict[int, list[Goal]] = {}
        for r in _search(usable, grown, anything, True, positives).collect():  # at most `positives` for each anchor
            best.setdefault(r.anchor_row, []).append(Goal(-(-low * r.score // 100), high * r.score // 100, r.id, r.score))
        windows = [[[g for g in best.get(row, []) if g.low <= g.high] for row in tree.rows.tolist()] for tree in grown]
        _search(usable, grown, windows, False, negatives).select(
            "anchor_id", F.col("goal_id").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
            F.col("goal_score").alias("positive_score"), F.col("score").alias("negative_score"),
        ).write.mode("append").parquet(result)
    return rows.sparkSession.read.parquet(result)
