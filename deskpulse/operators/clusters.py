"""Connected components of export rows that share a ticket key or a ticket number.

Rows are linked through key values, so the graph is built on the values: a
node per normalised sys_id and per trimmed number, an edge per distinct
(sys_id, number) pair seen on a row.  Each node carries a label, the
smallest node id known in its component.  Every round a node takes the
smallest label among itself and its neighbours, offers it to the node its
old label names, and jumps to its label's label.  Long chains thereby merge
in a number of rounds that grows with the logarithm of their length,
whatever the order of the ids.  Each round is checkpointed, so the plan never
grows with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _nodes(rows: DataFrame) -> DataFrame:
    sk = F.lower(F.trim(F.col("sys_id")))
    nk = F.trim(F.col("number"))
    return rows.select(
        "load_seq",
        F.when(F.coalesce(sk, F.lit("")) != "", F.concat(F.lit("s:"), sk)).alias("a"),
        F.when(F.coalesce(nk, F.lit("")) != "", F.concat(F.lit("n:"), nk)).alias("b"),
    )


def component_labels(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, label): the smallest node id in each node's component.

    `edges` has columns (src, dst), read as undirected; `nodes` has `node`
    and may list nodes without edges.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.distinct().checkpoint()
    labels = nodes.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        labels = _round(both, labels).checkpoint()
        if labels.filter("changed").isEmpty():
            return labels.select("node", "label")


def _round(both: DataFrame, labels: DataFrame) -> DataFrame:
    """One round of label spreading; `changed` tells whether a node's label moved."""
    labels = labels.select("node", "label")
    heard = both.join(labels, both["src"] == labels["node"]).groupBy("dst").agg(F.min("label").alias("heard"))
    known = labels.join(heard, labels["node"] == heard["dst"], "left").select(
        "node", "label", F.least("label", "heard").alias("best")
    )
    offered = known.filter(F.col("best") < F.col("label")).groupBy(F.col("label").alias("_to")).agg(
        F.min("best").alias("offered")
    )
    hooked = known.join(offered, known["node"] == offered["_to"], "left").select(
        "node", "label", F.least("best", "offered").alias("next")
    )
    target = hooked.select(F.col("node").alias("_at"), F.col("next").alias("_next"))
    return hooked.join(target, hooked["next"] == target["_at"], "left").select(
        "node", F.least("next", "_next").alias("label"), (F.least("next", "_next") < F.col("label")).alias("changed")
    )


def duplicate_ticket_clusters(export: DataFrame) -> DataFrame:
    """Rows in clusters of two or more: load_seq, cluster_id (smallest load_seq), cluster_size."""
    rows = _nodes(export.select("load_seq", "sys_id", "number")).checkpoint()
    nodes = rows.select(F.col("a").alias("node")).unionByName(rows.select(F.col("b").alias("node"))).filter(
        F.col("node").isNotNull()
    )
    edges = rows.filter(F.col("a").isNotNull() & F.col("b").isNotNull()).select(
        F.col("a").alias("src"), F.col("b").alias("dst")
    ).distinct()
    labels = component_labels(edges, nodes)
    tagged = rows.join(labels.select(F.col("node").alias("a"), F.col("label").alias("_la")), "a", "left").join(
        labels.select(F.col("node").alias("b"), F.col("label").alias("_lb")), "b", "left"
    ).select("load_seq", F.coalesce("_la", "_lb").alias("_component"))
    linked = tagged.filter(F.col("_component").isNotNull())
    per = linked.groupBy("_component").agg(
        F.min("load_seq").cast("long").alias("cluster_id"), F.count(F.lit(1)).cast("long").alias("cluster_size")
    )
    return linked.join(per, "_component").filter(F.col("cluster_size") >= 2).select(
        "load_seq", "cluster_id", "cluster_size"
    )
