"""Connected components of an undirected graph given as an edge DataFrame.

Label propagation with shortcutting: every node starts with the smallest id
among itself and its neighbours; each round a node takes the smallest label
among its neighbours' labels, offers it to the node its old label names, and
then jumps to its label's label. Rounds repeat until no label changes; because
whole trees of labels move at once, long chains take few rounds. Each round's labels are checkpointed in
the shared folder, so the plan never grows and a lost executor recomputes at
most one round. A node with very many edges (a bot commenting everywhere) is
handled by the map-side ``min`` and by adaptive skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeep.workspace import cut_lineage


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge between different nodes, without repeats."""
    e = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
    pairs = e.select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")).distinct()
    return pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node with an edge; component is the smallest node id in it."""
    both = cut_lineage(undirected(edges, src, dst))
    labels = both.groupBy(F.col("src").alias("node")).agg(F.least(F.min("dst"), F.first("src")).alias("label"))
    labels = cut_lineage(labels)
    while True:
        offered = both.join(labels.withColumnRenamed("node", "src"), "src").select(F.col("dst").alias("node"), "label")
        lowest = offered.groupBy("node").agg(F.min("label").alias("offer"))
        lower = labels.join(lowest, "node").where(F.col("offer") < F.col("label"))
        moved = lower.select("node", F.col("offer").alias("label")).unionByName(
            lower.select(F.col("label").alias("node"), F.col("offer").alias("label"))
        )
        merged = labels.unionByName(moved).groupBy("node").agg(F.min("label").alias("label"))
        parent = merged.select(F.col("node").alias("label"), F.col("label").alias("parent_label"))
        jumped = merged.join(parent, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce("parent_label", "label")).alias("label")
        )
        jumped = cut_lineage(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old"))
        labels = jumped
        if changed.isEmpty():
            break
    return labels.select("node", F.col("label").alias("component"))
