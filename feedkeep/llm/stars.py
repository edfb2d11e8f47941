"""Connected components by alternating large-star and small-star steps.

Each step replaces edges by others that keep the components and point ever more
directly at the smallest node of each: a large-star step links the larger
neighbours of a node to its smallest neighbour, a small-star step the smaller
ones. When an alternation changes nothing, every component is a star around its
smallest node. Edges are written to the shared checkpoint folder after each
alternation, so plans stay short and a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeep.workspace import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    linked = both.where("v > u").join(least, "u")
    return linked.select(F.col("v").alias("u"), F.least("u", "m").alias("v")).where("u <> v").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).where("u <> v").distinct()


def star_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that has an edge to another; root is the smallest node it is connected to.

    ``edges`` has two columns of one orderable type. Loops, repeats and either direction are fine.
    """
    a, b = edges.columns
    pairs = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    mark = F.struct(F.count("*"), F.sum(F.pmod(F.xxhash64("u", "v"), F.lit(1 << 40)))).alias("mark")
    pairs, before = cut_lineage(pairs), None
    while (now := pairs.agg(mark).first()["mark"]) != before:
        pairs, before = cut_lineage(_small_star(_large_star(pairs))), now
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("root"))
