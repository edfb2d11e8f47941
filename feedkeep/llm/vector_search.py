"""Nearest neighbours by inner product, with vantage-point trees over shards.

The largest inner product becomes the smallest distance once every vector gets
one more component that fills its length up to the longest of its shard, and
queries get a zero there. A vantage-point tree then splits each shard by the
distance to one of its points. A subtree is skipped when the triangle
inequality shows that it holds nothing closer than what a query has found;
``relax`` multiplies that bound. At 1 the search is exact; above it, subtrees
are also skipped that only might hold something closer.

Every vector is indexed. The queries, in blocks, visit every shard; each visit
returns a bounded number of rows, and a ranking per query joins them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkeep.sources.tables import read_table
from feedkeep.workspace import cut_lineage

NEIGHBOURS = 20
EVERY = 20
RELAX = 1.25
SHARD = 16_384
BLOCK = 4096
LEAF = 64

_PACKED = T.StructType([
    T.StructField("size", T.IntegerType()),
    T.StructField("part", T.LongType()),
    T.StructField("ids", T.BinaryType()),
    T.StructField("vectors", T.BinaryType()),
])
_FOUND = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("vec_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
])


class VantageTree:
    """A vantage-point tree over the rows of one shard."""

    def __init__(self, vectors: np.ndarray, leaf: int = LEAF):
        self.vectors, self.leaf, self.leaves = vectors.astype(np.float64), max(leaf, 2), 0
        squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.longest = float(squares.max(initial=0.0))
        self.fill = np.sqrt(np.maximum(self.longest - squares, 0))
        self.root = self._grow(np.random.default_rng(1).permutation(len(vectors)))

    def _grow(self, points: np.ndarray):
        """A leaf as ``(number, points)``, else ``(vantage point, [(nearest, farthest, subtree), ...])``."""
        if len(points) <= self.leaf:
            self.leaves += 1
            return self.leaves, points
        top, rest = points[0], points[1:]
        alike = self.vectors[rest] @ self.vectors[top] + self.fill[rest] * self.fill[top]
        away = np.sqrt(np.maximum(2 * (self.longest - alike), 0))
        order = np.argsort(away, kind="stable")
        half = len(rest) // 2
        return top, [(float(away[o[0]]), float(away[o[-1]]), self._grow(rest[o])) for o in (order[:half], order[half:])]

    def search(self, queries: np.ndarray, count: int, relax: float = 1.0) -> np.ndarray:
        """Row numbers of the ``count`` vectors of the largest inner product with each query, -1 where there are fewer.

        Of equal products the smaller row numbers are taken.
        """
        queries = queries.astype(np.float64)
        n = len(queries)
        rows, best = np.full((n, count), -1), np.full((n, count), -np.inf)
        reach = np.einsum("ij,ij->i", queries, queries) + self.longest
        home = np.zeros(n, np.int64)
        rounding = 1e-6 * np.sqrt(reach)

        def offer(who: np.ndarray, points: np.ndarray) -> None:
            scores = queries[who] @ self.vectors[points].T
            better = scores.max(axis=1, initial=-np.inf) >= best[who, -1]
            who, scores = who[better], scores[better]
            if len(who):
                scores = np.concatenate((best[who], scores), axis=1)
                found = np.concatenate((rows[who], np.broadcast_to(points, (len(who), len(points)))), axis=1)
                order = np.lexsort((found, -scores), axis=1)[:, :count]
                best[who], rows[who] = np.take_along_axis(scores, order, 1), np.take_along_axis(found, order, 1)

        def distance(who: np.ndarray, top: int) -> np.ndarray:
            return np.sqrt(np.maximum(reach[who] - 2 * (queries[who] @ self.vectors[top]), 0))

        def go_home(node, who: np.ndarray) -> None:
            """Take each query to the leaf it would lie in, for a first idea of how close its neighbours are."""
            if isinstance(node[1], np.ndarray):
                home[who] = node[0]
                offer(who, node[1])
                return
            (_, edge, inner), (other_edge, _, outer) = node[1]
            inside = distance(who, node[0]) <= (edge + other_edge) / 2
            for below, some in ((inner, who[inside]), (outer, who[~inside])):
                if len(some):
                    go_home(below, some)

        def visit(node, who: np.ndarray) -> None:
            if isinstance(node[1], np.ndarray):
                offer(who[home[who] != node[0]], node[1])
                return
            offer(who, np.array([node[0]]))
            away = distance(who, node[0])
            for nearest, farthest, below in node[1]:
                bound = np.maximum(away - farthest, nearest - away)
                within = np.sqrt(np.maximum(reach[who] - 2 * best[who, -1], 0))
                some = who[bound * relax <= within + rounding[who]]
                if len(some):
                    visit(below, some)

        if n and len(self.vectors):
            go_home(self.root, np.arange(n))
            visit(self.root, np.arange(n))
        return rows


def _pack(table: pa.Table) -> pa.Table:
    """All vectors of a group as one row, so that they travel and are read as one block."""
    vectors = table["embedding"].combine_chunks()
    values = (vectors.chunk(0) if isinstance(vectors, pa.ChunkedArray) else vectors).flatten()
    return pa.table({
        "size": table["size"][:1], "part": table["part"][:1],
        "ids": pa.array([table["vec_id"].to_numpy().astype("<i8").tobytes()], pa.binary()),
        "vectors": pa.array([np.asarray(values).astype("<f4").tobytes()], pa.binary()),
    })


def _search_shard(count: int, relax: float):
    def run(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in groups:
            for row in batch.to_pylist():
                if held is None or held[0] != (row["size"], row["part"]):
                    vectors = np.frombuffer(row["vectors"], "<f4").reshape(-1, row["size"])
                    ids = np.frombuffer(row["ids"], "<i8")
                    alike = np.unique(np.ascontiguousarray(vectors).view(f"V{4 * row['size']}").ravel(), return_inverse=True)[1]
                    order = np.lexsort((ids, alike))
                    begins = np.flatnonzero(np.diff(alike[order], prepend=-1))
                    # Points go by the smallest id of their vector, so that ties go to it.
                    by_id = np.argsort(ids[order[begins]], kind="stable")
                    tree = VantageTree(vectors[order[begins[by_id]]])
                    held = (row["size"], row["part"]), tree, by_id, ids[order], np.append(begins, len(order))
                _, tree, by_id, ids, begins = held
                queries = np.frombuffer(row["query_vectors"], "<f4").reshape(-1, row["size"]).astype(np.float64)
                names = np.frombuffer(row["query_ids"], "<i8")
                found = tree.search(queries, count + 1, relax)
                who, place = np.nonzero(found >= 0)
                point = found[who, place]
                scores, kind = (queries[who] * tree.vectors[point]).sum(axis=1), by_id[point]
                # Equal vectors are one point of the tree; of each, the smallest ids can be among the answers.
                copies = np.minimum(begins[kind + 1] - begins[kind], count + 1)
                at = np.repeat(np.arange(len(who)), copies)
                step = np.arange(len(at)) - np.repeat(np.cumsum(copies) - copies, copies)
                query, vec, score = who[at], ids[begins[kind[at]] + step], scores[at]
                other = names[query] != vec
                query, vec, score = query[other], vec[other], score[other]
                order = np.lexsort((vec, -score, query))
                query, vec, score = query[order], vec[order], score[order]
                rank = np.arange(len(query)) - np.searchsorted(query, query)
                top = rank < count
                yield pa.RecordBatch.from_arrays([pa.array(names[query[top]]), pa.array(vec[top]), pa.array(score[top])], _FOUND.names)

    return run


def usable(vectors: DataFrame) -> DataFrame:
    """The rows whose vector has a direction: not null, not zero, and without null or non-finite components."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding"))
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & fine & F.exists("embedding", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS, relax: float = RELAX) -> DataFrame:
    """The ``count`` vectors of the largest inner product with each query, nearest first, ties to the smaller id.

    Both frames have the columns vec_id and embedding. A row with the query's own
    vec_id is no answer to it. Vectors of another length than the query's are
    not compared with it. Rows without a usable vector take no part.
    """
    def packed(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
        rows = cut_lineage(usable(rows).withColumn("size", F.size("embedding")))
        parts = max(1, math.ceil(rows.count() / size))
        grouped = rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
        return cut_lineage(grouped.groupBy("size", "part").applyInArrow(_pack, _PACKED)), parts

    (shards, parts), (blocks, _) = packed(vectors, SHARD), packed(queries, BLOCK)
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    sent = blocks.select("size", every_part.alias("part"), F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    visits = shards.join(sent, ["size", "part"]).select("size", "part", "ids", "vectors", "query_ids", "query_vectors")
    found = visits.mapInArrow(_search_shard(count, relax), _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth vector among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % EVERY == 0))
