"""Ranked search for words: the exact best documents for each query text, by ball trees over sparse vectors.

A document is a sparse vector with one entry per term, which grows with the
term's frequency and shrinks with the document's length. A query weighs its terms by
their rarity, so a score is an inner product. Only terms of the queries count.

Each task builds a ball tree over each Arrow batch, which is some thousand documents. A node knows the
centre of its documents and the radius around it; the inner product with the centre
plus the query's length times the radius is more than any document below can score. Every
query descends the node of the highest bound first and stops when no bound reaches the worst
of its best documents so far, which one tree hands on to the next. Bounds are rounded up;
scores at the leaves are sums of whole numbers. Only the best few documents per task and
query are shuffled.

Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; A to Z are
lower-cased. They are compared by 64-bit hashes. Queries are taken in blocks of bounded
size; each block reads the documents once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkeep.llm.frames import map_texts
from feedkeep.llm.portions import portions
from feedkeep.llm.text import Hasher, word_ranges
from feedkeep.sources.tables import read_table
from feedkeep.workspace import cut_lineage

BEST = 10
LEAF = 64
QUERIES = 256
QUERY_TERMS = 1 << 15
CENTRES = 1 << 23
ROUNDING = 1e-9

TERM = np.zeros(256, bool)
TERM[128:] = True
for _first, _last in (b"09", b"AZ", b"az"):
    TERM[_first : _last + 1] = True

_HASHES = T.StructType([T.StructField("terms", T.ArrayType(T.LongType()))])
_COUNTS = T.StructType([
    T.StructField("n_terms", T.LongType()),
    T.StructField("terms", T.ArrayType(T.IntegerType())),
    T.StructField("counts", T.ArrayType(T.LongType())),
])
_FOUND = T.StructType([
    T.StructField("query", T.IntegerType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("score", T.LongType()),
])


def _lists(owner: np.ndarray, rows: int, *values: np.ndarray) -> list[pa.Array]:
    """Values sorted by their owner as one list per row."""
    ends = pa.array(np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=rows)))).astype(np.int32))
    return [pa.ListArray.from_arrays(ends, pa.array(v)) for v in values]


def _hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each portion of the texts, the hash of every term and the number of its text."""
    for data, offsets, first in portions(texts, TERM):
        starts, ends, before = word_ranges(data, offsets)
        yield Hasher(data, lower=True).ranges(starts, ends), first + np.repeat(np.arange(len(before) - 1), np.diff(before))


def query_terms(texts: pa.Array) -> list[pa.Array]:
    """The hashes of all terms of each text, repeats included."""
    parts = list(_hashes(texts)) or [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    terms, owner = (np.concatenate(p) for p in zip(*parts, strict=True))
    return _lists(owner, len(texts), terms.view(np.int64))


def count_terms(known: np.ndarray):
    """How many terms each text has, and which of the sorted ``known`` ones how often."""

    def count(texts: pa.Array) -> list[pa.Array]:
        total, found = np.zeros(len(texts), np.int64), []
        for terms, owner in _hashes(texts):
            total += np.bincount(owner, minlength=len(texts))
            at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
            hit = known[at] == terms
            found.append(np.unique(owner[hit] * len(known) + at[hit], return_counts=True))
        keys, times = (np.concatenate(p) for p in zip(*found, strict=True)) if found else np.zeros((2, 0), np.int64)
        keys, place = np.unique(keys, return_inverse=True)
        times = np.bincount(place, weights=times, minlength=len(keys)).astype(np.int64)
        return [pa.array(total), *_lists(keys // len(known), len(texts), (keys % len(known)).astype(np.int32), times)]

    return count


class BallTree:
    """A ball tree over sparse vectors of whole numbers: ``terms`` and ``values`` of row i begin at ``begins[i]``."""

    def __init__(self, begins: np.ndarray, terms: np.ndarray, values: np.ndarray, width: int, leaf: int = LEAF):
        self.begins, self.terms, self.values, self.width = begins, terms, values, width
        rows = len(begins) - 1
        self.leaf = max(leaf, rows * width // CENTRES, 1)
        self.squares = np.add.reduceat(values.astype(np.float64) ** 2, begins[:-1]) if rows else np.zeros(0)
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        self.below: list[tuple[int, int] | None] = []
        self.rows: list[np.ndarray] = []
        if rows:
            self._grow(np.arange(rows))

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the entries of some rows lie, and where each row begins among them."""
        sizes = self.begins[rows + 1] - self.begins[rows]
        ahead = np.cumsum(sizes) - sizes
        return np.arange(sizes.sum()) + np.repeat(self.begins[rows] - ahead, sizes), ahead

    def _grow(self, rows: np.ndarray) -> int:
        at, ahead = self.entries(rows)
        terms, values = self.terms[at], self.values[at].astype(np.float64)

        def away(point: np.ndarray) -> np.ndarray:
            """Squared distance of each row from a point."""
            return self.squares[rows] - 2 * np.add.reduceat(values * point[terms], ahead) + point @ point

        centre = np.bincount(terms, weights=values, minlength=self.width) / len(rows)
        distance = away(centre)
        number = len(self.centres)
        self.centres.append(centre)
        self.radii.append(math.sqrt(max(distance.max(), 0) + ROUNDING * (self.squares[rows].max() + centre @ centre)))
        self.below.append(None)
        self.rows.append(rows)
        if len(rows) > self.leaf:
            ends = []
            for _ in range(2):
                far = int(distance.argmax())
                own = slice(ahead[far], ahead[far + 1] if far + 1 < len(ahead) else None)
                ends.append(np.bincount(terms[own], weights=values[own], minlength=self.width))
                distance = away(ends[-1])
            order = np.argsort(np.add.reduceat(values * (ends[0] - ends[1])[terms], ahead), kind="stable")
            half = len(rows) // 2
            self.rows[number] = rows[:0]
            self.below[number] = (self._grow(rows[np.sort(order[:half])]), self._grow(rows[np.sort(order[half:])]))
        return number

    def search(self, queries: np.ndarray, ids: np.ndarray, best: np.ndarray, names: np.ndarray) -> None:
        """Bring the ``best`` scores and ``names`` of each query up to date with the rows of this tree.

        Both hold one line per query, best first, ties by the smaller name. A score of zero is an empty place.
        """
        if not self.centres:
            return
        reals = queries.astype(np.float64)
        lengths = np.sqrt(np.einsum("ij,ij->i", reals, reals))
        bounds = reals @ np.array(self.centres).T + lengths[:, None] * np.array(self.radii)
        bounds = bounds * (1 + ROUNDING) + 1
        open_to = np.full(bounds.shape, -np.inf)
        open_to[:, 0] = bounds[:, 0]
        everyone = np.arange(len(queries))
        while True:
            node = open_to.argmax(axis=1)
            going = open_to[everyone, node] >= np.maximum(best[:, -1], 1)
            if not going.any():
                return
            for k in np.unique(node[going]):
                who = np.flatnonzero(going & (node == k))
                open_to[who, k] = -np.inf
                if self.below[k] is None:
                    self._score(queries, who, self.rows[k], ids, best, names)
                else:
                    for child in self.below[k]:
                        open_to[who, child] = bounds[who, child]

    def _score(self, queries: np.ndarray, who: np.ndarray, rows: np.ndarray, ids: np.ndarray, best: np.ndarray, names: np.ndarray) -> None:
        at, ahead = self.entries(rows)
        scores = np.add.reduceat(queries[who][:, self.terms[at]] * self.values[at], ahead, axis=1)
        scores = np.concatenate((best[who], scores), axis=1)
        named = np.concatenate((names[who], np.broadcast_to(ids[rows], (len(who), len(rows)))), axis=1)
        order = np.lexsort((named, -scores), axis=1)[:, : best.shape[1]]
        best[who], names[who] = np.take_along_axis(scores, order, 1), np.take_along_axis(named, order, 1)


def _search(queries: np.ndarray, documents: int, terms: int, count: int):
    """A task's search: the best documents of its part of the table for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, names = np.zeros((2, len(queries), count), np.int64)
        for batch in batches:
            ids, n_terms = (batch.column(c).to_numpy() for c in ("doc_id", "n_terms"))
            lists = batch.column("terms")
            sizes = lists.value_lengths().to_numpy()
            times = batch.column("counts").flatten().to_numpy()
            # Python's numbers have no limit, so long documents in large collections do not overflow.
            length = np.array([100 - 75 + 75 * n * documents // terms for n in n_terms.tolist()], np.int64)
            values = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(length, sizes))
            tree = BallTree(np.concatenate(([0], np.cumsum(sizes))), lists.flatten().to_numpy(), values, queries.shape[1])
            tree.search(queries, ids, best, names)
        query, place = np.nonzero(best > 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(query.astype(np.int32)), pa.array(names[query, place]), pa.array(best[query, place])], _FOUND.names
        )

    return run


def _search_block(docs: DataFrame, asked: list[list[int]], count: int) -> DataFrame:
    known, place = np.unique(np.concatenate([np.zeros(0, np.int64), *map(np.array, asked)]).astype(np.int64).view(np.uint64), return_inverse=True)
    if not len(known):
        return docs.sparkSession.createDataFrame([], _FOUND)
    parsed = cut_lineage(map_texts(docs, _COUNTS, count_terms(known)).drop("text").where("n_terms > 0"))
    whole = parsed.agg(F.count("*").alias("documents"), F.sum("n_terms").alias("terms")).first()
    holders = np.zeros(len(known), np.int64)
    for row in parsed.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * whole.documents + 2) / (2 * h + 1))) for h in holders.tolist()], np.int64)
    queries = np.zeros((len(asked), len(known)), np.int64)
    np.add.at(queries, (np.repeat(np.arange(len(asked)), [len(a) for a in asked]), place), weights[place])
    held = parsed.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0))
    return held.mapInArrow(_search(queries, whole.documents, whole.terms, count), _FOUND)


def rank_documents(docs: DataFrame, queries: DataFrame, count: int = BEST) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``count`` documents with the highest score above zero for each query.

    ``docs`` needs doc_id and text, ``queries`` item_id and text; other columns
    are not read. Equal scores go by the smaller doc_id. A document without an id
    counts in the statistics, but is not found. Rows that share an id are ranked each by its
    own. Equal queries are answered once; one without terms has no answer.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    asked = map_texts(queries.select("item_id", "text").distinct(), _HASHES, query_terms).drop("text")
    asked = cut_lineage(asked.where(F.size("terms") > 0))
    size = asked.agg(F.count("*").alias("queries"), F.coalesce(F.sum(F.size("terms")), F.lit(0)).alias("terms")).first()
    blocks = max(1, math.ceil(size.queries / QUERIES), math.ceil(size.terms / QUERY_TERMS))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "terms"), F.lit(blocks)) == block).collect()
        names = docs.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], T.StructType([_FOUND["query"], asked.schema["item_id"]]))
        found = _search_block(docs, [r.terms for r in rows], count).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
        ranked.append(found.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    whole = ranked[0]
    for more in ranked[1:]:
        whole = whole.unionByName(more)
    return whole


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item, among all documents."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
