"""Groups of near-duplicate documents, by MinHash with banding and exact confirmation.

Documents are linked when their sets of five-word shingles overlap enough.

1. Every set gets many minima, each under another universal hash function. Equal
   sets are one from here on, so a text copied a million times costs one row.
2. The minima are cut into bands. Documents that agree on a whole band may be
   linked; each is joined to the smallest document of its bucket, never to all.
   Components of these edges are clusters of candidates: two documents that
   agree on any band lie in one cluster.
3. The documents of a cluster are compared by their full sets, as products of
   incidence matrices. Where there are many, signatures tell first which of them
   have a likely partner. Large clusters are cut into tiles of bounded size, and a
   task gets two tiles at a time.
4. Components of the confirmed links are the groups.

The number of bands follows from the similarity asked for: a pair just at the
threshold escapes all of them with a probability below ``MISS``.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkeep.llm.frames import map_texts
from feedkeep.llm.stars import star_components
from feedkeep.llm.storage import written
from feedkeep.llm.text import mixed, release_memory, shingle_sets, slices
from feedkeep.sources.tables import read_table
from feedkeep.workspace import cut_lineage

WORDS = 5
PERCENT = 80
ROWS = 7
MISS = 1e-6
TILE_SHINGLES = 500_000
TILE_DOCUMENTS = 2048
TILE_BYTES = 16 << 20
FEW_DOCUMENTS = 64
TOKEN_BLOCK = 4096

_SIGNED = T.StructType([
    T.StructField("n_shingles", T.LongType()),
    T.StructField("set_id", T.BinaryType()),
    T.StructField("bands", T.ArrayType(T.LongType())),
])
_LINKS = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])


def bands_for(percent: int, rows: int = ROWS) -> int:
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** rows))


def minima(values: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` hash functions ``a * x + b`` the minimum over each non-empty set; one row per function."""
    rng = np.random.default_rng(20260302)
    factors = rng.integers(0, 1 << 32, count, dtype=np.uint32) | np.uint32(1)
    shifts = rng.integers(0, 1 << 32, count, dtype=np.uint32)
    folded = (values >> np.uint64(32)).astype(np.uint32)
    hashed, out = np.empty_like(folded), np.empty((count, len(starts)), np.uint32)
    for k in range(count if len(starts) else 0):
        np.multiply(folded, factors[k], out=hashed)
        hashed += shifts[k]
        np.minimum.reduceat(hashed, starts, out=out[k])
    return out


def _sign(bands: int, words: int):
    def compute(texts: pa.Array) -> list[pa.Array]:
        values, offsets = shingle_sets(texts, words)
        sizes = np.diff(offsets)
        full = np.flatnonzero(sizes)
        low = minima(values, offsets[full], bands * ROWS).astype(np.uint64).reshape(bands, ROWS, len(full))
        keys = np.repeat(np.arange(1, bands + 1, dtype=np.uint64)[:, None], len(full), axis=1)
        for r in range(ROWS):
            keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + low[:, r])
        names = [xxhash.xxh3_128_digest(values[a:b]) if b > a else None for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        ends = np.concatenate(([0], np.cumsum(np.where(sizes > 0, bands, 0)))).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.T.astype(np.int64).ravel()))
        return [pa.array(sizes), pa.array(names, pa.binary()), lists]

    return compute


def _sets(table: pa.Table, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingle sets of a table's texts, read a slice at a time, so that memory grows with the sets and not with the texts."""
    parts = [shingle_sets(part.column("text"), words) for batch in table.select(["text"]).to_batches() for part in slices(batch)]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in parts])
    return np.concatenate([values for values, _ in parts]), np.concatenate(([0], np.cumsum(sizes)))


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all left with all right sets, from shared shingles only.

    If both are the same list, a set is not compared with itself.
    """
    out = np.zeros((len(left), len(right)), np.float32)
    a, b = np.concatenate(left), np.concatenate(right)
    if left is right:
        shared, times = np.unique(a, return_counts=True)
        shared = shared[times > 1]
    else:
        shared = np.intersect1d(a, b)
    if not len(shared):
        return out
    edges = np.arange(0, len(shared) + TOKEN_BLOCK, TOKEN_BLOCK)
    sides = []
    for sets, values in ((left, a), (right, b)):
        place = np.searchsorted(shared, values)
        known = np.flatnonzero(shared[np.minimum(place, len(shared) - 1)] == values)
        known = known[np.argsort(place[known], kind="stable")]
        row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        sides.append((len(sets), row[known], place[known], np.searchsorted(place[known], edges)))
    for block, lo in enumerate(edges[:-1]):
        matrices = []
        for count, row, place, bounds in sides:
            at = slice(bounds[block], bounds[block + 1])
            matrix = np.zeros((count, min(TOKEN_BLOCK, len(shared) - lo)), np.float32)
            matrix[row[at], place[at] - lo] = 1
            matrices.append(matrix)
        out += matrices[0] @ matrices[1].T
    return out


def _spanning(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index each of ``n`` nodes is connected to by the pairs ``a``, ``b``."""
    label = np.arange(n)
    while True:
        new = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _confirm(percent: int, bands: int, words: int):
    """Compare two tiles of a cluster, or one with itself; returns edges that connect what is linked."""
    count = bands * ROWS
    share = percent / 100
    least = (share - 6 * math.sqrt(share * (1 - share) / count)) * count

    def likely_pairs(values: np.ndarray, starts: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if max(len(left), len(right)) <= FEW_DOCUMENTS:
            return np.ones((len(left), len(right)), bool)
        agree = np.zeros((len(left), len(right)), np.uint16)
        for row in minima(values, starts, count):
            agree += row[left][:, None] == row[right][None, :]
        return agree >= least

    def run(table: pa.Table) -> pa.Table:
        nodes, tile = table["node"].to_numpy(), table["tile"].to_numpy()
        values, offsets = _sets(table, words)
        first, second = int(table["one"][0].as_py()), int(table["two"][0].as_py())
        left, right = np.flatnonzero(tile == first), np.flatnonzero(tile == second)
        likely = likely_pairs(values, offsets[:-1], left, right)
        if first == second:
            np.fill_diagonal(likely, False)
        left_open, right_open = np.flatnonzero(likely.any(1)), np.flatnonzero(likely.any(0))
        if not len(left_open):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        left, right, likely = left[left_open], right[right_open], likely[np.ix_(left_open, right_open)]
        sets = [values[offsets[i] : offsets[i + 1]] for i in left]
        common = _overlaps(sets, sets if first == second else [values[offsets[i] : offsets[i + 1]] for i in right])
        sizes = np.diff(offsets)
        for row, size in enumerate(sizes[left]):
            shared = common[row].astype(np.int64)
            likely[row] &= 100 * shared >= percent * (size + sizes[right] - shared)
        i, j = np.nonzero(likely)
        label = _spanning(len(nodes), left[i], right[j])
        moved = np.flatnonzero(label != np.arange(len(nodes)))
        if len(nodes) > FEW_DOCUMENTS:
            release_memory()
        return pa.table({"a": pa.array(nodes[moved], pa.int64()), "b": pa.array(nodes[label[moved]], pa.int64())})

    return run


def near_duplicates(docs: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """Each document's set size and ``component_id``, the smallest doc_id it is connected to by links.

    Two documents are linked when ``100 * shared shingles >= percent * all shingles of both``.
    Shingles have ``words`` words. A shorter text is a single shingle; an empty or null text is linked
    with nothing. Rows without a doc_id take no part and have no component. ``docs``
    needs the columns doc_id and text.
    """
    bands = bands_for(percent)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sized = texts.withColumn("n_bytes", F.octet_length("text"))
    signed = cut_lineage(map_texts(sized, _SIGNED, _sign(bands, words), keep=False))
    first = written(signed.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("node")))
    members = signed.select("doc_id", "n_shingles", "set_id").join(first, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("node", "doc_id")).alias("node")
    )

    heads = signed.join(first, "set_id").where("doc_id = node")
    banded = heads.select("node", F.explode("bands").alias("bucket"))
    hubs = banded.withColumn("hub", F.min("node").over(Window.partitionBy("bucket")))
    clusters = star_components(hubs.where("node <> hub").select("node", "hub"))
    clustered = clusters.unionByName(clusters.select(F.col("root").alias("node"), "root").distinct())
    sizes = heads.select("node", "n_shingles", "n_bytes").dropDuplicates(["node"])
    clustered = cut_lineage(clustered.join(sizes, "node"))
    tiles = clustered.groupBy("root").agg(F.ceil(F.greatest(
        F.sum("n_shingles") / TILE_SHINGLES, F.sum("n_bytes") / TILE_BYTES, F.count("*") / TILE_DOCUMENTS
    )).alias("tiles"))
    placed = written(clustered.join(tiles, "root").select("node", "root", "tiles", F.pmod(F.xxhash64("node"), "tiles").alias("tile")))
    pairs = (
        texts.join(placed, F.col("doc_id") == F.col("node"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
        .select("root", F.least("tile", "other").alias("one"), F.greatest("tile", "other").alias("two"), "tile", "node", "text")
    )
    links = pairs.groupBy("root", "one", "two").applyInArrow(_confirm(percent, bands, words), _LINKS)
    groups = star_components(links)
    return members.join(groups, "node", "left").select("doc_id", "n_shingles", F.coalesce("root", "node").alias("component_id"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group every document with those of 85 percent similarity or more; the smallest doc_id of a group is kept."""
    grouped = near_duplicates(read_table(spark, data_dir, "documents"), percent=85)
    return grouped.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def keep_one_of_each(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents without those that a near-duplicate of a smaller doc_id stands for."""
    grouped = near_duplicates(docs, percent)
    copies = grouped.where("doc_id <> component_id").select(F.col("doc_id").alias("__copy")).distinct()
    return docs.join(copies, F.col("doc_id") == F.col("__copy"), "left_anti")
