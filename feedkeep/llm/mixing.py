"""Mix sources to target weights by repeating or leaving out whole documents.

Each source gets a target share of all words, at most ``MOST_COPIES`` times its
own size. Its documents then all have the same expected number of copies. The
whole part of it is taken as it is; the fraction is rounded by the pivotal
method: two documents with fractional chances trade expected words, at random
and without bias, until one of them is certainly in or out. No expected words
are lost in a trade, so a source ends within one document of its target, which
independent coin flips would miss by far.

Trades run in leaves of about ``LEAF`` documents of a source. Each leaf hands at
most one open document up a reduction tree of the same kind. Leaves and random
numbers follow from hashes of the documents' ids, so a rerun gives the same
mix on any cluster.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkeep.llm.frames import document_key, map_texts, without
from feedkeep.llm.text import text_bytes, word_ranges
from feedkeep.sources.tables import read_table
from feedkeep.workspace import cut_lineage

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
LEAF = 1024
OPEN = 1e-9

_SIZE = T.StructType([T.StructField("size", T.LongType())])
_ROUNDED = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("size", T.LongType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("leaf", T.LongType()),
    T.StructField("leaves", T.LongType()),
    T.StructField("copies", T.LongType()),
    T.StructField("chance", T.DoubleType()),
])


def count_words(texts: pa.Array) -> list[pa.Array]:
    return [pa.array(np.diff(word_ranges(*text_bytes(texts))[2]))]


def targets(sizes: list[int], weights: list[float], most: float = MOST_COPIES) -> list[float]:
    """Share the total size by weight; what exceeds ``most`` times a source's size goes to the others by weight."""
    total, out = float(sum(sizes)), [0.0] * len(sizes)
    free = list(range(len(sizes)))
    while free:
        left = total - sum(out)
        share = left / sum(weights[i] for i in free)
        full = [i for i in free if share * weights[i] > most * sizes[i]]
        for i in full or free:
            out[i] = float(most * sizes[i]) if full else share * weights[i]
        free = [i for i in free if i not in set(full)] if full else []
    return out


def _trade(rows: pd.DataFrame) -> pd.DataFrame:
    """Round the chances of one leaf's documents until one at most is open; a source's last one goes to the nearer side."""
    rows = rows.sort_values(["size", "key"], ascending=[False, True]).reset_index(drop=True)
    seed = (int(rows.source_id[0]), int(rows.leaf[0]), int(rows.leaves[0]))
    draw = np.random.default_rng(seed).random(len(rows)).tolist()
    chance, size = rows.chance.tolist(), rows["size"].tolist()
    held = None
    for i in range(len(rows)):
        if not OPEN < chance[i] < 1 - OPEN:
            continue
        if not size[i]:
            chance[i] = float(draw[i] < chance[i])
        elif held is None:
            held = i
        else:
            a, b, u, v = chance[held], chance[i], size[held], size[i]
            up, down = min((1 - a) * u, b * v), min(a * u, (1 - b) * v)
            move = up if draw[i] * (up + down) < down else -down
            chance[held], chance[i] = a + move / u, b - move / v
            if not OPEN < chance[held] < 1 - OPEN:
                held = i if OPEN < chance[i] < 1 - OPEN else None
    if held is not None and rows.leaves[0] == 1:
        chance[held] = float(chance[held] >= 0.5)
    certain = [c if OPEN < c < 1 - OPEN else float(round(c)) for c in chance]
    rows["copies"] += np.array([int(c) if c in (0.0, 1.0) else 0 for c in certain])
    rows["chance"] = [0.0 if c in (0.0, 1.0) else c for c in certain]
    return rows


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES, leaf: int = LEAF) -> tuple[DataFrame, DataFrame]:
    """How many copies of each document the mix takes, and each source's size and target.

    The sources in order of code points, null last, weigh ``weights`` in turn.
    Sizes are counts of words; a null text has none. Rows of one doc_id count as
    one document. Only one row per source comes to the driver.
    """
    spark = docs.sparkSession
    sized = map_texts(docs.select(document_key(docs).alias("key"), F.col("doc_id").cast("long").alias("doc_id"), "source", "text"), _SIZE, count_words)
    sized = without(sized, ["text"]).groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.min("source").alias("source"), F.sum("size").alias("size"))
    sized = cut_lineage(sized)
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("documents")).collect()
    totals.sort(key=lambda r: (r.source is None, r.source or ""))
    goals = targets([r.size for r in totals], [weights[i % len(weights)] for i in range(len(totals))], most)
    rows = [
        (r.source, i, r.size, g, min(g / r.size, float(most)) if r.size else 1.0, math.ceil(r.documents / leaf))
        for i, (r, g) in enumerate(zip(totals, goals, strict=True))
    ]
    sources = spark.createDataFrame(rows, "source string, source_id long, source_size long, target double, rate double, leaves long")
    mixed = (
        sized.join(sources.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
        .withColumn("leaf", F.pmod(F.xxhash64("key"), "leaves"))
        .withColumn("copies", F.floor("rate"))
        .withColumn("chance", F.col("rate") - F.floor("rate"))
    )
    waiting, done, widest = mixed.select(*_ROUNDED.names), [], max((r[5] for r in rows), default=1)
    while True:
        rounded = cut_lineage(waiting.groupBy("source_id", "leaf").applyInPandas(_trade, _ROUNDED))
        done.append(rounded.where("chance = 0"))
        if widest <= 1:
            break
        widest = math.ceil(widest / leaf)
        waiting = rounded.where("chance > 0").withColumns({"leaf": F.floor(F.col("leaf") / leaf), "leaves": F.ceil(F.col("leaves") / leaf)})
    taken = done[0]
    for more in done[1:]:
        taken = taken.unionByName(more)
    return taken.select("key", "doc_id", "source_id", "size", "copies"), sources


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document and of its source, the source's target, and the words the mix takes of the document."""
    taken, sources = mix(read_table(spark, data_dir, "documents"))
    return taken.join(sources, "source_id").select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def repeat_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus itself: each document as often as the mix takes it."""
    taken, _ = mix(docs)
    plan = taken.where("copies > 0").select(F.col("key").alias("__key"), F.col("copies").alias("__copies"))
    chosen = docs.withColumn("__key", document_key(docs)).join(plan, "__key")
    repeated = chosen.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__copies"))))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])
