"""Labelled documents for training, and the fold that is held out of it."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeep.llm.frames import without
from feedkeep.llm.statistics import RATIOS, with_ratios, with_statistics

FOLDS = 5


def fold(column: str = "doc_id") -> F.Column:
    """Fold 0 is never trained on. It depends on the id alone, so a document never changes sides."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % FOLDS


def training_rows(docs: DataFrame, labels: DataFrame, rows: int) -> pd.DataFrame:
    """Ratios and label of at most ``rows`` labelled and ``rows`` other documents, none of them held out.

    The rows with the smallest hashes of their ids are taken, so reruns draw the
    same ones. ``quality`` is null for documents drawn without regard to labels.
    Both id lists are bounded by ``rows``, which is what makes them safe to broadcast.
    """
    trainable = (fold() != 0) & F.col("doc_id").isNotNull()
    known = labels.where(trainable & F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("int").alias("quality"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    web = docs.where(trainable).select("doc_id", F.lit(None).cast("int").alias("quality"))
    web = web.orderBy(F.xxhash64("doc_id", F.lit("web")), "doc_id").limit(rows)
    drawn = docs.select("doc_id", "text").join(F.broadcast(known.unionByName(web)), "doc_id")
    counted = with_ratios(with_statistics(drawn))
    return without(counted, ["text"]).select("doc_id", "quality", *RATIOS).toPandas()
