"""Newest row per key.

Events repeat an entity, and its key is unique in the target, so every
projection keeps one snapshot per key. ``row_number() == 1`` over a window is
planned by Spark as a WindowGroupLimit that also runs *before* the shuffle, so
a hot key (one repository with a tenth of the feed) reaches the reducer as at
most one row per map partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__newest_rank"


def _not_null(keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def latest_per_key(
    df: DataFrame,
    keys: str | list[str],
    order: list[Column],
    keep_null_keys: bool = False,
) -> DataFrame:
    """Keep the first row per key under ``order`` (sort expressions, first = newest).

    Rows whose key is NULL are not merged with each other: they are dropped, or
    passed through unchanged with ``keep_null_keys`` so a NOT NULL check can
    report them.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    present = _not_null(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    newest = (
        df.where(present)
        .withColumn(_RANK, F.row_number().over(w))
        .where(F.col(_RANK) == 1)
        .drop(_RANK)
    )
    if keep_null_keys:
        newest = newest.unionByName(df.where(~present))
    return newest
