"""Key-value semantics: a later write replaces an earlier one.

Keys compare exactly (case, white space and Unicode matter) and an empty value
is a value. The winner per key is chosen by a grouped ``max_by`` over
``(is_write, write order)``, which Spark combines map-side: a hot key written
millions of times reaches the reducer as one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_writes(stored: DataFrame, writes: DataFrame, order: str = "write_seq") -> DataFrame:
    """The pairs after applying ``writes`` (key, value, order) to ``stored`` (key, value)."""
    old = stored.select("key", "value", F.struct(F.lit(0).alias("w"), F.lit(None).cast("bigint").alias("seq")).alias("rank"))
    new = writes.select("key", "value", F.struct(F.lit(1).alias("w"), F.col(order).cast("bigint").alias("seq")).alias("rank"))
    both = old.unionByName(new)
    return both.groupBy("key").agg(F.max_by("value", "rank").alias("value"))


def merge_pairs(stored: DataFrame, pairs: DataFrame) -> DataFrame:
    """All pairs after writing ``pairs``, one per key, over ``stored``; ``is_new`` and ``was_stored`` tell where each key was."""
    both = stored.select("key", "value", F.lit(False).alias("new")).unionByName(pairs.select("key", "value", F.lit(True).alias("new")))
    found = both.groupBy("key").agg(F.max_by("value", "new").alias("value"), F.max("new").alias("is_new"), F.min("new").alias("all_new"))
    return found.select("key", "value", "is_new", (~F.col("all_new")).alias("was_stored"))


def lookup(keys: DataFrame, pairs: DataFrame) -> DataFrame:
    """The value of each requested key, NULL on a miss; exact key match."""
    return keys.select("key").join(pairs.select("key", "value"), "key", "left")


def changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys whose value the new state adds or changes relative to the old one."""
    joined = new.select("key", F.col("value").alias("new_value")).join(
        old.select("key", F.col("value").alias("old_value")), "key", "left"
    )
    changed = joined.where(F.col("old_value").isNull() | (F.col("old_value") != F.col("new_value")))
    return changed.select(
        "key", "old_value", "new_value",
        F.when(F.col("old_value").isNull(), F.lit("added")).otherwise(F.lit("changed")).alias("change"),
    )


def rows_as_pairs(rows: DataFrame, table: str, key: str, columns: list[str]) -> DataFrame:
    """One pair per row: key ``<table>:<id>``, value the row as a JSON object with explicit nulls."""
    value = F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
    return rows.select(F.concat(F.lit(f"{table}:"), F.col(key).cast("string")).alias("key"), value.alias("value"))
