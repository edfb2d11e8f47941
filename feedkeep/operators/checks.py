"""Constraint checks as DataFrame operations.

A store refuses one bad record at a time; here each check adds the names of
the rules a row breaks to an array column, so checks compose in one pass and
the caller splits accepted from rejected rows. Nothing is cut, trimmed or
narrowed to make a row fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeep.functions import chars_without_trailing_spaces, utf8_bytes
from feedkeep.model import RULE_FOREIGN_KEY, RULE_LENGTH, RULE_NOT_NULL, RULE_UNIQUE, TableSpec

VIOLATIONS = "violations"


def null_columns(spec: TableSpec) -> Column:
    """Names of the key and NOT NULL columns that are NULL (an empty string passes)."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in spec.required]))


def over_limit_columns(spec: TableSpec) -> Column:
    """Names of text columns over their limit: characters without trailing spaces, or UTF-8 bytes."""
    flags = [F.when(chars_without_trailing_spaces(c) > n, F.lit(c)) for c, n in spec.char_limits.items()]
    flags += [F.when(utf8_bytes(c) > n, F.lit(c)) for c, n in spec.byte_limits.items()]
    return F.array_compact(F.array(*flags)) if flags else F.array().cast("array<string>")


def _add(df: DataFrame, rules: Column) -> DataFrame:
    if VIOLATIONS in df.columns:
        return df.withColumn(VIOLATIONS, F.array_distinct(F.concat(F.col(VIOLATIONS), rules)))
    return df.withColumn(VIOLATIONS, rules)


def check_not_null(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Flag rows with a NULL key or NOT NULL column (rule ``not_null``)."""
    bad = F.size(null_columns(spec)) > 0
    return _add(df, F.array_compact(F.array(F.when(bad, F.lit(RULE_NOT_NULL)))))


def check_length(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Flag rows with text over a column limit (rule ``length``); NULL passes."""
    bad = F.size(over_limit_columns(spec)) > 0
    return _add(df, F.array_compact(F.array(F.when(bad, F.lit(RULE_LENGTH)))))


def check_foreign_key(df: DataFrame, column: str, parent_keys: DataFrame, parent_column: str) -> DataFrame:
    """Flag rows whose non-NULL ``column`` has no parent (rule ``foreign_key``); NULL passes.

    The parent side is reduced to its distinct keys; Spark picks a broadcast or
    a sort-merge join from their measured size, and adaptive execution splits
    a child partition skewed on one hot key. Rows without a parent key match
    nothing; a second join column spreads them by a hash of their own key. On the
    parent side that column is zero for every key, written so that it is no constant,
    which the optimizer would remove from the join.
    """
    hit = f"__has_parent_{column}"
    keys = parent_keys.select(F.col(parent_column).cast("long").alias(f"__pk_{column}")).distinct().withColumns(
        {hit: F.lit(True), "__spread": F.pmod(F.col(f"__pk_{column}"), F.lit(1).cast("long"))}
    )
    spread = F.when(F.col(column).isNull(), F.xxhash64(F.col(df.columns[0]))).otherwise(F.lit(0).cast("long"))
    joined = df.join(keys, (F.col(column) == F.col(f"__pk_{column}")) & (spread == F.col("__spread")), "left").drop("__spread")
    bad = F.col(column).isNotNull() & F.col(hit).isNull()
    return _add(joined, F.array_compact(F.array(F.when(bad, F.lit(RULE_FOREIGN_KEY))))).drop(f"__pk_{column}", hit)


def accepted(df: DataFrame) -> DataFrame:
    return df.where(F.size(VIOLATIONS) == 0).drop(VIOLATIONS)


def rejected(df: DataFrame) -> DataFrame:
    return df.where(F.size(VIOLATIONS) > 0)


def check_unique_key(
    df: DataFrame, key: str, order: str, existing: DataFrame | None = None, existing_key: str | None = None
) -> DataFrame:
    """Flag a row whose key is already stored or was taken by a row earlier in ``order`` (rule ``unique``).

    Adds ``holder`` (the smallest ``order`` holding the key in the batch). The
    first holder per key comes from a grouped ``min`` that is combined map-side,
    so a hot key costs one row per partition before the shuffle. NULL keys are
    left to the NOT NULL check.
    """
    holders = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(order).alias("holder"))
    out = df.join(holders, key, "left")
    bad = F.col("holder").isNotNull() & (F.col(order) > F.col("holder"))
    if existing is not None:
        stored = existing.select(F.col(existing_key or key).alias("__stored")).distinct().withColumn("__in_store", F.lit(True))
        out = out.join(stored, F.col(key) == F.col("__stored"), "left")
        bad = bad | F.col("__in_store").isNotNull()
        out = _add(out, F.array_compact(F.array(F.when(bad, F.lit(RULE_UNIQUE))))).drop("__stored", "__in_store")
        return out
    return _add(out, F.array_compact(F.array(F.when(bad, F.lit(RULE_UNIQUE)))))
