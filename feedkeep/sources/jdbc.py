"""Parallel read of a whole relational table, in key ranges that hold similar numbers of rows.

A JDBC read without partition options is one task over one connection. Ranges of
equal width do not help where ids lie unevenly: one of them can hold nearly all
rows. Here the bounds are quantiles of the key, which take one read of that
column. Each range is a condition that the database evaluates. The first and the
last are open, so no row is lost or read twice, also if rows arrive in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLICES = 8


def key_bounds(df: DataFrame, column: str, slices: int = SLICES) -> list[int]:
    """The keys at which the second and later slices begin; fewer than asked for if there are fewer rows."""
    rows = df.where(F.col(column).isNotNull()).select(column)
    total = rows.count()
    slices = min(slices, total)
    if slices < 2:
        return []
    shares = [(round(k * total / slices) + 0.5) / total for k in range(1, slices)]
    return sorted(set(rows.agg(F.percentile_approx(column, shares, 10_000)).first()[0]))


def slice_conditions(column: str, bounds: list[int]) -> list[str]:
    """One SQL condition per slice. Every row, also one without a key, meets exactly one of them."""
    if not bounds:
        return ["1 = 1"]
    between = [f"{column} >= {lo} AND {column} < {hi}" for lo, hi in zip(bounds[:-1], bounds[1:], strict=True)]
    return [f"{column} < {bounds[0]} OR {column} IS NULL", *between, f"{column} >= {bounds[-1]}"]


def jdbc_scan(
    spark: SparkSession,
    options: dict[str, str],
    table: str,
    partition_column: str | None = None,
    num_partitions: int = SLICES,
) -> DataFrame:
    """Read ``table`` with the database's schema; in parallel slices when a column is given."""
    whole = spark.read.format("jdbc").options(**options).option("dbtable", table).load()
    if partition_column is None or num_partitions <= 1:
        return whole
    conditions = slice_conditions(partition_column, key_bounds(whole, partition_column, num_partitions))
    rest = {k: v for k, v in options.items() if k != "url"}
    return spark.read.jdbc(options["url"], table, predicates=conditions, properties=rest)


def sliced_read(df: DataFrame, column: str, num_slices: int) -> DataFrame:
    """The same slices as filters pushed into the scan, for targets whose reader has no partition options."""
    slices = [df.where(c) for c in slice_conditions(column, key_bounds(df, column, num_slices))]
    out = slices[0]
    for s in slices[1:]:
        out = out.unionByName(s)
    return out


def slice_report(df: DataFrame, column: str, num_slices: int = SLICES) -> DataFrame:
    """``(slice, lower_key, upper_key, row_count)``: the key range of each slice and the rows that reading it gives."""
    spark = df.sparkSession
    bounds = key_bounds(df, column, num_slices)
    ranges = spark.createDataFrame(
        [(i, lo, hi) for i, (lo, hi) in enumerate(zip([None, *bounds], [*bounds, None], strict=True), 1)],
        "slice int, lower_key long, upper_key long",
    )
    rows = None
    for i, condition in enumerate(slice_conditions(column, bounds), 1):
        one = df.where(condition).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(i).alias("slice"), "row_count")
        rows = one if rows is None else rows.unionByName(one)
    return ranges.join(rows, "slice")
