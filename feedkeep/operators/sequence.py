"""Ordered scans within a key that survive a hot key.

Sessions, login histories and state changes need each row's predecessor in
time order within its key. A plain ``Window.partitionBy(key).orderBy(ts)``
sorts all rows of a key in one task, and one bot account or repository can hold
a large share of the feed. Here rows are split into time buckets within the
key: the window runs per ``(key, bucket)``, and the first row of a bucket takes
its predecessor from a one-row summary of the previous non-empty bucket. The
summaries are at most one row per ``(key, bucket)``, so the per-key window over
them stays small however hot the key is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedkeep.functions.columns import MICROS_PER_SECOND

BUCKET = "__bucket"
DEFAULT_BUCKET_SECONDS = 300


def _bucket(ts: str, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * MICROS_PER_SECOND)).cast("bigint")


def _order(ts: str, tiebreak: list[Column]) -> list[Column]:
    return [F.col(ts).asc()] + list(tiebreak)


def _order_struct(ts: str, tiebreak_cols: list[str]) -> Column:
    return F.struct(F.col(ts), *[F.col(c) for c in tiebreak_cols])


def with_previous(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: list[str],
    values: list[str],
    prefix: str = "prev_",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``prefix + v`` for each value column: its value on the previous row of the key.

    Order is ``ts`` then the ``tiebreak`` columns, ascending; the first row of a
    key gets NULLs. Rows with a NULL key or timestamp are dropped.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).withColumn(
        BUCKET, _bucket(ts, bucket_seconds)
    )
    last_in_bucket = rows.groupBy(key, BUCKET).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), _order_struct(ts, tiebreak)).alias("__last")
    )
    boundary = last_in_bucket.select(
        key,
        BUCKET,
        F.lag("__last").over(Window.partitionBy(key).orderBy(BUCKET)).alias("__boundary"),
    )
    w = Window.partitionBy(key, BUCKET).orderBy(*_order(ts, [F.col(c).asc() for c in tiebreak]))
    prev = F.coalesce(F.lag(F.struct(*[F.col(v) for v in values])).over(w), F.col("__boundary"))
    out = rows.join(boundary, [key, BUCKET], "inner").withColumn("__prev", prev)
    out = out.select(
        *[c for c in rows.columns if c != BUCKET],
        *[F.col(f"__prev.{v}").alias(prefix + v) for v in values],
    )
    return out


def runs(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: list[str],
    value: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Maximal runs of equal ``value`` per key in time order, as versions with validity.

    Returns ``key, version, value, valid_from, valid_to, is_current``: one row
    per run; ``valid_to`` is the next run's start, NULL for the last run. Only
    run starts reach the per-key window, so its size is the number of changes.
    """
    marked = df.withColumn("__seen", F.lit(True))
    prev = with_previous(
        marked, key, ts, tiebreak, [value, "__seen"], prefix="__prev_", bucket_seconds=bucket_seconds
    )
    starts = prev.where(
        F.col("__prev___seen").isNull() | ~F.col(f"__prev_{value}").eqNullSafe(F.col(value))
    ).select(key, value, ts, *tiebreak)
    w = Window.partitionBy(key).orderBy(*_order(ts, [F.col(c).asc() for c in tiebreak]))
    return starts.select(
        key,
        F.row_number().over(w).cast("int").alias("version"),
        value,
        F.col(ts).alias("valid_from"),
        F.lead(ts).over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def numbered(
    df: DataFrame, key: str, ts: str, tiebreak: list[str], out: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Add ``out``: each row's place among the rows of its key in time order, from 1.

    Rows are numbered within their bucket; the rows of the key's earlier buckets
    come from one count per bucket, so no task sorts a whole key.
    """
    rows = df.withColumn(BUCKET, _bucket(ts, bucket_seconds))
    earlier = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    ahead = rows.groupBy(key, BUCKET).agg(F.count(F.lit(1)).alias("__n"))
    ahead = ahead.select(key, BUCKET, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__ahead"))
    w = Window.partitionBy(key, BUCKET).orderBy(*_order(ts, [F.col(c).asc() for c in tiebreak]))
    placed = rows.withColumn("__place", F.row_number().over(w)).join(ahead, [key, BUCKET])
    return placed.withColumn(out, (F.col("__ahead") + F.col("__place")).cast("int")).drop(BUCKET, "__place", "__ahead")


def sessionize(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: list[str],
    gap_seconds: int,
    out: str = "session_start",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``out``: the start of each row's session, sessions breaking at gaps over ``gap_seconds``.

    Rows are partitioned by ``(key, bucket)``: gaps inside a bucket come from
    ``lag``; a bucket's first row, and rows before the bucket's first break,
    take their start from a one-row summary per bucket (first and last time,
    last break) carried across the key's buckets in a small per-key window.
    The summaries come from a column-pruned copy of the same windowed rows, so
    the rows are shuffled twice (once pruned), and no task ever holds more than
    one bucket of one key.
    """
    gap = F.lit(gap_seconds * MICROS_PER_SECOND)
    rows = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).withColumn(
        BUCKET, _bucket(ts, bucket_seconds)
    ).withColumn("__t", F.unix_micros(F.col(ts)))
    w = Window.partitionBy(key, BUCKET).orderBy(F.col("__t").asc(), *[F.col(c).asc() for c in tiebreak])
    rows = rows.withColumn("__prev_t", F.lag("__t").over(w))
    rows = rows.withColumn(
        "__inner_start", F.when(F.col("__prev_t").isNotNull() & (F.col("__t") - F.col("__prev_t") > gap), F.col("__t"))
    )
    per_key = Window.partitionBy(key).orderBy(BUCKET)
    summary = (
        rows.groupBy(key, BUCKET)
        .agg(F.min("__t").alias("__first_t"), F.max("__t").alias("__last_t"), F.max("__inner_start").alias("__last_inner"))
        .withColumn("__prev_last", F.lag("__last_t").over(per_key))
        .withColumn(
            "__first_starts",
            F.col("__prev_last").isNull() | (F.col("__first_t") - F.col("__prev_last") > gap),
        )
        .withColumn("__bucket_last_start", F.coalesce("__last_inner", F.when(F.col("__first_starts"), F.col("__first_t"))))
        .withColumn(
            "__carry",
            F.last("__bucket_last_start", ignorenulls=True).over(per_key.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select(key, BUCKET, "__first_starts", "__carry")
    )
    joined = rows.join(summary, [key, BUCKET], "inner")
    start = F.coalesce(
        F.col("__inner_start"), F.when(F.col("__prev_t").isNull() & F.col("__first_starts"), F.col("__t"))
    )
    running = F.last(start, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    session = F.timestamp_micros(F.coalesce(running, F.col("__carry")))
    return joined.withColumn(out, session).drop(
        BUCKET, "__t", "__prev_t", "__inner_start", "__first_starts", "__carry"
    )
