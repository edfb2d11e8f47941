"""Approximate reports with stated error bounds, and a repeatable sample.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which merge
map-side and keep small groups in an exact list mode: memory per group is
bounded whatever the group's size, and the relative standard error at
``lg_k = 14`` is about 0.8%, so the 5% bound is over six standard errors.
Quantiles use Spark's ``percentile_approx`` (rank error 1/accuracy).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeep.functions import event_number, utc_date
from feedkeep.operators import extract as ex
from feedkeep.operators.latest import latest_per_key
from feedkeep.sources.tables import read_feed

HLL_LG_K = 14
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000
SAMPLE_RATE = 0.01
SAMPLE_SEED = 42
_SAMPLE_SCALE = 1_000_000


def _distinct_estimate(col: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K)).cast("double")


def approx_distinct_actors_per_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct acting users per repository (within 5%)."""
    feed = read_feed(spark, data_dir).where(F.col("repo.id").isNotNull())
    rows = feed.select(F.col("repo.id").alias("repo_id"), F.col("actor.id").alias("actor_id"))
    return rows.groupBy("repo_id").agg(_distinct_estimate("actor_id").alias("actors_estimate"))


APPROX_DISTINCT_ACTORS_PER_REPO_SQL = """
SELECT repo.id AS repo_id, CAST(count(DISTINCT actor.id) AS DOUBLE) AS actors_estimate
FROM activity_events WHERE repo.id IS NOT NULL GROUP BY 1
"""


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct acting users per UTC day (within 5%)."""
    feed = read_feed(spark, data_dir).where(F.col("actor.id").isNotNull())
    rows = feed.select(utc_date("created_at").alias("event_date"), F.col("actor.id").alias("actor_id"))
    return rows.groupBy("event_date").agg(_distinct_estimate("actor_id").alias("actors_estimate"))


APPROX_DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(created_at AS DATE) AS event_date, CAST(count(DISTINCT actor.id) AS DOUBLE) AS actors_estimate
FROM activity_events WHERE actor.id IS NOT NULL GROUP BY 1
"""


def approx_comment_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles 0.5, 0.9 and 0.99 of comment body length in characters (rank error under 1%)."""
    snapshots = ex.comment_snapshots(read_feed(spark, data_dir)).withColumn("n", F.char_length("body").cast("bigint")).drop("body")
    lengths = latest_per_key(snapshots, "comment_id", ex.newest_first()).where("n IS NOT NULL").select("n")
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    values = lengths.agg(F.percentile_approx("n", list(QUANTILES), QUANTILE_ACCURACY).alias("v"))
    return values.select(F.arrays_zip(qs.alias("quantile"), F.col("v").alias("length_chars")).alias("z")).select(
        F.inline("z")
    ).select(F.col("quantile").cast("double"), F.col("length_chars").cast("bigint"))


def heavy_hitter_repos(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Repositories receiving at least ``share`` of all distinct events, with their counts.

    Counts per repository are exact (a grouped count combined map-side); the
    number of distinct events is one scalar read to the driver for the
    threshold, so nothing but that number leaves the cluster.
    """
    feed = read_feed(spark, data_dir)
    total = feed.agg(F.count_distinct("event_id").alias("n")).first()["n"]
    per_repo = (
        feed.where(F.col("repo.id").isNotNull())
        .select(F.col("repo.id").alias("repo_id"), "event_id")
        .distinct()
        .groupBy("repo_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    return per_repo.where(F.col("events") >= F.lit(share * total)).select(
        "repo_id", F.col("events").cast("double").alias("events_estimate")
    )


def sample_events_by_type(
    spark: SparkSession, data_dir: str, rate: float = SAMPLE_RATE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Each distinct event kept independently with probability ``rate``, repeatable for a seed.

    The choice is a hash of (seed, event id), not a random draw per row, so it
    does not depend on partitioning or retries, and all copies of an event get
    the same choice: the sample is taken before the deduplication shuffle.
    """
    feed = read_feed(spark, data_dir)
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("event_id")), F.lit(_SAMPLE_SCALE))
    kept = feed.where(u < F.lit(int(rate * _SAMPLE_SCALE)))
    return kept.select(event_number("event_id").alias("event_id"), "event_type", "created_at").distinct()
