"""Communities of users: who comments on whose issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeep.operators.components import connected_components
from feedkeep.sources.tables import read_feed


def interaction_edges(feed: DataFrame) -> DataFrame:
    """One edge per event between a commenter and the author of the issue commented on."""
    return feed.select(
        F.col("payload.comment.user.id").alias("src"), F.col("payload.issue.user.id").alias("dst")
    ).where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))


def user_interaction_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each linked user with its community: the smallest user id connected to it by comment edges."""
    comps = connected_components(interaction_edges(read_feed(spark, data_dir)))
    return comps.select(F.col("node").alias("user_id"), F.col("component").alias("component_id"))


USER_INTERACTION_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT payload.comment.user.id AS src, payload.issue.user.id AS dst FROM activity_events
  WHERE payload.comment.user.id IS NOT NULL AND payload.issue.user.id IS NOT NULL
    AND payload.comment.user.id <> payload.issue.user.id),
b AS (SELECT src, dst FROM e UNION SELECT dst, src FROM e),
r(node, comp) AS (SELECT DISTINCT src, src FROM b UNION SELECT b.dst, r.comp FROM r JOIN b ON b.src = r.node)
SELECT node AS user_id, min(comp) AS component_id FROM r GROUP BY node
"""
