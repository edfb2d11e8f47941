"""Entity jobs: the feed projected into Users, Repositories, Issues, Comments
and Payloads rows, newest snapshot per key, no checks applied.

Each job is a function of ``(spark, data_dir)`` returning a DataFrame; each
``*_SQL`` constant states the same result in plain SQL over the landed tables
(DuckDB dialect) and is used by the tests as an independent oracle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeep.functions import event_number
from feedkeep.operators import extract as ex
from feedkeep.operators.latest import latest_per_key
from feedkeep.sources.tables import read_feed


def extract_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actors of the feed as Users rows, newest snapshot per user."""
    return ex.extract_users(read_feed(spark, data_dir), include_authors=False)


EXTRACT_USERS_SQL = """
SELECT user_id, login, gravatar_id, url, avatar_url FROM (
  SELECT actor.id AS user_id, actor.login AS login, actor.gravatar_id AS gravatar_id,
         actor.url AS url, actor.avatar_url AS avatar_url,
         row_number() OVER (PARTITION BY actor.id
                            ORDER BY created_at DESC, CAST(event_id AS BIGINT) DESC) AS rn
  FROM activity_events WHERE actor.id IS NOT NULL)
WHERE rn = 1
"""


def extract_users_with_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actors, comment authors and issue authors as Users rows, newest snapshot per user."""
    return ex.extract_users(read_feed(spark, data_dir), include_authors=True)


USER_CANDIDATES_SQL = """
SELECT actor.id AS user_id, actor.login AS login, actor.gravatar_id AS gravatar_id, actor.url AS url,
       actor.avatar_url AS avatar_url, created_at, CAST(event_id AS BIGINT) AS eid, 0 AS role
FROM activity_events
UNION ALL
SELECT payload.comment.user.id, payload.comment.user.login, payload.comment.user.gravatar_id,
       payload.comment.user.url, payload.comment.user.avatar_url, created_at, CAST(event_id AS BIGINT), 1
FROM activity_events
UNION ALL
SELECT payload.issue.user.id, payload.issue.user.login, payload.issue.user.gravatar_id,
       payload.issue.user.url, payload.issue.user.avatar_url, created_at, CAST(event_id AS BIGINT), 2
FROM activity_events
"""

EXTRACT_USERS_WITH_AUTHORS_SQL = f"""
SELECT user_id, login, gravatar_id, url, avatar_url FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, eid DESC, role) AS rn
  FROM ({USER_CANDIDATES_SQL}) WHERE user_id IS NOT NULL)
WHERE rn = 1
"""


def extract_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories of the feed, newest snapshot per repository."""
    return ex.extract_repositories(read_feed(spark, data_dir))


EXTRACT_REPOSITORIES_SQL = """
SELECT repo_id, name, url FROM (
  SELECT repo.id AS repo_id, repo.name AS name, repo.url AS url,
         row_number() OVER (PARTITION BY repo.id
                            ORDER BY created_at DESC, CAST(event_id AS BIGINT) DESC) AS rn
  FROM activity_events WHERE repo.id IS NOT NULL)
WHERE rn = 1
"""


def extract_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest snapshot of each issue as an Issues row with author and repository keys."""
    return ex.extract_issues(read_feed(spark, data_dir))


ISSUES_SQL = """
SELECT issue_id, issue_number, title, body, state, locked, html_url, comments_count,
       created_at, updated_at, closed_at, user_id, repo_id FROM (
  SELECT payload.issue.id AS issue_id, payload.issue.number AS issue_number,
         payload.issue.title AS title, payload.issue.body AS body, payload.issue.state AS state,
         payload.issue.locked AS locked, payload.issue.html_url AS html_url,
         payload.issue.comments AS comments_count, payload.issue.created_at AS created_at,
         payload.issue.updated_at AS updated_at, payload.issue.closed_at AS closed_at,
         payload.issue.user.id AS user_id, repo.id AS repo_id,
         row_number() OVER (PARTITION BY payload.issue.id
                            ORDER BY created_at DESC, CAST(event_id AS BIGINT) DESC) AS rn
  FROM activity_events WHERE payload.issue.id IS NOT NULL)
WHERE rn = 1
"""
EXTRACT_ISSUES_SQL = ISSUES_SQL


def extract_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest snapshot of each comment as a Comments row with issue and author keys."""
    return ex.extract_comments(read_feed(spark, data_dir))


COMMENTS_SQL = """
SELECT comment_id, issue_id, user_id, body, created_at, updated_at FROM (
  SELECT payload.comment.id AS comment_id, payload.issue.id AS issue_id,
         payload.comment.user.id AS user_id, payload.comment.body AS body,
         payload.comment.created_at AS created_at, payload.comment.updated_at AS updated_at,
         repo.id AS repo_id,
         row_number() OVER (PARTITION BY payload.comment.id
                            ORDER BY created_at DESC, CAST(event_id AS BIGINT) DESC) AS rn
  FROM activity_events WHERE payload.comment.id IS NOT NULL)
WHERE rn = 1
"""
EXTRACT_COMMENTS_SQL = COMMENTS_SQL


def extract_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Payloads row per distinct event, linking its action to its issue and comment."""
    return ex.extract_payloads(read_feed(spark, data_dir))


PAYLOADS_SQL = """
SELECT DISTINCT CAST(event_id AS BIGINT) AS payload_id, payload.action AS action,
       payload.issue.id AS issue_id, payload.comment.id AS comment_id
FROM activity_events
"""
EXTRACT_PAYLOADS_SQL = PAYLOADS_SQL


def latest_event_per_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest whole event of each actor: the last thing each user did."""
    events = read_feed(spark, data_dir).where(F.col("actor.id").isNotNull())
    rows = events.select(
        F.col("actor.id").alias("actor_id"),
        event_number("event_id").alias("event_id"),
        "event_type",
        F.col("repo.id").alias("repo_id"),
        F.col("payload.action").alias("action"),
        "created_at",
    )
    newest = latest_per_key(rows, "actor_id", [F.col("created_at").desc(), F.col("event_id").desc()])
    return newest


LATEST_EVENT_PER_ACTOR_SQL = """
SELECT actor_id, event_id, event_type, repo_id, action, created_at FROM (
  SELECT actor.id AS actor_id, CAST(event_id AS BIGINT) AS event_id, event_type, repo.id AS repo_id,
         payload.action AS action, created_at,
         row_number() OVER (PARTITION BY actor.id
                            ORDER BY created_at DESC, CAST(event_id AS BIGINT) DESC) AS rn
  FROM activity_events WHERE actor.id IS NOT NULL)
WHERE rn = 1
"""


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed reduced to one row per event id, with the earliest arrival of its copies."""
    feed = read_feed(spark, data_dir)
    # Copies are identical but for arrival, so every other column is part of the key;
    # min() keeps the aggregation a hash aggregate with a map-side partial step.
    return feed.groupBy(
        event_number("event_id").alias("event_id"),
        "event_type",
        F.col("actor.id").alias("actor_id"),
        F.col("repo.id").alias("repo_id"),
        "created_at",
    ).agg(F.min("received_at").alias("received_at"))


DEDUPE_EVENTS_SQL = """
SELECT CAST(event_id AS BIGINT) AS event_id, any_value(event_type) AS event_type,
       any_value(actor.id) AS actor_id, any_value(repo.id) AS repo_id,
       any_value(created_at) AS created_at, min(received_at) AS received_at
FROM activity_events GROUP BY 1
"""
