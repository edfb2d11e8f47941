"""Histories within a key: activity sessions, login and name versions with
validity intervals, and issue state changes.

All of them are ordered scans per user, repository or issue. They run on the
bucketed scans of :mod:`feedkeep.operators.sequence`, so a bot account or a
repository holding a large share of the feed never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeep.functions import event_number
from feedkeep.operators import extract as ex
from feedkeep.operators.sequence import runs, sessionize, with_previous
from feedkeep.plans.entities import USER_CANDIDATES_SQL
from feedkeep.sources.tables import read_feed

SESSION_GAP_SECONDS = 1_800


def actor_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each user's activity split into sessions at gaps of more than ``gap_seconds``."""
    feed = read_feed(spark, data_dir).where(F.col("actor.id").isNotNull())
    events = feed.select(
        F.col("actor.id").alias("actor_id"), "created_at", event_number("event_id").alias("event_num")
    ).distinct()
    sessions = sessionize(events, "actor_id", "created_at", ["event_num"], gap_seconds)
    return sessions.groupBy("actor_id", "session_start").agg(
        F.max("created_at").alias("session_end"), F.count(F.lit(1)).alias("events")
    )


ACTOR_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT actor.id AS actor_id, created_at, CAST(event_id AS BIGINT) AS eid
           FROM activity_events WHERE actor.id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(created_at) OVER w IS NULL
                       OR epoch_us(created_at) - epoch_us(lag(created_at) OVER w) > 1800000000
                     THEN 1 ELSE 0 END AS is_start
      FROM e WINDOW w AS (PARTITION BY actor_id ORDER BY created_at, eid)),
s AS (SELECT *, sum(is_start) OVER (PARTITION BY actor_id ORDER BY created_at, eid
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT actor_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS events
FROM s GROUP BY actor_id, sid
"""


def user_login_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of each user's login (exact text) with validity intervals, from every role a user plays."""
    cands = ex.user_candidates(read_feed(spark, data_dir), include_authors=True)
    obs = cands.where(F.col("user_id").isNotNull() & F.col("login").isNotNull()).select(
        "user_id", "login", F.col(ex.EVENT_AT).alias("event_at"), F.col(ex.EVENT_NUM).alias("event_num"),
        F.col(ex.ROLE).alias("role"),
    )
    versions = runs(obs, "user_id", "event_at", ["event_num", "role"], "login")
    return versions.select("user_id", "version", "login", "valid_from", "valid_to", "is_current")


def _versions_sql(observations: str, key: str, value: str, order: str) -> str:
    return f"""
WITH o AS ({observations}),
c AS (SELECT *, lag({value}) OVER w AS prev_value, row_number() OVER w AS pos
      FROM o WINDOW w AS (PARTITION BY {key} ORDER BY {order})),
s AS (SELECT * FROM c WHERE pos = 1 OR prev_value IS DISTINCT FROM {value})
SELECT {key}, CAST(row_number() OVER w AS INTEGER) AS version, {value}, event_at AS valid_from,
       lead(event_at) OVER w AS valid_to, lead(event_at) OVER w IS NULL AS is_current
FROM s WINDOW w AS (PARTITION BY {key} ORDER BY {order})
"""


USER_LOGIN_HISTORY_SQL = _versions_sql(
    f"SELECT user_id, login, created_at AS event_at, eid, role FROM ({USER_CANDIDATES_SQL}) "
    "WHERE user_id IS NOT NULL AND login IS NOT NULL",
    "user_id", "login", "event_at, eid, role",
)


def repo_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of each repository's name (exact text) with validity intervals."""
    feed = read_feed(spark, data_dir).where(F.col("repo.id").isNotNull() & F.col("repo.name").isNotNull())
    obs = feed.select(
        F.col("repo.id").alias("repo_id"), F.col("repo.name").alias("name"),
        F.col("created_at").alias("event_at"), event_number("event_id").alias("event_num"),
    )
    versions = runs(obs, "repo_id", "event_at", ["event_num"], "name")
    return versions.select("repo_id", "version", "name", "valid_from", "valid_to", "is_current")


REPO_NAME_HISTORY_SQL = _versions_sql(
    "SELECT repo.id AS repo_id, repo.name AS name, created_at AS event_at, CAST(event_id AS BIGINT) AS eid "
    "FROM activity_events WHERE repo.id IS NOT NULL AND repo.name IS NOT NULL",
    "repo_id", "name", "event_at, eid",
)


def issue_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change of an issue's state between successive snapshots (NULL states skipped)."""
    feed = read_feed(spark, data_dir).where(
        F.col("payload.issue.id").isNotNull() & F.col("payload.issue.state").isNotNull()
    )
    snaps = feed.select(
        F.col("payload.issue.id").alias("issue_id"),
        event_number("event_id").alias("event_id"),
        F.col("created_at").alias("changed_at"),
        F.col("payload.issue.state").alias("state"),
    ).distinct()
    prev = with_previous(snaps, "issue_id", "changed_at", ["event_id"], ["state"])
    changed = prev.where(F.col("prev_state").isNotNull() & (F.col("prev_state") != F.col("state")))
    return changed.select(
        "issue_id", "event_id", "changed_at", F.col("prev_state").alias("from_state"), F.col("state").alias("to_state")
    )


ISSUE_STATE_CHANGES_SQL = """
WITH s AS (SELECT DISTINCT payload.issue.id AS issue_id, CAST(event_id AS BIGINT) AS event_id,
                  created_at AS changed_at, payload.issue.state AS state
           FROM activity_events WHERE payload.issue.id IS NOT NULL AND payload.issue.state IS NOT NULL),
p AS (SELECT *, lag(state) OVER (PARTITION BY issue_id ORDER BY changed_at, event_id) AS from_state FROM s)
SELECT issue_id, event_id, changed_at, from_state, state AS to_state FROM p
WHERE from_state IS NOT NULL AND from_state <> state
"""
