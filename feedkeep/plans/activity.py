"""Activity reports over the feed: daily counts, rankings, per-user and
per-repository summaries, issue and comment metrics.

Repeated deliveries of an event are identical, so every count of events is a
count of distinct event ids. Days and hours are UTC. Each ``*_SQL`` constant
states the same result in SQL over the landed tables (DuckDB dialect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedkeep.functions import (
    event_number,
    hours_between,
    normalized_name,
    seconds_between,
    utc_date,
)
from feedkeep.operators import extract as ex
from feedkeep.operators.latest import latest_per_key
from feedkeep.plans.entities import COMMENTS_SQL, ISSUES_SQL, USER_CANDIDATES_SQL
from feedkeep.sources.tables import read_feed

# ---------------------------------------------------------------- daily counts


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events per UTC day of occurrence and event type."""
    feed = read_feed(spark, data_dir)
    return feed.groupBy(utc_date("created_at").alias("event_date"), "event_type").agg(
        F.count_distinct("event_id").alias("events")
    )


DAILY_EVENT_COUNTS_SQL = """
SELECT CAST(created_at AS DATE) AS event_date, event_type, count(DISTINCT event_id) AS events
FROM activity_events GROUP BY 1, 2
"""


def daily_active_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct acting users and their distinct events per UTC day."""
    feed = read_feed(spark, data_dir).where(F.col("actor.id").isNotNull())
    return feed.groupBy(utc_date("created_at").alias("event_date")).agg(
        F.count_distinct("actor.id").alias("actors"),
        F.count_distinct("event_id").alias("events"),
    )


DAILY_ACTIVE_ACTORS_SQL = """
SELECT CAST(created_at AS DATE) AS event_date, count(DISTINCT actor.id) AS actors,
       count(DISTINCT event_id) AS events
FROM activity_events WHERE actor.id IS NOT NULL GROUP BY 1
"""


def repo_activity_ranking(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` repositories of each UTC day by distinct events (ties by smaller repo id)."""
    feed = read_feed(spark, data_dir).where(F.col("repo.id").isNotNull())
    per_day = feed.groupBy(utc_date("created_at").alias("event_date"), F.col("repo.id").alias("repo_id")).agg(
        F.count_distinct("event_id").alias("events")
    )
    w = Window.partitionBy("event_date").orderBy(F.col("events").desc(), F.col("repo_id").asc())
    ranked = per_day.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("event_date", F.col("rank").cast("int").alias("rank"), "repo_id", "events")


REPO_ACTIVITY_RANKING_SQL = """
SELECT event_date, CAST(rank AS INTEGER) AS rank, repo_id, events FROM (
  SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY events DESC, repo_id) AS rank FROM (
    SELECT CAST(created_at AS DATE) AS event_date, repo.id AS repo_id, count(DISTINCT event_id) AS events
    FROM activity_events WHERE repo.id IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
"""


def bot_activity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, the share of distinct events whose actor login marks an automated account."""
    feed = read_feed(spark, data_dir)
    is_bot = F.coalesce(F.lower(F.rtrim(F.col("actor.login"))).endswith("[bot]"), F.lit(False))
    events = feed.select("event_id", utc_date("created_at").alias("event_date"), is_bot.alias("is_bot")).distinct()
    daily = events.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.col("is_bot").cast("bigint")).alias("bot_events"),
    )
    return daily.withColumn("share", F.col("bot_events") / F.col("events"))


BOT_ACTIVITY_SHARE_SQL = """
SELECT event_date, count(*) AS events, sum(CAST(is_bot AS BIGINT)) AS bot_events,
       sum(CAST(is_bot AS BIGINT)) / count(*) AS share
FROM (SELECT DISTINCT event_id, CAST(created_at AS DATE) AS event_date,
             coalesce(lower(rtrim(actor.login)) LIKE '%[bot]', false) AS is_bot
      FROM activity_events)
GROUP BY 1
"""

# ------------------------------------------------------------------ per actor


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per acting user: first and last activity, distinct events, repositories and comments."""
    feed = read_feed(spark, data_dir).where(F.col("actor.id").isNotNull())
    return feed.groupBy(F.col("actor.id").alias("actor_id")).agg(
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
        F.count_distinct("event_id").alias("events"),
        F.count_distinct("repo.id").alias("repos"),
        F.count_distinct("payload.comment.id").alias("comments"),
    )


USER_ACTIVITY_SUMMARY_SQL = """
SELECT actor.id AS actor_id, min(created_at) AS first_seen, max(created_at) AS last_seen,
       count(DISTINCT event_id) AS events, count(DISTINCT repo.id) AS repos,
       count(DISTINCT payload.comment.id) AS comments
FROM activity_events WHERE actor.id IS NOT NULL GROUP BY 1
"""


def top_commenters_per_repo(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """The ``top`` users by comments written in each repository (ties by smaller user id)."""
    comments = ex.extract_comments(read_feed(spark, data_dir), with_repo=True)
    counts = (
        comments.where(F.col("user_id").isNotNull() & F.col("repo_id").isNotNull())
        .groupBy("repo_id", "user_id")
        .agg(F.count(F.lit(1)).alias("comments"))
    )
    w = Window.partitionBy("repo_id").orderBy(F.col("comments").desc(), F.col("user_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("repo_id", F.col("rank").cast("int").alias("rank"), "user_id", "comments")


TOP_COMMENTERS_PER_REPO_SQL = """
WITH c AS (
  SELECT comment_id, user_id, repo_id FROM (
    SELECT payload.comment.id AS comment_id, payload.comment.user.id AS user_id, repo.id AS repo_id,
           row_number() OVER (PARTITION BY payload.comment.id
                              ORDER BY created_at DESC, CAST(event_id AS BIGINT) DESC) AS rn
    FROM activity_events WHERE payload.comment.id IS NOT NULL)
  WHERE rn = 1 AND user_id IS NOT NULL AND repo_id IS NOT NULL)
SELECT repo_id, CAST(rank AS INTEGER) AS rank, user_id, comments FROM (
  SELECT *, row_number() OVER (PARTITION BY repo_id ORDER BY comments DESC, user_id) AS rank FROM (
    SELECT repo_id, user_id, count(*) AS comments FROM c GROUP BY 1, 2))
WHERE rank <= 3
"""

# ------------------------------------------------------------------ issues


def issue_time_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from creation to closing of every issue whose newest snapshot is closed."""
    issues = ex.extract_issues(read_feed(spark, data_dir))
    closed = issues.where(
        (F.col("state") == "closed") & F.col("created_at").isNotNull() & F.col("closed_at").isNotNull()
    )
    return closed.select(
        "issue_id", "repo_id", "created_at", "closed_at",
        hours_between("created_at", "closed_at").alias("hours_to_close"),
    )


ISSUE_TIME_TO_CLOSE_SQL = f"""
SELECT issue_id, repo_id, created_at, closed_at,
       (epoch_us(closed_at) - epoch_us(created_at)) / 3600e6 AS hours_to_close
FROM ({ISSUES_SQL})
WHERE state = 'closed' AND created_at IS NOT NULL AND closed_at IS NOT NULL
"""


def repo_issue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository: open and closed issues (newest snapshots) and mean hours to close."""
    issues = ex.extract_issues(read_feed(spark, data_dir)).where(F.col("repo_id").isNotNull())
    closes = (F.col("state") == "closed") & F.col("created_at").isNotNull() & F.col("closed_at").isNotNull()
    return issues.groupBy("repo_id").agg(
        F.count(F.when(F.col("state") == "open", 1)).alias("open_issues"),
        F.count(F.when(F.col("state") == "closed", 1)).alias("closed_issues"),
        F.avg(F.when(closes, hours_between("created_at", "closed_at"))).alias("avg_hours_to_close"),
    )


REPO_ISSUE_SUMMARY_SQL = f"""
SELECT repo_id, count(*) FILTER (WHERE state = 'open') AS open_issues,
       count(*) FILTER (WHERE state = 'closed') AS closed_issues,
       avg(CASE WHEN state = 'closed' AND created_at IS NOT NULL AND closed_at IS NOT NULL
                THEN (epoch_us(closed_at) - epoch_us(created_at)) / 3600e6 END) AS avg_hours_to_close
FROM ({ISSUES_SQL}) WHERE repo_id IS NOT NULL GROUP BY 1
"""


def issues_as_of(spark: SparkSession, data_dir: str, as_of: str = "2026-03-15T00:00:00Z") -> DataFrame:
    """The newest snapshot of every issue among events at or before ``as_of`` (ISO-8601 text)."""
    feed = read_feed(spark, data_dir).where(F.col("created_at") <= F.to_timestamp(F.lit(as_of)))
    snaps = feed.where(F.col("payload.issue.id").isNotNull()).select(
        F.col("payload.issue.id").alias("issue_id"),
        F.col("payload.issue.state").alias("state"),
        F.col("payload.issue.comments").alias("comments_count"),
        F.col("payload.issue.closed_at").alias("closed_at"),
        F.col("created_at").alias("snapshot_at"),
        event_number("event_id").alias("event_num"),
    )
    newest = latest_per_key(snaps, "issue_id", [F.col("snapshot_at").desc(), F.col("event_num").desc()])
    return newest.drop("event_num")


ISSUES_AS_OF_SQL = """
SELECT issue_id, state, comments_count, closed_at, snapshot_at FROM (
  SELECT payload.issue.id AS issue_id, payload.issue.state AS state,
         payload.issue.comments AS comments_count, payload.issue.closed_at AS closed_at,
         created_at AS snapshot_at,
         row_number() OVER (PARTITION BY payload.issue.id
                            ORDER BY created_at DESC, CAST(event_id AS BIGINT) DESC) AS rn
  FROM activity_events
  WHERE payload.issue.id IS NOT NULL AND created_at <= TIMESTAMPTZ '2026-03-15 00:00:00+00')
WHERE rn = 1
"""


def comment_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues whose reported comment count differs from the comments the feed holds for them."""
    feed = read_feed(spark, data_dir)
    issues = ex.extract_issues(feed).select("issue_id", F.col("comments_count").alias("reported"))
    observed = (
        feed.where(F.col("payload.issue.id").isNotNull())
        .groupBy(F.col("payload.issue.id").alias("issue_id"))
        .agg(F.count_distinct("payload.comment.id").alias("observed"))
    )
    joined = issues.join(observed, "issue_id", "left").select(
        "issue_id", "reported", F.coalesce("observed", F.lit(0)).alias("observed")
    )
    return joined.where(F.col("reported").isNull() | (F.col("reported").cast("bigint") != F.col("observed")))


COMMENT_COUNT_DRIFT_SQL = f"""
SELECT i.issue_id, i.comments_count AS reported, coalesce(o.observed, 0) AS observed
FROM ({ISSUES_SQL}) i
LEFT JOIN (SELECT payload.issue.id AS issue_id, count(DISTINCT payload.comment.id) AS observed
           FROM activity_events WHERE payload.issue.id IS NOT NULL GROUP BY 1) o USING (issue_id)
WHERE i.comments_count IS NULL OR i.comments_count <> coalesce(o.observed, 0)
"""


def edited_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments updated after they were written, with the delay in whole seconds."""
    comments = ex.extract_comments(read_feed(spark, data_dir))
    edited = comments.where(
        F.col("created_at").isNotNull() & F.col("updated_at").isNotNull() & (F.col("updated_at") > F.col("created_at"))
    )
    return edited.select("comment_id", "issue_id", seconds_between("created_at", "updated_at").alias("edit_delay_seconds"))


EDITED_COMMENTS_SQL = f"""
SELECT comment_id, issue_id, CAST(trunc((epoch_us(updated_at) - epoch_us(created_at)) / 1e6) AS BIGINT)
       AS edit_delay_seconds
FROM ({COMMENTS_SQL}) WHERE updated_at > created_at
"""


def issue_number_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue numbers used by more than one issue id in the same repository."""
    issues = ex.extract_issues(read_feed(spark, data_dir)).where(
        F.col("repo_id").isNotNull() & F.col("issue_number").isNotNull()
    )
    rows = issues.select("repo_id", "issue_number", "issue_id")
    shared = rows.groupBy("repo_id", "issue_number").agg(F.count_distinct("issue_id").alias("n")).where("n > 1")
    return rows.join(shared.select("repo_id", "issue_number"), ["repo_id", "issue_number"], "left_semi")


ISSUE_NUMBER_CONFLICTS_SQL = f"""
SELECT repo_id, issue_number, issue_id FROM ({ISSUES_SQL})
WHERE repo_id IS NOT NULL AND issue_number IS NOT NULL AND (repo_id, issue_number) IN (
  SELECT (repo_id, issue_number) FROM ({ISSUES_SQL})
  WHERE repo_id IS NOT NULL AND issue_number IS NOT NULL
  GROUP BY repo_id, issue_number HAVING count(DISTINCT issue_id) > 1)
"""

# ------------------------------------------------------------------ labels


def issue_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of the newest snapshot of each issue, one row per issue and exact label name."""
    feed = read_feed(spark, data_dir).where(F.col("payload.issue.id").isNotNull())
    snaps = feed.select(
        F.col("payload.issue.id").alias("issue_id"),
        F.col("payload.issue.labels").alias("labels"),
        F.col("created_at").alias("event_at"),
        event_number("event_id").alias("event_num"),
    )
    newest = latest_per_key(snaps, "issue_id", [F.col("event_at").desc(), F.col("event_num").desc()])
    labels = newest.select("issue_id", F.posexplode("labels").alias("pos", "label"))
    named = labels.where(F.col("label.name").isNotNull())
    return named.groupBy("issue_id", F.col("label.name").alias("label_name")).agg(
        F.min_by(F.col("label.color"), F.col("pos")).alias("color")
    )


ISSUE_LABELS_SQL = """
WITH newest AS (
  SELECT issue_id, labels FROM (
    SELECT payload.issue.id AS issue_id, payload.issue.labels AS labels,
           row_number() OVER (PARTITION BY payload.issue.id
                              ORDER BY created_at DESC, CAST(event_id AS BIGINT) DESC) AS rn
    FROM activity_events WHERE payload.issue.id IS NOT NULL) WHERE rn = 1),
items AS (
  SELECT issue_id, generate_subscripts(labels, 1) AS pos, unnest(labels) AS label FROM newest)
SELECT issue_id, label.name AS label_name, arg_min(label.color, pos) AS color
FROM items WHERE label.name IS NOT NULL GROUP BY 1, 2
"""


def label_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues currently carrying each label, names compared without case and surrounding space."""
    labels = issue_labels(spark, data_dir).select("issue_id", normalized_name("label_name").alias("label"))
    return labels.where(F.col("label") != "").groupBy("label").agg(F.count_distinct("issue_id").alias("issues"))


LABEL_USAGE_SQL = f"""
SELECT lower(trim(label_name)) AS label, count(DISTINCT issue_id) AS issues
FROM ({ISSUE_LABELS_SQL}) WHERE lower(trim(label_name)) <> '' GROUP BY 1
"""


def login_case_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins held by two or more user ids once case and surrounding white space are ignored."""
    users = ex.extract_users(read_feed(spark, data_dir), include_authors=True).where(F.col("login").isNotNull())
    keyed = users.select(normalized_name("login").alias("login_key"), "user_id")
    shared = keyed.groupBy("login_key").agg(F.count_distinct("user_id").alias("n")).where("n > 1")
    return keyed.join(shared.select("login_key"), "login_key", "left_semi")


LOGIN_CASE_CONFLICTS_SQL = f"""
WITH u AS (
  SELECT lower(trim(login)) AS login_key, user_id FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, eid DESC, role) AS rn
    FROM ({USER_CANDIDATES_SQL}) WHERE user_id IS NOT NULL) WHERE rn = 1 AND login IS NOT NULL)
SELECT login_key, user_id FROM u
WHERE login_key IN (SELECT login_key FROM u GROUP BY 1 HAVING count(DISTINCT user_id) > 1)
"""

# ------------------------------------------------------------------ arrivals


def late_arrivals(spark: SparkSession, data_dir: str, threshold_seconds: int = 3_600) -> DataFrame:
    """Events whose earliest arrival came more than ``threshold_seconds`` after they happened."""
    feed = read_feed(spark, data_dir)
    events = feed.groupBy(event_number("event_id").alias("event_id"), "created_at").agg(
        F.min("received_at").alias("received_at")
    )
    delay_micros = F.unix_micros("received_at") - F.unix_micros("created_at")
    late = events.where(delay_micros > F.lit(threshold_seconds * 1_000_000))
    return late.select("event_id", "created_at", "received_at", seconds_between("created_at", "received_at").alias("delay_seconds"))


LATE_ARRIVALS_SQL = """
SELECT event_id, created_at, received_at,
       CAST(trunc((epoch_us(received_at) - epoch_us(created_at)) / 1e6) AS BIGINT) AS delay_seconds
FROM (SELECT CAST(event_id AS BIGINT) AS event_id, any_value(created_at) AS created_at,
             min(received_at) AS received_at FROM activity_events GROUP BY 1)
WHERE epoch_us(received_at) - epoch_us(created_at) > 3600000000
"""


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids delivered more than once, with the number of rows and whether all rows are equal."""
    feed = read_feed(spark, data_dir)
    # JSON keeps null, absent and empty apart, which a hash of the columns themselves does not.
    exact = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    row = F.xxhash64(F.to_json(F.struct(*[F.col(c) for c in feed.columns]), exact))
    per_event = feed.select(event_number("event_id").alias("event_id"), row.alias("row")).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"), (F.min("row") == F.max("row")).alias("identical")
    )
    return per_event.where(F.col("copies") > 1)


DUPLICATE_EVENT_REPORT_SQL = """
SELECT CAST(event_id AS BIGINT) AS event_id, sum(n) AS copies, count(*) = 1 AS identical FROM (
  SELECT *, count(*) AS n FROM activity_events GROUP BY ALL)
GROUP BY 1 HAVING sum(n) > 1
"""
