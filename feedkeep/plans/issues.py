"""Issues as a whole: one nested document per issue, and each repository's backlog of open issues by day."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedkeep.functions import event_number, utc_date
from feedkeep.operators.latest import latest_per_key
from feedkeep.plans.followup import ALL_EVENTS_SQL, all_events
from feedkeep.sinks.documents import DocumentStore
from feedkeep.workspace import cut_lineage, new_run_dir

ISSUES_COLLECTION = "issues"
ISSUES_VALIDATOR = {"bsonType": "object", "required": ["issue_id", "labels", "comments"]}
# JSON text keeps microseconds only when told to.
MICROSECONDS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

COMMENT_FIELDS = ("comment_id", "user_id", "login", "created_at", "updated_at", "body")


def _newest(events: DataFrame, key: str, *values: Column) -> DataFrame:
    """The values of the newest event of each key."""
    rows = events.select(F.col("created_at").alias("__at"), event_number("event_id").alias("__event"), *values)
    return latest_per_key(rows, key, [F.col("__at").desc(), F.col("__event").desc()]).drop("__at", "__event")


def nested_issues(events: DataFrame) -> DataFrame:
    """One row per issue with its repository, author, labels and comments, each from its newest event.

    Snapshots are reduced to the newest of each issue and comment before and
    after the shuffle. Only comments are then grouped, as a document holds its
    whole thread; issues without comments do not take part in that.
    """
    issue, comment = "payload.issue", "payload.comment"
    names = F.filter(F.col(f"{issue}.labels.name"), lambda name: name.isNotNull())
    issues = _newest(
        events.where(F.col(f"{issue}.id").isNotNull()), "issue_id",
        F.col(f"{issue}.id").alias("issue_id"),
        F.col("repo.id").alias("repo_id"), F.col("repo.name").alias("repo_name"),
        F.col(f"{issue}.user.id").alias("author_id"), F.col(f"{issue}.user.login").alias("author_login"),
        *[F.col(f"{issue}.{c}").alias(c) for c in ("title", "body", "state", "created_at", "closed_at")],
        F.coalesce(F.array_sort(F.array_distinct(names)), F.array().cast("array<string>")).alias("labels"),
    )
    comments = _newest(
        events.where(F.col(f"{comment}.id").isNotNull()), "comment_id",
        F.col(f"{issue}.id").alias("issue_id"), F.col(f"{comment}.id").alias("comment_id"),
        F.col(f"{comment}.user.id").alias("user_id"), F.col(f"{comment}.user.login").alias("login"),
        *[F.col(f"{comment}.{c}").alias(c) for c in ("created_at", "updated_at", "body")],
    ).where("issue_id IS NOT NULL")
    # Structs sort by their fields in turn, nulls first.
    entry = F.struct("created_at", "comment_id", "user_id", "login", "updated_at", "body")
    threads = comments.groupBy("issue_id").agg(F.sort_array(F.collect_list(entry)).alias("comments"))
    thread = F.transform("comments", lambda c: F.struct(*[c[name].alias(name) for name in COMMENT_FIELDS]))
    threads = threads.select("issue_id", thread.alias("comments"))
    empty = F.array().cast(threads.schema["comments"].dataType)
    return issues.join(threads, "issue_id", "left").withColumn("comments", F.coalesce("comments", empty))


def issue_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested document per issue, written to a document collection with its null fields."""
    documents = nested_issues(all_events(spark, data_dir))
    store = DocumentStore(spark, os.path.join(new_run_dir(spark, "issue_documents"), "collections"), options=MICROSECONDS)
    store.provision(ISSUES_COLLECTION, ISSUES_VALIDATOR, ["issue_id"])
    store.write(ISSUES_COLLECTION, documents)
    return store.read(ISSUES_COLLECTION, documents.schema)


ISSUE_DOCUMENTS_SQL = f"""
WITH e AS (SELECT *, CAST(event_id AS BIGINT) AS eid FROM ({ALL_EVENTS_SQL})),
i AS (SELECT * FROM e WHERE payload.issue.id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY payload.issue.id ORDER BY created_at DESC, eid DESC) = 1),
c AS (SELECT payload.issue.id AS issue_id, payload.comment AS c FROM e WHERE payload.comment.id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY payload.comment.id ORDER BY created_at DESC, eid DESC) = 1),
t AS (SELECT issue_id, list(struct_pack(comment_id := c.id, user_id := c.user.id, login := c.user.login,
                                        created_at := c.created_at, updated_at := c.updated_at, body := c.body)
                            ORDER BY c.created_at NULLS FIRST, c.id) AS comments
      FROM c GROUP BY issue_id)
SELECT i.payload.issue.id AS issue_id, i.repo.id AS repo_id, i.repo.name AS repo_name,
       i.payload.issue.user.id AS author_id, i.payload.issue.user.login AS author_login,
       i.payload.issue.title AS title, i.payload.issue.body AS body, i.payload.issue.state AS state,
       i.payload.issue.created_at AS created_at, i.payload.issue.closed_at AS closed_at,
       coalesce(list_sort(list_distinct(list_transform(i.payload.issue.labels, lambda l: l.name))), []) AS labels,
       coalesce(t.comments, []) AS comments
FROM i LEFT JOIN t ON t.issue_id = i.payload.issue.id
"""


def backlog_by_day(events: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Open issues per repository at the end of each day, and how many joined and left since the day before.

    An issue counts where its newest event by then has it. Events are reduced to
    the last of each issue, repository and day before anything is ordered, so a
    busy repository costs one row for each of its issues and days.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    before, after = F.date_sub(first, 1), F.date_add(last, 1)
    issue = F.col("payload.issue")
    seen = events.where(issue["id"].isNotNull() & issue["state"].isNotNull() & F.col("repo.id").isNotNull()).select(
        issue["id"].alias("issue_id"), F.col("repo.id").alias("repo_id"),
        F.least(F.greatest(utc_date("created_at"), before), after).alias("day"),
        F.struct("created_at", event_number("event_id").alias("event"), (issue["state"] == "open").alias("open")).alias("newest"),
    )
    daily = cut_lineage(seen.groupBy("issue_id", "repo_id", "day").agg(F.max("newest").alias("newest")))
    states = daily.where(F.col("day") <= last).groupBy("issue_id", "day").agg(
        F.max_by(F.when(F.col("newest.open"), F.col("repo_id")), "newest").alias("backlog")
    )
    # Where an issue is open now and was at its last event before; null if it is closed or new.
    was = F.lag("backlog").over(Window.partitionBy("issue_id").orderBy("day"))
    moves = states.withColumn("was", was).where(~F.col("was").eqNullSafe(F.col("backlog")))
    steps = F.array(F.struct(F.col("backlog").alias("repo_id"), F.lit(1).alias("joins"), F.lit(0).alias("leaves")),
                    F.struct(F.col("was").alias("repo_id"), F.lit(0).alias("joins"), F.lit(1).alias("leaves")))
    changes = moves.select("day", F.inline(steps)).where("repo_id IS NOT NULL")
    days = daily.select("repo_id").distinct().select(
        "repo_id", F.explode(F.sequence(before, last)).alias("day"), F.lit(0).alias("joins"), F.lit(0).alias("leaves")
    )
    totals = changes.select(*days.columns).unionByName(days).groupBy("repo_id", "day").agg(
        F.sum("joins").alias("joined"), F.sum("leaves").alias("left_backlog")
    )
    so_far = Window.partitionBy("repo_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opened = totals.withColumn("open_issues", F.sum(F.col("joined") - F.col("left_backlog")).over(so_far))
    return opened.where(F.col("day") >= first).select("repo_id", "day", "open_issues", "joined", "left_backlog")


def open_issue_backlog(
    spark: SparkSession, data_dir: str, first_day: str = "2026-03-01", last_day: str = "2026-03-28"
) -> DataFrame:
    """How many issues each repository had open at the end of each day (UTC), and how many joined and left that backlog."""
    return backlog_by_day(all_events(spark, data_dir), first_day, last_day)


OPEN_ISSUE_BACKLOG_SQL = f"""
WITH e AS (SELECT DISTINCT payload.issue.id AS issue_id, repo.id AS repo_id, payload.issue.state AS state, created_at,
                  CAST(event_id AS BIGINT) AS eid
           FROM ({ALL_EVENTS_SQL})
           WHERE payload.issue.id IS NOT NULL AND payload.issue.state IS NOT NULL AND repo.id IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(DATE '2026-02-28', DATE '2026-03-28', INTERVAL 1 DAY)) AS DATE) AS day),
s AS (SELECT d.day, e.issue_id, arg_max(struct_pack(repo_id := e.repo_id, state := e.state),
                                        struct_pack(a := e.created_at, b := e.eid)) AS s
      FROM d JOIN e ON CAST(e.created_at AS DATE) <= d.day GROUP BY ALL),
o AS (SELECT day, issue_id, s.repo_id AS repo_id FROM s WHERE s.state = 'open'),
n AS (SELECT o.repo_id, o.day, count(*) AS open_issues, count(*) FILTER (WHERE p.issue_id IS NULL) AS joined
      FROM o LEFT JOIN o p ON p.issue_id = o.issue_id AND p.repo_id = o.repo_id AND p.day = o.day - 1 GROUP BY ALL),
l AS (SELECT o.repo_id, o.day + 1 AS day, count(*) AS left_backlog
      FROM o WHERE NOT EXISTS (SELECT 1 FROM o p WHERE p.issue_id = o.issue_id AND p.repo_id = o.repo_id AND p.day = o.day + 1)
      GROUP BY ALL)
SELECT r.repo_id, d.day, coalesce(open_issues, 0) AS open_issues, coalesce(joined, 0) AS joined,
       coalesce(left_backlog, 0) AS left_backlog
FROM (SELECT DISTINCT repo_id FROM e) r CROSS JOIN d
LEFT JOIN n ON n.repo_id = r.repo_id AND n.day = d.day LEFT JOIN l ON l.repo_id = r.repo_id AND l.day = d.day
WHERE d.day >= DATE '2026-03-01'
"""
