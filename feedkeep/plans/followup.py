"""What happened after the fact: answers to issues, their timelines, renames, edits and stale stored rows.

Two collectors record the site. An event that both of them hold counts as the
activity feed has it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from feedkeep.functions import event_number, seconds_between
from feedkeep.operators.sequence import numbered, with_previous
from feedkeep.plans.entities import (
    COMMENTS_SQL, EXTRACT_REPOSITORIES_SQL, EXTRACT_USERS_SQL, ISSUES_SQL,
    extract_comments, extract_issues, extract_repositories, extract_users,
)
from feedkeep.sources.tables import ISSUE_UPDATES, STORED_REPOSITORIES, STORED_USERS, read_feed, read_table
from feedkeep.workspace import cut_lineage


def all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of both collectors, redeliveries included. Of the feed, only ids are shuffled."""
    feed = read_feed(spark, data_dir)
    updates = read_table(spark, data_dir, ISSUE_UPDATES).join(feed.select("event_id"), "event_id", "left_anti")
    return feed.unionByName(updates.select(*feed.columns))


ALL_EVENTS_SQL = """
SELECT event_id, actor, repo, payload, created_at FROM activity_events
UNION ALL
SELECT event_id, actor, repo, payload, created_at FROM issue_updates
WHERE event_id NOT IN (SELECT event_id FROM activity_events WHERE event_id IS NOT NULL)
"""


def issue_first_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each issue waited for its first comment by someone other than its author."""
    issues = extract_issues(spark, data_dir).where("created_at IS NOT NULL").select("issue_id", "repo_id", "user_id", "created_at")
    comments = extract_comments(spark, data_dir).where("user_id IS NOT NULL").select(
        F.col("issue_id").alias("answered"), F.struct(F.col("created_at").alias("at"), "comment_id", "user_id").alias("response")
    )
    by_another = F.col("user_id").isNull() | (F.col("user_id") != F.col("response.user_id"))
    answers = issues.join(
        comments,
        (F.col("issue_id") == F.col("answered")) & by_another & (F.col("response.at") >= F.col("created_at")),
        "left",
    )
    first = answers.groupBy("issue_id", "repo_id", "created_at").agg(F.min("response").alias("first"))
    return first.select(
        "issue_id", "repo_id", "created_at",
        F.col("first.comment_id").alias("comment_id"),
        F.col("first.user_id").alias("responder_id"),
        seconds_between("created_at", "first.at").alias("wait_seconds"),
    )


ISSUE_FIRST_RESPONSE_SQL = f"""
WITH r AS (
  SELECT i.issue_id, c.comment_id, c.user_id, c.created_at,
         row_number() OVER (PARTITION BY i.issue_id ORDER BY c.created_at, c.comment_id) AS rn
  FROM ({ISSUES_SQL}) i JOIN ({COMMENTS_SQL}) c ON c.issue_id = i.issue_id
  WHERE c.user_id IS NOT NULL AND c.user_id IS DISTINCT FROM i.user_id AND c.created_at >= i.created_at)
SELECT i.issue_id, i.repo_id, i.created_at, r.comment_id, r.user_id AS responder_id,
       (epoch_us(r.created_at) - epoch_us(i.created_at)) // 1000000 AS wait_seconds
FROM ({ISSUES_SQL}) i LEFT JOIN r ON r.issue_id = i.issue_id AND r.rn = 1
WHERE i.created_at IS NOT NULL
"""


def _stale(table: str, key: str, columns: list[str], stored: DataFrame, feed: DataFrame) -> DataFrame:
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"s.{c}").alias("stored_value"), F.col(f"f.{c}").alias("feed_value"))
        for c in columns
    ])
    changed = F.filter(pairs, lambda x: ~x["stored_value"].eqNullSafe(x["feed_value"]))
    joined = stored.select(key, *columns).distinct().alias("s").join(feed.alias("f"), key)
    return joined.select(F.lit(table).alias("table_name"), F.col(key).alias("row_key"), F.inline(changed))


def stale_stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored user and repository values that the feed has since changed; loads never update stored rows."""
    users = _stale(
        "users", "user_id", ["login", "gravatar_id", "url", "avatar_url"],
        read_table(spark, data_dir, STORED_USERS), extract_users(spark, data_dir),
    )
    repositories = _stale(
        "repositories", "repo_id", ["name", "url"],
        read_table(spark, data_dir, STORED_REPOSITORIES), extract_repositories(spark, data_dir),
    )
    return users.unionByName(repositories)


def _stale_sql(table: str, stored: str, key: str, column: str, feed: str) -> str:
    return f"""SELECT DISTINCT '{table}' AS table_name, s.{key} AS row_key, '{column}' AS column_name,
       s.{column} AS stored_value, f.{column} AS feed_value
FROM {stored} s JOIN ({feed}) f ON f.{key} = s.{key} WHERE s.{column} IS DISTINCT FROM f.{column}"""


STALE_STORED_ROWS_SQL = "\nUNION ALL\n".join(
    [_stale_sql("users", "stored_users", "user_id", c, EXTRACT_USERS_SQL) for c in ("login", "gravatar_id", "url", "avatar_url")]
    + [_stale_sql("repositories", "stored_repositories", "repo_id", c, EXTRACT_REPOSITORIES_SQL) for c in ("name", "url")]
)


def repo_rename_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events recorded under another name than the one their repository had taken by then.

    Names are reduced to their first event each before they meet the events, so
    only repositories with several names are joined.
    """
    events = all_events(spark, data_dir).where("repo.id IS NOT NULL AND repo.name IS NOT NULL").select(
        F.struct("created_at", event_number("event_id").alias("event_id")).alias("at"),
        F.col("repo.id").alias("repo_id"), F.col("repo.name").alias("recorded_name"),
    )
    by_start = Window.partitionBy("renamed_repo").orderBy("since")
    names = events.groupBy(F.col("repo_id").alias("renamed_repo"), F.col("recorded_name").alias("current_name")).agg(F.min("at").alias("since"))
    names = names.select("*", F.lead("since").over(by_start).alias("until"), F.lag("since").over(by_start).alias("before"))
    renames = names.where("before IS NOT NULL").drop("before")
    current = (F.col("at") >= F.col("since")) & (F.col("until").isNull() | (F.col("at") < F.col("until")))
    late = events.join(
        renames, (F.col("repo_id") == F.col("renamed_repo")) & current & (F.col("recorded_name") != F.col("current_name"))
    )
    return late.select(
        "at.event_id", "repo_id", "recorded_name", "current_name", F.col("since.created_at").alias("renamed_at"), "at.created_at"
    ).distinct()


REPO_RENAME_IMPACT_SQL = f"""
WITH e AS (SELECT DISTINCT CAST(event_id AS BIGINT) AS event_id, repo.id AS repo_id, repo.name AS name, created_at
           FROM ({ALL_EVENTS_SQL}) WHERE repo.id IS NOT NULL AND repo.name IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY repo_id, name ORDER BY created_at, event_id) = 1 AS is_new FROM e),
c AS (SELECT *, last_value(CASE WHEN is_new THEN name END IGNORE NULLS) OVER w AS current_name,
             last_value(CASE WHEN is_new THEN created_at END IGNORE NULLS) OVER w AS renamed_at
      FROM n WINDOW w AS (PARTITION BY repo_id ORDER BY created_at, event_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT event_id, repo_id, name AS recorded_name, current_name, renamed_at, created_at FROM c WHERE name <> current_name
"""


def issue_activity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each issue's history in order: state changes, comments, and labels added or removed."""
    issue = "payload.issue"
    names = F.array_sort(F.array_distinct(F.filter(F.col(f"{issue}.labels.name"), lambda x: x.isNotNull())))
    events = cut_lineage(all_events(spark, data_dir).where(F.col(f"{issue}.id").isNotNull()).select(
        F.col(f"{issue}.id").alias("issue_id"), event_number("event_id").alias("event_id"), F.col("created_at").alias("happened_at"),
        F.col(f"{issue}.state").alias("state"), names.alias("names"), F.col("payload.comment.id").alias("comment_id"),
    ).distinct())
    event = ["issue_id", "event_id", "happened_at"]

    def changes(value: str) -> DataFrame:
        known = events.where(F.col(value).isNotNull()).select(*event, value)
        return with_previous(known, "issue_id", "happened_at", ["event_id"], [value]).where(F.col(f"prev_{value}").isNotNull())

    def entries(df: DataFrame, kind: str, detail: Column) -> DataFrame:
        return df.select(*event, F.lit(kind).alias("kind"), detail.alias("detail"))

    states, labels = changes("state").where("state <> prev_state"), changes("names")
    comments = events.where("comment_id IS NOT NULL").groupBy("issue_id", "comment_id").agg(
        F.min(F.struct("happened_at", "event_id")).alias("first")
    ).select("issue_id", "comment_id", "first.*")
    parts = [
        entries(states, "state", F.col("state")),
        entries(comments, "comment", F.col("comment_id").cast(T.StringType())),
        entries(labels, "label_added", F.explode(F.array_except("names", "prev_names"))),
        entries(labels, "label_removed", F.explode(F.array_except("prev_names", "names"))),
    ]
    timeline = numbered(reduce(DataFrame.unionByName, parts), "issue_id", "happened_at", ["event_id", "kind", "detail"], "position")
    return timeline.select("issue_id", "position", "event_id", "happened_at", "kind", "detail")


ISSUE_ACTIVITY_TIMELINE_SQL = f"""
WITH e AS (SELECT DISTINCT payload.issue.id AS issue_id, CAST(event_id AS BIGINT) AS event_id, created_at AS happened_at,
                  payload.issue.state AS state, payload.issue.labels AS labels, payload.comment.id AS comment_id
           FROM ({ALL_EVENTS_SQL}) WHERE payload.issue.id IS NOT NULL),
s AS (SELECT *, lag(state) OVER (PARTITION BY issue_id ORDER BY happened_at, event_id) AS before FROM e WHERE state IS NOT NULL),
c AS (SELECT *, row_number() OVER (PARTITION BY issue_id, comment_id ORDER BY happened_at, event_id) AS rn
      FROM e WHERE comment_id IS NOT NULL),
l AS (SELECT issue_id, event_id, happened_at, labels,
             lag(event_id) OVER (PARTITION BY issue_id ORDER BY happened_at, event_id) AS before FROM e WHERE labels IS NOT NULL),
n AS (SELECT DISTINCT issue_id, event_id, label.name AS name
      FROM (SELECT issue_id, event_id, unnest(labels) AS label FROM l) WHERE label.name IS NOT NULL),
t AS (SELECT issue_id, event_id, happened_at, 'state' AS kind, state AS detail FROM s WHERE state <> before
      UNION ALL SELECT issue_id, event_id, happened_at, 'comment', CAST(comment_id AS VARCHAR) FROM c WHERE rn = 1
      UNION ALL SELECT l.issue_id, l.event_id, happened_at, 'label_added', n.name
      FROM l JOIN n ON n.issue_id = l.issue_id AND n.event_id = l.event_id
      WHERE before IS NOT NULL AND (l.issue_id, before, n.name) NOT IN (SELECT (issue_id, event_id, name) FROM n)
      UNION ALL SELECT l.issue_id, l.event_id, happened_at, 'label_removed', n.name
      FROM l JOIN n ON n.issue_id = l.issue_id AND n.event_id = l.before
      WHERE (l.issue_id, l.event_id, n.name) NOT IN (SELECT (issue_id, event_id, name) FROM n))
SELECT issue_id, CAST(row_number() OVER (PARTITION BY issue_id ORDER BY happened_at, event_id, kind, detail) AS INTEGER) AS position,
       event_id, happened_at, kind, detail FROM t
"""


def comment_edit_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the body changed for edited comments that the feed holds in more than one version.

    The first and last body of a comment are picked with map-side combining; the
    distance counts characters of whole bodies.
    """
    comment = F.col("payload.comment")
    versions = all_events(spark, data_dir).where(comment["id"].isNotNull()).select(
        comment["id"].alias("comment_id"), comment["body"].alias("body"),
        F.struct("created_at", event_number("event_id").alias("event_id")).alias("at"),
        (comment["updated_at"] > comment["created_at"]).alias("edited"),
    )
    # A struct keeps a null body: the aggregates would otherwise be free to skip it.
    pairs = versions.groupBy("comment_id").agg(
        F.min_by(F.struct("body"), "at")["body"].alias("first"),
        F.max_by(F.struct("body", "edited"), "at").alias("last"),
        (F.min("at.event_id") < F.max("at.event_id")).alias("several"),
    ).where("several AND last.edited")
    same = F.col("first") == F.col("last.body")
    return pairs.select(
        "comment_id",
        F.length("first").alias("first_length"),
        F.length("last.body").alias("last_length"),
        F.when(same, F.lit(0)).otherwise(F.levenshtein("first", "last.body")).alias("edit_distance"),
    )
