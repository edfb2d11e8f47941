"""Data-quality reports: NOT NULL and length violations, foreign keys without
parents, key reconciliation with the stored tables, and the users on which the
relational and document contracts disagree.

Each report lists violations; nothing is cut or narrowed to make a row fit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeep.functions import event_number
from feedkeep.model import COMMENTS, INT32_MAX, INT32_MIN, ISSUES, PAYLOADS, REPOSITORIES, USERS, TableSpec
from feedkeep.operators import extract as ex
from feedkeep.operators.checks import null_columns, over_limit_columns
from feedkeep.operators.latest import latest_per_key
from feedkeep.plans.entities import (
    COMMENTS_SQL,
    EXTRACT_REPOSITORIES_SQL,
    EXTRACT_USERS_WITH_AUTHORS_SQL,
    ISSUES_SQL,
    PAYLOADS_SQL,
)
from feedkeep.sources.tables import STORED_REPOSITORIES, STORED_USERS, read_feed, read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event, user and repository structs whose key or NOT NULL columns are NULL."""
    feed = read_feed(spark, data_dir)

    def role(root: str, name: str, cols: dict[str, str]) -> Column:
        nulls = F.array_compact(F.array(*[F.when(F.col(f"{root}.{f}").isNull(), F.lit(c)) for c, f in cols.items()]))
        return F.when(F.col(root).isNotNull(), F.struct(F.lit(name).alias("role"), nulls.alias("nulls")))

    user_cols = {"user_id": "id", "login": "login"}
    roles = F.array(
        role("actor", "actor", user_cols),
        role("payload.comment.user", "comment_user", user_cols),
        role("payload.issue.user", "issue_user", user_cols),
        role("repo", "repo", {"repo_id": "id", "name": "name", "url": "url"}),
    )
    per_role = feed.select(event_number("event_id").alias("event_id"), F.inline(roles)).where(F.size("nulls") > 0)
    return per_role.select("event_id", "role", F.explode("nulls").alias("column_name")).distinct()


CHECK_NOT_NULL_SQL = """
WITH e AS (SELECT DISTINCT CAST(event_id AS BIGINT) AS event_id, actor, repo,
                  payload.comment.user AS cu, payload.issue.user AS iu FROM activity_events)
SELECT event_id, 'actor' AS role, 'user_id' AS column_name FROM e WHERE actor IS NOT NULL AND actor.id IS NULL
UNION SELECT event_id, 'actor', 'login' FROM e WHERE actor IS NOT NULL AND actor.login IS NULL
UNION SELECT event_id, 'comment_user', 'user_id' FROM e WHERE cu IS NOT NULL AND cu.id IS NULL
UNION SELECT event_id, 'comment_user', 'login' FROM e WHERE cu IS NOT NULL AND cu.login IS NULL
UNION SELECT event_id, 'issue_user', 'user_id' FROM e WHERE iu IS NOT NULL AND iu.id IS NULL
UNION SELECT event_id, 'issue_user', 'login' FROM e WHERE iu IS NOT NULL AND iu.login IS NULL
UNION SELECT event_id, 'repo', 'repo_id' FROM e WHERE repo IS NOT NULL AND repo.id IS NULL
UNION SELECT event_id, 'repo', 'name' FROM e WHERE repo IS NOT NULL AND repo.name IS NULL
UNION SELECT event_id, 'repo', 'url' FROM e WHERE repo IS NOT NULL AND repo.url IS NULL
"""


def _newest_over_limit(snapshots: DataFrame, spec: TableSpec, order: list[Column]) -> DataFrame:
    """The columns over their limit in the newest snapshot of each key. Texts are measured first, so none is shuffled."""
    measured = snapshots.select(spec.key, *[c for c in snapshots.columns if c.startswith("__")], over_limit_columns(spec).alias("over"))
    return latest_per_key(measured, spec.key, order)


def check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity rows with text over the relational column limits, one row per column."""
    feed = read_feed(spark, data_dir)
    newest = ex.newest_first()
    measured = [
        (USERS, _newest_over_limit(ex.user_candidates(feed, include_authors=True), USERS, [*newest, F.col(ex.ROLE).asc()])),
        (REPOSITORIES, _newest_over_limit(ex.repository_candidates(feed), REPOSITORIES, newest)),
        (ISSUES, _newest_over_limit(ex.issue_snapshots(feed), ISSUES, newest)),
        (COMMENTS, _newest_over_limit(ex.comment_snapshots(feed), COMMENTS, newest)),
        (PAYLOADS, ex.extract_payloads(feed).withColumn("over", over_limit_columns(PAYLOADS))),
    ]
    return _union([
        rows.select(F.lit(spec.name).alias("table_name"), F.col(spec.key).alias("row_key"), F.explode("over").alias("column_name"))
        for spec, rows in measured
    ])


def _over(col: str, n: int) -> str:
    return f"coalesce(length(rtrim({col})) > {n}, false)"


CHECK_LENGTH_SQL = f"""
WITH u AS ({EXTRACT_USERS_WITH_AUTHORS_SQL}), r AS ({EXTRACT_REPOSITORIES_SQL}), i AS ({ISSUES_SQL}),
c AS ({COMMENTS_SQL}), p AS ({PAYLOADS_SQL})
SELECT 'users' AS table_name, user_id AS row_key, 'login' AS column_name FROM u WHERE {_over("login", 255)}
UNION ALL SELECT 'users', user_id, 'gravatar_id' FROM u WHERE {_over("gravatar_id", 255)}
UNION ALL SELECT 'users', user_id, 'url' FROM u WHERE {_over("url", 255)}
UNION ALL SELECT 'users', user_id, 'avatar_url' FROM u WHERE {_over("avatar_url", 255)}
UNION ALL SELECT 'repositories', repo_id, 'name' FROM r WHERE {_over("name", 255)}
UNION ALL SELECT 'repositories', repo_id, 'url' FROM r WHERE {_over("url", 255)}
UNION ALL SELECT 'issues', issue_id, 'title' FROM i WHERE {_over("title", 255)}
UNION ALL SELECT 'issues', issue_id, 'html_url' FROM i WHERE {_over("html_url", 255)}
UNION ALL SELECT 'issues', issue_id, 'state' FROM i WHERE {_over("state", 20)}
UNION ALL SELECT 'issues', issue_id, 'body' FROM i WHERE coalesce(strlen(body) > 65535, false)
UNION ALL SELECT 'comments', comment_id, 'body' FROM c WHERE coalesce(strlen(body) > 65535, false)
UNION ALL SELECT 'payloads', payload_id, 'action' FROM p WHERE {_over("action", 50)}
"""


def _references(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per non-NULL foreign key of each row, with the table it refers to."""
    keys = [F.struct(F.lit(fk.column).alias("fk_column"), F.lit(fk.parent).alias("parent"), F.col(fk.column).alias("fk_value")) for fk in spec.foreign_keys]
    listed = rows.select(F.lit(spec.name).alias("child_table"), F.col(spec.key).alias("child_key"), F.inline(F.array(*keys)))
    return listed.where("fk_value IS NOT NULL")


def _stored_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    users, repositories = (read_table(spark, data_dir, name) for name in (STORED_USERS, STORED_REPOSITORIES))
    return _union([
        users.select(F.lit("users").alias("parent"), F.col("user_id").alias("fk_value")),
        repositories.select(F.lit("repositories").alias("parent"), F.col("repo_id").alias("fk_value")),
    ])


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues whose non-NULL author or repository key has no stored parent row."""
    references = _references(ex.extract_issues(read_feed(spark, data_dir)), ISSUES)
    orphans = references.join(_stored_keys(spark, data_dir), ["parent", "fk_value"], "left_anti")
    return orphans.select(F.col("child_key").alias("issue_id"), "fk_column", "fk_value")


CHECK_FOREIGN_KEYS_SQL = f"""
WITH i AS ({ISSUES_SQL})
SELECT issue_id, 'user_id' AS fk_column, user_id AS fk_value FROM i
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM stored_users)
UNION ALL
SELECT issue_id, 'repo_id', repo_id FROM i
WHERE repo_id IS NOT NULL AND repo_id NOT IN (SELECT repo_id FROM stored_repositories)
"""


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows of all six declared foreign keys whose non-NULL key has no parent.

    Each child table is read once for all of its keys, and the feed once for the
    keys of issues and comments; a single join finds the misses.
    """
    feed = read_feed(spark, data_dir)
    references = _union([
        _references(ex.extract_issues(feed), ISSUES), _references(ex.extract_comments(feed), COMMENTS), _references(ex.extract_payloads(feed), PAYLOADS),
    ])
    found = F.array(
        F.struct(F.lit("issues").alias("parent"), F.col("payload.issue.id").alias("fk_value")),
        F.struct(F.lit("comments").alias("parent"), F.col("payload.comment.id").alias("fk_value")),
    )
    parents = feed.select(F.inline(found)).distinct().unionByName(_stored_keys(spark, data_dir))
    return references.join(parents, ["parent", "fk_value"], "left_anti").select("child_table", "child_key", "fk_column", "fk_value")


ORPHAN_REPORT_SQL = f"""
WITH i AS ({ISSUES_SQL}), c AS ({COMMENTS_SQL}), p AS ({PAYLOADS_SQL})
SELECT 'issues' AS child_table, issue_id AS child_key, 'user_id' AS fk_column, user_id AS fk_value FROM i
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM stored_users)
UNION ALL SELECT 'issues', issue_id, 'repo_id', repo_id FROM i
WHERE repo_id IS NOT NULL AND repo_id NOT IN (SELECT repo_id FROM stored_repositories)
UNION ALL SELECT 'comments', comment_id, 'issue_id', issue_id FROM c
WHERE issue_id IS NOT NULL AND issue_id NOT IN (SELECT issue_id FROM i)
UNION ALL SELECT 'comments', comment_id, 'user_id', user_id FROM c
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM stored_users)
UNION ALL SELECT 'payloads', payload_id, 'issue_id', issue_id FROM p
WHERE issue_id IS NOT NULL AND issue_id NOT IN (SELECT issue_id FROM i)
UNION ALL SELECT 'payloads', payload_id, 'comment_id', comment_id FROM p
WHERE comment_id IS NOT NULL AND comment_id NOT IN (SELECT comment_id FROM c)
"""


def _reconcile(entity: str, feed_keys: DataFrame, stored_keys: DataFrame) -> DataFrame:
    f = feed_keys.where(F.col("k").isNotNull()).distinct().withColumn("in_feed", F.lit(True))
    s = stored_keys.where(F.col("k").isNotNull()).distinct().withColumn("in_store", F.lit(True))
    both = f.join(s, "k", "full_outer")
    return both.agg(
        F.count(F.col("in_feed")).alias("feed_keys"),
        F.count(F.col("in_store")).alias("stored_keys"),
        F.count(F.when(F.col("in_feed") & F.col("in_store"), 1)).alias("in_both"),
        F.count(F.when(F.col("in_feed") & F.col("in_store").isNull(), 1)).alias("only_feed"),
        F.count(F.when(F.col("in_store") & F.col("in_feed").isNull(), 1)).alias("only_stored"),
    ).select(F.lit(entity).alias("entity"), "*")


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of users and repositories seen in the feed against those held by the relational store."""
    feed = read_feed(spark, data_dir)
    user_keys = feed.select(
        F.explode(F.array(F.col("actor.id"), F.col("payload.comment.user.id"), F.col("payload.issue.user.id"))).alias("k")
    )
    repo_keys = feed.select(F.col("repo.id").alias("k"))
    users = read_table(spark, data_dir, STORED_USERS).select(F.col("user_id").alias("k"))
    repos = read_table(spark, data_dir, STORED_REPOSITORIES).select(F.col("repo_id").alias("k"))
    return _reconcile("users", user_keys, users).unionByName(_reconcile("repositories", repo_keys, repos))


STORE_RECONCILIATION_SQL = """
WITH fu AS (SELECT actor.id AS k FROM activity_events UNION SELECT payload.comment.user.id FROM activity_events
            UNION SELECT payload.issue.user.id FROM activity_events),
fu2 AS (SELECT k FROM fu WHERE k IS NOT NULL),
fr AS (SELECT DISTINCT repo.id AS k FROM activity_events WHERE repo.id IS NOT NULL)
SELECT 'users' AS entity, (SELECT count(*) FROM fu2) AS feed_keys,
       (SELECT count(DISTINCT user_id) FROM stored_users) AS stored_keys,
       (SELECT count(*) FROM fu2 WHERE k IN (SELECT user_id FROM stored_users)) AS in_both,
       (SELECT count(*) FROM fu2 WHERE k NOT IN (SELECT user_id FROM stored_users)) AS only_feed,
       (SELECT count(DISTINCT user_id) FROM stored_users WHERE user_id NOT IN (SELECT k FROM fu2)) AS only_stored
UNION ALL
SELECT 'repositories', (SELECT count(*) FROM fr), (SELECT count(DISTINCT repo_id) FROM stored_repositories),
       (SELECT count(*) FROM fr WHERE k IN (SELECT repo_id FROM stored_repositories)),
       (SELECT count(*) FROM fr WHERE k NOT IN (SELECT repo_id FROM stored_repositories)),
       (SELECT count(DISTINCT repo_id) FROM stored_repositories WHERE repo_id NOT IN (SELECT k FROM fr))
"""


def valid_row(spec: TableSpec = USERS) -> Column:
    """A Users row the relational table accepts: key and login present, text within limits."""
    return (F.size(null_columns(spec)) == 0) & (F.size(over_limit_columns(spec)) == 0)


def valid_document() -> Column:
    """A Users row the document collection accepts: a 32-bit user_id and a login (no length limit)."""
    return F.col("user_id").between(INT32_MIN, INT32_MAX) & F.col("login").isNotNull()


def document_contract_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users that one store would accept and the other refuse."""
    users = ex.extract_users(read_feed(spark, data_dir), include_authors=True)
    flagged = users.select(
        "user_id",
        F.coalesce(valid_row(), F.lit(False)).alias("valid_row"),
        F.coalesce(valid_document(), F.lit(False)).alias("valid_document"),
    )
    return flagged.where(F.col("valid_row") != F.col("valid_document"))


DOCUMENT_CONTRACT_GAP_SQL = f"""
SELECT * FROM (
  SELECT user_id,
         login IS NOT NULL AND NOT ({_over("login", 255)} OR {_over("gravatar_id", 255)}
                                    OR {_over("url", 255)} OR {_over("avatar_url", 255)}) AS valid_row,
         user_id BETWEEN -2147483648 AND 2147483647 AND login IS NOT NULL AS valid_document
  FROM ({EXTRACT_USERS_WITH_AUTHORS_SQL}))
WHERE valid_row <> valid_document
"""
