"""Load jobs: the feed into the relational tables, insert-only, in foreign-key
order, with rejected rows written beside the tables with their rules.

A run provisions the database and tables when absent, checks each table once
(checked candidates are checkpointed in the shared folder, so counts taken
before a write still describe the state before it), appends only keys not
stored yet, and writes the rejects. Running it again inserts nothing; running
it after a partial write inserts only the missing rows.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeep.functions import chars_without_trailing_spaces, utf8_bytes
from feedkeep.model import LOAD_ORDER
from feedkeep.operators import relational_load as rl
from feedkeep.operators.checks import VIOLATIONS
from feedkeep.plans.entities import COMMENTS_SQL, ISSUES_SQL, PAYLOADS_SQL, USER_CANDIDATES_SQL
from feedkeep.sinks.batched_tables import BatchedTables
from feedkeep.sinks.relational import RelationalStore
from feedkeep.sources.tables import STORED_REPOSITORIES, STORED_USERS, read_feed, read_table
from feedkeep.workspace import cut_lineage, new_run_dir

ORDER = [t.name for t in LOAD_ORDER]


def open_store(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, with_limits: bool = False
) -> tuple[RelationalStore, str]:
    """A folder-backed relational store holding the stored Users and Repositories rows of ``data_dir``."""
    run_dir = run_dir or new_run_dir(spark, "relational")
    store = RelationalStore(
        spark=spark, namespace=f"feedkeep_{uuid.uuid4().hex[:10]}", location=os.path.join(run_dir, "tables"),
        with_limits=with_limits,
    )
    store.provision(LOAD_ORDER)
    store.seed("users", read_table(spark, data_dir, STORED_USERS))
    store.seed("repositories", read_table(spark, data_dir, STORED_REPOSITORIES))
    return store, run_dir


def run_relational_load(
    feed: DataFrame, store: RelationalStore, reject_dir: str, upto: str = "payloads"
) -> tuple[dict[str, rl.TableLoad], DataFrame]:
    """Check and load the tables up to ``upto``; returns the loads and their counts (taken before the writes)."""
    before = {t.name: cut_lineage(store.read(t.name).select(t.columns[0])) for t in LOAD_ORDER if t.name in rl.NEEDED[upto]}
    plan = rl.plan_relational_load(
        feed, before.get("users"), before.get("repositories"), materialize=cut_lineage, upto=upto, stored_children=before
    )
    counts = None
    for name in ORDER:
        if name not in plan:
            continue
        c = rl.load_counts(plan[name])
        counts = c if counts is None else counts.unionByName(c)
    counts = cut_lineage(counts)
    for name in ORDER:
        if name not in plan:
            continue
        load = plan[name]
        store.append(name, load.inserted)
        load.rejected.write.mode("overwrite").parquet(os.path.join(reject_dir, name))
    return plan, counts


def _load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    store, run_dir = open_store(spark, data_dir)
    plan, _ = run_relational_load(read_feed(spark, data_dir), store, os.path.join(run_dir, "rejects"), upto=table)
    return store.read(table)


def load_users_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Users table after appending the feed's new, valid users; stored rows never change."""
    return _load_table(spark, data_dir, "users")


def load_repositories_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Repositories table after appending the feed's new, valid repositories."""
    return _load_table(spark, data_dir, "repositories")


def load_issues_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Issues table after loading the newest valid snapshots whose parents are loaded."""
    return _load_table(spark, data_dir, "issues")


def load_comments_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Comments table after loading comments whose issue and author are loaded."""
    return _load_table(spark, data_dir, "comments")


def load_payloads_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Payloads table after loading each event's links to loaded issues and comments."""
    return _load_table(spark, data_dir, "payloads")


def load_relational_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: candidates, inserted, rejected and already stored rows of one full load."""
    store, run_dir = open_store(spark, data_dir)
    _, counts = run_relational_load(read_feed(spark, data_dir), store, os.path.join(run_dir, "rejects"))
    return counts


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each rule rejects per table when the feed is loaded (a row counts once per rule it fails)."""
    feed = read_feed(spark, data_dir)
    users = read_table(spark, data_dir, STORED_USERS)
    repos = read_table(spark, data_dir, STORED_REPOSITORIES)
    plan = rl.plan_relational_load(feed, users, repos, materialize=cut_lineage)
    out = None
    for name in ORDER:
        rules = plan[name].checked.select(F.explode(VIOLATIONS).alias("rule"))
        c = rules.groupBy("rule").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rule", "rows"
        )
        out = c if out is None else out.unionByName(c)
    return out


def two_batch_users_load(
    spark: SparkSession, data_dir: str, split_at: str = "2026-03-15T00:00:00Z"
) -> DataFrame:
    """Users loaded from two arrival batches, insert-only: a user keeps the snapshot of the batch that inserted it.

    After the first batch (arrivals before ``split_at``) the job records its
    high-water mark, the latest ``received_at`` it loaded, beside the tables;
    the second batch takes the events that arrived after the mark.
    """
    store, run_dir = open_store(spark, data_dir)
    feed = read_feed(spark, data_dir)
    first = feed.where(F.col("received_at") < F.to_timestamp(F.lit(split_at)))
    run_relational_load(first, store, os.path.join(run_dir, "rejects-1"), upto="users")
    mark_dir = os.path.join(run_dir, "high_water_mark")
    first.agg(F.max("received_at").alias("received_at")).write.mode("overwrite").parquet(mark_dir)
    mark = spark.read.parquet(mark_dir).first()["received_at"]
    second = feed if mark is None else feed.where(F.col("received_at") > F.lit(mark))
    run_relational_load(second, store, os.path.join(run_dir, "rejects-2"), upto="users")
    return store.read("users")


def relational_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column of the five tables as declared, with how many rows fill it and its longest text.

    The tables are created with the declared limits, so a load that let longer text
    pass would fail. Lengths are measured as the limits are: bytes for TEXT,
    characters without spaces at the end for VARCHAR.
    """
    store, run_dir = open_store(spark, data_dir, with_limits=True)
    run_relational_load(read_feed(spark, data_dir), store, os.path.join(run_dir, "rejects"))
    report = None
    for table in LOAD_ORDER:
        columns = []
        for name in table.columns:
            length = utf8_bytes(name) if name in table.byte_limits else chars_without_trailing_spaces(name)
            limited = name in table.byte_limits or name in table.char_limits
            columns.append(F.struct(
                F.lit(name).alias("column_name"), F.lit(table.sql_type(name)).alias("sql_type"),
                F.lit(name == table.key).alias("primary_key"), F.lit(name not in table.required).alias("nullable"),
                F.lit(table.parent(name)).cast("string").alias("parent_table"), F.count(name).alias("filled"),
                (F.max(length) if limited else F.lit(None)).cast("bigint").alias("longest"),
            ))
        found = store.read(table.name).agg(F.array(*columns).alias("columns")).select(F.lit(table.name).alias("table_name"), F.inline("columns"))
        report = found if report is None else report.unionByName(found)
    return report


WEEKS = ("2026-03-08T00:00:00Z", "2026-03-15T00:00:00Z", "2026-03-22T00:00:00Z")


def incremental_relational_load(spark: SparkSession, data_dir: str, cuts: tuple[str, ...] = WEEKS, target: str | None = None) -> DataFrame:
    """What each arrival batch of the feed did to each of the five tables, which keep their rows between batches.

    ``cuts`` are the times that begin the second and later batches. With a ``target`` that
    an earlier run left part-way, only the batches missing there are loaded.
    """
    feed = read_feed(spark, data_dir)
    times = [F.to_timestamp(F.lit(c)) for c in cuts]
    batches = []
    for begin, end in zip([None, *times], [*times, None], strict=True):
        arrived = F.lit(True) if begin is None else F.col("received_at") >= begin
        batches.append(feed.where(arrived if end is None else arrived & (F.col("received_at") < end)))
    stored = {"users": read_table(spark, data_dir, STORED_USERS), "repositories": read_table(spark, data_dir, STORED_REPOSITORIES)}
    tables = BatchedTables(spark, target or new_run_dir(spark, "incremental"))
    tables.start(stored)
    for number, events in enumerate(batches, 1):
        if number > tables.last_batch():
            tables.load(events)
    return tables.report()


# ------------------------------------------------------------------ SQL statements of the results


def _users_sql(events: str) -> str:
    """Newest user snapshots of ``events`` (a relation over the feed's columns) with rule flags."""
    cands = USER_CANDIDATES_SQL.replace("FROM activity_events", f"FROM ({events})")
    return f"""
SELECT user_id, login, gravatar_id, url, avatar_url, login IS NULL AS nn_bad,
       coalesce(length(rtrim(login)) > 255, false) OR coalesce(length(rtrim(gravatar_id)) > 255, false)
       OR coalesce(length(rtrim(url)) > 255, false) OR coalesce(length(rtrim(avatar_url)) > 255, false) AS len_bad
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, eid DESC, role) AS rn
      FROM ({cands}) WHERE user_id IS NOT NULL)
WHERE rn = 1"""


RELATIONAL_CTES = f"""
WITH u_chk AS ({_users_sql("SELECT * FROM activity_events")}),
u_new AS (SELECT user_id, login, gravatar_id, url, avatar_url FROM u_chk
          WHERE NOT nn_bad AND NOT len_bad AND user_id NOT IN (SELECT user_id FROM stored_users)),
users_table AS (SELECT * FROM stored_users UNION ALL SELECT * FROM u_new),
r_chk AS (
  SELECT repo_id, name, url, name IS NULL OR url IS NULL AS nn_bad,
         coalesce(length(rtrim(name)) > 255, false) OR coalesce(length(rtrim(url)) > 255, false) AS len_bad
  FROM (SELECT repo.id AS repo_id, repo.name AS name, repo.url AS url,
               row_number() OVER (PARTITION BY repo.id ORDER BY created_at DESC, CAST(event_id AS BIGINT) DESC) AS rn
        FROM activity_events WHERE repo.id IS NOT NULL) WHERE rn = 1),
r_new AS (SELECT repo_id, name, url FROM r_chk
          WHERE NOT nn_bad AND NOT len_bad AND repo_id NOT IN (SELECT repo_id FROM stored_repositories)),
repos_table AS (SELECT * FROM stored_repositories UNION ALL SELECT * FROM r_new),
i_chk AS (
  SELECT i.*, false AS nn_bad,
         coalesce(length(rtrim(title)) > 255, false) OR coalesce(length(rtrim(html_url)) > 255, false)
         OR coalesce(length(rtrim(state)) > 20, false) OR coalesce(strlen(body) > 65535, false) AS len_bad,
         (user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users_table))
         OR (repo_id IS NOT NULL AND repo_id NOT IN (SELECT repo_id FROM repos_table)) AS fk_bad
  FROM ({ISSUES_SQL}) i),
i_ok AS (SELECT * EXCLUDE (nn_bad, len_bad, fk_bad) FROM i_chk WHERE NOT len_bad AND NOT fk_bad),
c_chk AS (
  SELECT c.*, false AS nn_bad, coalesce(strlen(body) > 65535, false) AS len_bad,
         (issue_id IS NOT NULL AND issue_id NOT IN (SELECT issue_id FROM i_ok))
         OR (user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users_table)) AS fk_bad
  FROM ({COMMENTS_SQL}) c),
c_ok AS (SELECT * EXCLUDE (nn_bad, len_bad, fk_bad) FROM c_chk WHERE NOT len_bad AND NOT fk_bad),
p_chk AS (
  SELECT p.*, false AS nn_bad, coalesce(length(rtrim(action)) > 50, false) AS len_bad,
         (issue_id IS NOT NULL AND issue_id NOT IN (SELECT issue_id FROM i_ok))
         OR (comment_id IS NOT NULL AND comment_id NOT IN (SELECT comment_id FROM c_ok)) AS fk_bad
  FROM ({PAYLOADS_SQL}) p),
p_ok AS (SELECT * EXCLUDE (nn_bad, len_bad, fk_bad) FROM p_chk WHERE NOT len_bad AND NOT fk_bad)
"""

LOAD_USERS_TABLE_SQL = RELATIONAL_CTES + "SELECT * FROM users_table"
LOAD_REPOSITORIES_TABLE_SQL = RELATIONAL_CTES + "SELECT * FROM repos_table"
LOAD_ISSUES_TABLE_SQL = RELATIONAL_CTES + "SELECT * FROM i_ok"
LOAD_COMMENTS_TABLE_SQL = RELATIONAL_CTES + "SELECT * FROM c_ok"
LOAD_PAYLOADS_TABLE_SQL = RELATIONAL_CTES + "SELECT * FROM p_ok"

LOAD_RELATIONAL_STORE_SQL = RELATIONAL_CTES + """
SELECT 'users' AS table_name, count(*) AS candidates,
       count(*) FILTER (WHERE NOT nn_bad AND NOT len_bad AND user_id NOT IN (SELECT user_id FROM stored_users)) AS inserted,
       count(*) FILTER (WHERE nn_bad OR len_bad) AS rejected,
       count(*) FILTER (WHERE NOT nn_bad AND NOT len_bad AND user_id IN (SELECT user_id FROM stored_users)) AS already_stored
FROM u_chk
UNION ALL
SELECT 'repositories', count(*),
       count(*) FILTER (WHERE NOT nn_bad AND NOT len_bad AND repo_id NOT IN (SELECT repo_id FROM stored_repositories)),
       count(*) FILTER (WHERE nn_bad OR len_bad),
       count(*) FILTER (WHERE NOT nn_bad AND NOT len_bad AND repo_id IN (SELECT repo_id FROM stored_repositories))
FROM r_chk
UNION ALL
SELECT 'issues', count(*), count(*) FILTER (WHERE NOT len_bad AND NOT fk_bad),
       count(*) FILTER (WHERE len_bad OR fk_bad), 0 FROM i_chk
UNION ALL
SELECT 'comments', count(*), count(*) FILTER (WHERE NOT len_bad AND NOT fk_bad),
       count(*) FILTER (WHERE len_bad OR fk_bad), 0 FROM c_chk
UNION ALL
SELECT 'payloads', count(*), count(*) FILTER (WHERE NOT len_bad AND NOT fk_bad),
       count(*) FILTER (WHERE len_bad OR fk_bad), 0 FROM p_chk
"""

def _incremental_sql(cuts: tuple[str, ...] = WEEKS) -> str:
    """The statement of one load for each arrival batch in turn, over the tables as the batch before left them."""
    names = ["u_chk", "u_new", "users_table", "r_chk", "r_new", "repos_table", "i_chk", "i_ok", "c_chk", "c_ok", "p_chk", "p_ok", "batch_events"]
    tables = {"users": ("u_chk", "users"), "repositories": ("r_chk", "repos"), "issues": ("i_chk", "issues"), "comments": ("c_chk", "comments"),
              "payloads": ("p_chk", "payloads")}
    ctes = ["users_0 AS (SELECT * FROM stored_users)", "repos_0 AS (SELECT * FROM stored_repositories)"]
    ctes += [f"{t}_0 AS (SELECT CAST(NULL AS BIGINT) AS {t[:-1]}_id WHERE false)" for t in ("issues", "comments", "payloads")]
    counts = []
    times = [f"TIMESTAMPTZ '{c}'" for c in cuts]
    for b, (begin, end) in enumerate(zip(["'-infinity'", *times], [*times, "'infinity'"], strict=True), 1):
        one = RELATIONAL_CTES.strip().removeprefix("WITH ").replace("activity_events", "batch_events")
        one = one.replace("stored_users", f"users_{b - 1}").replace("stored_repositories", f"repos_{b - 1}")
        for key, ok, kept in (("issue_id", "i_ok", "issues"), ("comment_id", "c_ok", "comments")):
            one = one.replace(f"(SELECT {key} FROM {ok})", f"(SELECT {key} FROM {ok} UNION ALL SELECT {key} FROM {kept}_{b - 1})")
        one = f"batch_events AS (SELECT * FROM activity_events WHERE received_at >= {begin} AND received_at < {end}), {one}"
        one += f", users_{b} AS (SELECT * FROM users_table), repos_{b} AS (SELECT * FROM repos_table)"
        for key, ok, kept in (("issue_id", "i_ok", "issues"), ("comment_id", "c_ok", "comments"), ("payload_id", "p_ok", "payloads")):
            one += f", {kept}_{b} AS (SELECT {key} FROM {kept}_{b - 1} UNION SELECT {key} FROM {ok})"
        for table, (checked, kept) in tables.items():
            key = "repo_id" if table == "repositories" else f"{table[:-1]}_id"
            bad = "nn_bad OR len_bad" if table in ("users", "repositories") else "len_bad OR fk_bad"
            stored = f"{key} IN (SELECT {key} FROM {kept}_{b - 1})"
            counts.append(
                f"SELECT {b} AS batch, '{table}' AS table_name, count(*) AS candidates, count(*) FILTER (WHERE NOT ({bad}) AND NOT {stored}) AS inserted, "
                f"count(*) FILTER (WHERE {bad}) AS rejected, count(*) FILTER (WHERE NOT ({bad}) AND {stored}) AS already_stored FROM {checked}_b{b}"
            )
        for name in names:
            one = re.sub(rf"\b{name}\b", f"{name}_b{b}", one).replace(f"{name}_b{b} AS (", f"{name}_b{b} AS MATERIALIZED (")
        ctes.append(one)
    return "WITH " + ", ".join(ctes) + " " + " UNION ALL ".join(counts)


INCREMENTAL_RELATIONAL_LOAD_SQL = _incremental_sql()


def _column_report_sql() -> str:
    """The declared columns are facts of the schema; their content is measured over the loaded tables."""
    declared = {
        "users": ("users_table", "user_id BIGINT, login VARCHAR(255), gravatar_id VARCHAR(255), url VARCHAR(255), avatar_url VARCHAR(255)"),
        "repositories": ("repos_table", "repo_id BIGINT, name VARCHAR(255), url VARCHAR(255)"),
        "issues": ("i_ok", "issue_id BIGINT, issue_number INT, title VARCHAR(255), body TEXT, state VARCHAR(20), locked BOOLEAN, "
                   "html_url VARCHAR(255), comments_count INT, created_at TIMESTAMP, updated_at TIMESTAMP, closed_at TIMESTAMP, "
                   "user_id BIGINT>users, repo_id BIGINT>repositories"),
        "comments": ("c_ok", "comment_id BIGINT, issue_id BIGINT>issues, user_id BIGINT>users, body TEXT, created_at TIMESTAMP, updated_at TIMESTAMP"),
        "payloads": ("p_ok", "payload_id BIGINT, action VARCHAR(50), issue_id BIGINT>issues, comment_id BIGINT>comments"),
    }
    required = {("users", "login"), ("repositories", "name"), ("repositories", "url")}
    parts = []
    for table, (relation, columns) in declared.items():
        for i, column in enumerate(columns.split(", ")):
            name, sql_type = column.split(" ")
            sql_type, _, parent = sql_type.partition(">")
            length = {"V": f"max(length(rtrim({name})))", "TEXT": f"max(strlen({name}))"}.get(sql_type if sql_type == "TEXT" else sql_type[0], "NULL")
            nullable = i > 0 and (table, name) not in required
            parts.append(
                f"SELECT '{table}' AS table_name, '{name}' AS column_name, '{sql_type}' AS sql_type, {i == 0} AS primary_key, {nullable} AS nullable, "
                f"{repr(parent) if parent else 'NULL'} AS parent_table, count({name}) AS filled, CAST({length} AS BIGINT) AS longest FROM {relation}"
            )
    return RELATIONAL_CTES + " UNION ALL ".join(parts)


RELATIONAL_COLUMN_REPORT_SQL = _column_report_sql()

REJECT_REPORT_SQL = RELATIONAL_CTES + """
SELECT * FROM (
  SELECT 'users' AS table_name, 'not_null' AS rule, count(*) FILTER (WHERE nn_bad) AS rows FROM u_chk
  UNION ALL SELECT 'users', 'length', count(*) FILTER (WHERE len_bad) FROM u_chk
  UNION ALL SELECT 'repositories', 'not_null', count(*) FILTER (WHERE nn_bad) FROM r_chk
  UNION ALL SELECT 'repositories', 'length', count(*) FILTER (WHERE len_bad) FROM r_chk
  UNION ALL SELECT 'issues', 'length', count(*) FILTER (WHERE len_bad) FROM i_chk
  UNION ALL SELECT 'issues', 'foreign_key', count(*) FILTER (WHERE fk_bad) FROM i_chk
  UNION ALL SELECT 'comments', 'length', count(*) FILTER (WHERE len_bad) FROM c_chk
  UNION ALL SELECT 'comments', 'foreign_key', count(*) FILTER (WHERE fk_bad) FROM c_chk
  UNION ALL SELECT 'payloads', 'length', count(*) FILTER (WHERE len_bad) FROM p_chk
  UNION ALL SELECT 'payloads', 'foreign_key', count(*) FILTER (WHERE fk_bad) FROM p_chk)
WHERE rows > 0
"""

TWO_BATCH_USERS_LOAD_SQL = f"""
WITH b1 AS ({_users_sql("SELECT * FROM activity_events WHERE received_at < TIMESTAMPTZ '2026-03-15 00:00:00+00'")}),
t1 AS (SELECT * FROM stored_users
       UNION ALL SELECT user_id, login, gravatar_id, url, avatar_url FROM b1
       WHERE NOT nn_bad AND NOT len_bad AND user_id NOT IN (SELECT user_id FROM stored_users)),
b2 AS ({_users_sql("SELECT * FROM activity_events WHERE received_at >= TIMESTAMPTZ '2026-03-15 00:00:00+00'")})
SELECT * FROM t1
UNION ALL SELECT user_id, login, gravatar_id, url, avatar_url FROM b2
WHERE NOT nn_bad AND NOT len_bad AND user_id NOT IN (SELECT user_id FROM t1)
"""
