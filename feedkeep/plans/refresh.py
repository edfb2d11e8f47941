"""Refresh of the stores: stored users and repositories take the feed's newest values, which insert-only loads never do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeep.model import DOCUMENT_FIELDS, INT32_MAX, INT32_MIN, REPOSITORIES, RULE_ID_RANGE, RULE_NOT_NULL, USERS
from feedkeep.operators import checks
from feedkeep.operators import extract as ex
from feedkeep.plans.documents import LOAD_USER_DOCUMENTS_SQL, USERS_COLLECTION, USERS_VALIDATOR, load_user_documents
from feedkeep.plans.loads import RELATIONAL_CTES
from feedkeep.sinks.documents import DocumentStore
from feedkeep.sinks.refreshed_tables import RefreshedTables
from feedkeep.sources.tables import STORED_REPOSITORIES, STORED_USERS, read_feed, read_table
from feedkeep.workspace import cut_lineage, new_run_dir

DOCUMENTS = "documents"
# Store, table, key and name column of each refreshed table.
REFRESHED = (
    ("relational", "users", "user_id", "login"),
    ("relational", "repositories", "repo_id", "name"),
    ("document", DOCUMENTS, "user_id", "login"),
)


def refresh(feed: DataFrame, tables: RefreshedTables, stored: dict[str, DataFrame]) -> int:
    """Write the next version of all three tables and return its number.

    ``stored`` gives what the stores hold before the first version. Each store
    rejects by its own rules; a rejected row leaves the stored one as it is.
    """
    last = tables.last_version()
    if last:
        stored = {name: tables.read(name) for _, name, _, _ in REFRESHED}
    users = cut_lineage(ex.extract_users(feed, include_authors=True))
    repositories = ex.extract_repositories(feed)
    fits = F.col("user_id").between(INT32_MIN, INT32_MAX)
    rules = F.array(F.when(~fits, F.lit(RULE_ID_RANGE)), F.when(F.col("login").isNull(), F.lit(RULE_NOT_NULL)))
    checked = {
        "users": checks.check_length(checks.check_not_null(users, USERS), USERS),
        "repositories": cut_lineage(checks.check_length(checks.check_not_null(repositories, REPOSITORIES), REPOSITORIES)),
        DOCUMENTS: users.withColumn(checks.VIOLATIONS, F.array_compact(rules)),
    }
    columns = {"users": USERS.columns[1:], "repositories": REPOSITORIES.columns[1:], DOCUMENTS: list(DOCUMENT_FIELDS[1:])}
    for _, name, key, _ in REFRESHED:
        rows = tables.write(last + 1, name, stored[name], checked[name], key, columns[name])
        if name == DOCUMENTS:
            collections = DocumentStore(tables.spark, tables.path(last + 1, "collections"))
            collections.provision(USERS_COLLECTION, USERS_VALIDATOR, ["user_id"])
            collections.write(USERS_COLLECTION, rows, replace=True)
    tables.complete(last + 1)
    return last + 1


def refresh_report(tables: RefreshedTables) -> DataFrame:
    """What the last refresh did to each key of each store, and what the store holds since."""
    out = None
    for store, name, key, label in REFRESHED:
        rows = tables.report(name)
        images = [F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in ("gravatar_id", "avatar_url")]
        part = rows.select(
            F.lit(store).alias("store"), F.lit("users" if name == DOCUMENTS else name).alias("table_name"),
            F.col(key).alias("row_key"), "action", F.col(label).alias("name"), "url", *images,
        )
        out = part if out is None else out.unionByName(part)
    return out


def refresh_stores(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Bring users, repositories and user documents up to the feed's newest values; returns what happened to each key."""
    tables = RefreshedTables(spark, location or new_run_dir(spark, "refresh_stores"))
    stored = {} if tables.last_version() else {
        "users": read_table(spark, data_dir, STORED_USERS),
        "repositories": read_table(spark, data_dir, STORED_REPOSITORIES),
        DOCUMENTS: load_user_documents(spark, data_dir),
    }
    refresh(read_feed(spark, data_dir), tables, stored)
    return refresh_report(tables)


def _refreshed_sql(store: str, table: str, key: str, name: str, stored: str, feed: str, images: bool) -> str:
    columns = [name, "url", *(["gravatar_id", "avatar_url"] if images else [])]
    differs = " OR ".join(f"s.{c} IS DISTINCT FROM f.{c}" for c in columns)
    after = [f"CASE WHEN f.{key} IS NULL OR f.bad THEN s.{c} ELSE f.{c} END" for c in columns] + ["NULL"] * (4 - len(columns))
    return f"""SELECT '{store}' AS store, '{table}' AS table_name, coalesce(s.{key}, f.{key}) AS row_key,
       CASE WHEN f.{key} IS NULL THEN 'kept' WHEN f.bad THEN 'rejected' WHEN s.{key} IS NULL THEN 'inserted'
            WHEN {differs} THEN 'updated' ELSE 'unchanged' END AS action,
       {after[0]} AS name, {after[1]} AS url, {after[2]} AS gravatar_id, {after[3]} AS avatar_url
FROM ({stored}) s FULL JOIN ({feed}) f ON f.{key} = s.{key}"""


REFRESH_STORES_SQL = "\nUNION ALL\n".join([
    _refreshed_sql("relational", "users", "user_id", "login", "FROM stored_users",
                   RELATIONAL_CTES + "SELECT *, nn_bad OR len_bad AS bad FROM u_chk", True),
    _refreshed_sql("relational", "repositories", "repo_id", "name", "FROM stored_repositories",
                   RELATIONAL_CTES + "SELECT *, nn_bad OR len_bad AS bad FROM r_chk", False),
    _refreshed_sql("document", "users", "user_id", "login", LOAD_USER_DOCUMENTS_SQL, RELATIONAL_CTES
                   + "SELECT *, login IS NULL OR user_id NOT BETWEEN -2147483648 AND 2147483647 AS bad FROM u_chk", True),
])
