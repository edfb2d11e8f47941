"""Checks of the five entity tables against the relational contract, in
foreign-key order.

Row rules come first (NOT NULL, lengths), then foreign keys against the
stored and *accepted* parents, so an invalid parent never lets its children in.
Every table is insert-only: an accepted candidate whose key is stored is not
written again and the stored row stays. Of stored rows only the keys are read.
Everything here is lazy; the sinks decide what is materialized.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeep.model import COMMENTS, ISSUES, PAYLOADS, REPOSITORIES, USERS
from feedkeep.operators import checks
from feedkeep.operators import extract as ex


@dataclass
class TableLoad:
    """One table's candidates with their violated rules, and what a load would insert."""

    name: str
    checked: DataFrame  # candidates + violations
    inserted: DataFrame  # accepted and not stored before
    keys: DataFrame  # the table's keys after the load
    already_stored: DataFrame  # accepted candidates whose key was stored before

    @property
    def accepted(self) -> DataFrame:
        return checks.accepted(self.checked)

    @property
    def rejected(self) -> DataFrame:
        return checks.rejected(self.checked)


Materialize = Callable[[DataFrame], DataFrame]

# The tables that a load of each table touches: itself and those its rows refer to.
NEEDED = {
    "users": ("users",),
    "repositories": ("repositories",),
    "issues": ("users", "repositories", "issues"),
    "comments": ("users", "repositories", "issues", "comments"),
    "payloads": ("users", "repositories", "issues", "comments", "payloads"),
}


def _same(df: DataFrame) -> DataFrame:
    return df


def _insert_only(
    name: str, checked: DataFrame, key: str, columns: list[str], stored: DataFrame | None, materialize: Materialize
) -> TableLoad:
    checked = materialize(checked)
    ok = checks.accepted(checked).select(*columns)
    if stored is None:
        empty = ok.limit(0)
        return TableLoad(name, checked, ok, ok.select(key), empty)
    stored = stored.select(key)
    new = ok.join(stored, key, "left_anti")
    kept = ok.join(stored, key, "left_semi")
    return TableLoad(name, checked, new, stored.unionByName(new.select(key)), kept)


def load_users(feed: DataFrame, stored_users: DataFrame | None, materialize: Materialize = _same) -> TableLoad:
    """Users from actors and both kinds of authors, newest snapshot per id, checked."""
    cands = ex.extract_users(feed, include_authors=True)
    checked = checks.check_length(checks.check_not_null(cands, USERS), USERS)
    return _insert_only("users", checked, "user_id", USERS.columns, stored_users, materialize)


def load_repositories(
    feed: DataFrame, stored_repositories: DataFrame | None, materialize: Materialize = _same
) -> TableLoad:
    cands = ex.extract_repositories(feed)
    checked = checks.check_length(checks.check_not_null(cands, REPOSITORIES), REPOSITORIES)
    return _insert_only("repositories", checked, "repo_id", REPOSITORIES.columns, stored_repositories, materialize)


def load_issues(
    feed: DataFrame, stored: DataFrame | None, users: DataFrame, repositories: DataFrame, materialize: Materialize = _same
) -> TableLoad:
    """Issues checked for lengths and for authors and repositories in the loaded parent tables."""
    checked = checks.check_length(ex.extract_issues(feed), ISSUES)
    checked = checks.check_foreign_key(checked, "user_id", users, "user_id")
    checked = checks.check_foreign_key(checked, "repo_id", repositories, "repo_id")
    return _insert_only("issues", checked, "issue_id", ISSUES.columns, stored, materialize)


def load_comments(
    feed: DataFrame, stored: DataFrame | None, issues: DataFrame, users: DataFrame, materialize: Materialize = _same
) -> TableLoad:
    checked = checks.check_length(ex.extract_comments(feed), COMMENTS)
    checked = checks.check_foreign_key(checked, "issue_id", issues, "issue_id")
    checked = checks.check_foreign_key(checked, "user_id", users, "user_id")
    return _insert_only("comments", checked, "comment_id", COMMENTS.columns, stored, materialize)


def load_payloads(
    feed: DataFrame, stored: DataFrame | None, issues: DataFrame, comments: DataFrame, materialize: Materialize = _same
) -> TableLoad:
    checked = checks.check_length(ex.extract_payloads(feed), PAYLOADS)
    checked = checks.check_foreign_key(checked, "issue_id", issues, "issue_id")
    checked = checks.check_foreign_key(checked, "comment_id", comments, "comment_id")
    return _insert_only("payloads", checked, "payload_id", PAYLOADS.columns, stored, materialize)


def plan_relational_load(
    feed: DataFrame,
    stored_users: DataFrame | None,
    stored_repositories: DataFrame | None,
    materialize: Materialize = _same,
    upto: str = "payloads",
    stored_children: dict[str, DataFrame] | None = None,
) -> dict[str, TableLoad]:
    """The load of table ``upto`` and of the tables it refers to, parents before children.

    ``stored_children`` holds the stored rows, or just their keys, of Issues,
    Comments and Payloads; a table it lacks is taken as empty.

    ``materialize`` is applied to each table's checked candidates before its
    children use them (a checkpoint in a load job), so every table is checked
    once and counts taken before a write still describe the state before it.
    """
    out: dict[str, TableLoad] = {}
    stored = stored_children or {}
    if upto != "repositories":
        out["users"] = load_users(feed, stored_users, materialize)
    if upto != "users":
        out["repositories"] = load_repositories(feed, stored_repositories, materialize)
    if upto in ("users", "repositories"):
        return out
    out["issues"] = load_issues(feed, stored.get("issues"), out["users"].keys, out["repositories"].keys, materialize)
    if upto == "issues":
        return out
    out["comments"] = load_comments(feed, stored.get("comments"), out["issues"].keys, out["users"].keys, materialize)
    if upto == "comments":
        return out
    out["payloads"] = load_payloads(feed, stored.get("payloads"), out["issues"].keys, out["comments"].keys, materialize)
    return out


def load_counts(load: TableLoad) -> DataFrame:
    """candidates, inserted, rejected, already_stored of one table, in one aggregation."""
    checked = load.checked
    rej = F.size(checks.VIOLATIONS) > 0
    stored_keys = load.already_stored.select(F.col(load.checked.columns[0]).alias("__stored_key")).withColumn(
        "__stored", F.lit(True)
    )
    key = load.checked.columns[0]
    marked = checked.join(stored_keys, F.col(key) == F.col("__stored_key"), "left")
    return marked.agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count(F.when(~rej & F.col("__stored").isNull(), 1)).alias("inserted"),
        F.count(F.when(rej, 1)).alias("rejected"),
        F.count(F.when(~rej & F.col("__stored").isNotNull(), 1)).alias("already_stored"),
    ).select(F.lit(load.name).alias("table_name"), "*")
