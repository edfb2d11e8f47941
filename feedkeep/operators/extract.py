"""Projections of the nested feed into the five entity tables.

Each projection keeps the newest snapshot per key: latest event ``created_at``,
then the larger event id read as a number (text order is not number order).
Values are passed on as given: nothing is trimmed, '' and NULL stay distinct,
and no check is applied here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeep.functions import event_number
from feedkeep.model import COMMENTS, ISSUES, PAYLOADS, REPOSITORIES, USERS
from feedkeep.operators.latest import latest_per_key

EVENT_AT = "__event_at"
EVENT_NUM = "__event_num"
ROLE = "__role"

# Roles a user struct can play in one event, in tie-break order.
ROLE_ACTOR, ROLE_COMMENT_USER, ROLE_ISSUE_USER = 0, 1, 2
ROLE_NAMES = {ROLE_ACTOR: "actor", ROLE_COMMENT_USER: "comment_user", ROLE_ISSUE_USER: "issue_user"}
_USER_ROOTS = {
    ROLE_ACTOR: "actor",
    ROLE_COMMENT_USER: "payload.comment.user",
    ROLE_ISSUE_USER: "payload.issue.user",
}


def newest_first() -> list[Column]:
    """Event order, newest first: created_at, then event id as a number."""
    return [F.col(EVENT_AT).desc(), F.col(EVENT_NUM).desc()]


def _event_cols() -> list[Column]:
    return [F.col("created_at").alias(EVENT_AT), event_number("event_id").alias(EVENT_NUM)]


def _account(root: str, role: int) -> Column:
    return F.struct(
        F.col(f"{root}.id").alias("user_id"),
        F.col(f"{root}.login").alias("login"),
        F.col(f"{root}.gravatar_id").alias("gravatar_id"),
        F.col(f"{root}.url").alias("url"),
        F.col(f"{root}.avatar_url").alias("avatar_url"),
        F.lit(role).alias(ROLE),
    )


def user_candidates(events: DataFrame, include_authors: bool = False) -> DataFrame:
    """Every user struct of every event as a Users row with its event order and role.

    A NULL struct gives a row with NULL fields; with ``include_authors`` the
    actor, comment author and issue author come from one scan through one
    ``inline`` of a three-element array.
    """
    roles = [ROLE_ACTOR, ROLE_COMMENT_USER, ROLE_ISSUE_USER] if include_authors else [ROLE_ACTOR]
    accounts = [
        F.when(F.col(_USER_ROOTS[r]).isNotNull(), _account(_USER_ROOTS[r], r)) for r in roles
    ]
    return events.select(*_event_cols(), F.inline(F.array(*accounts))).where(F.col(ROLE).isNotNull())


def extract_users(events: DataFrame, include_authors: bool = False) -> DataFrame:
    """Users rows: the newest snapshot of each user id; actor before comment user before issue user."""
    cands = user_candidates(events, include_authors)
    newest = latest_per_key(cands, "user_id", newest_first() + [F.col(ROLE).asc()])
    return newest.select(*USERS.columns)


def repository_candidates(events: DataFrame) -> DataFrame:
    return events.where(F.col("repo").isNotNull()).select(
        *_event_cols(),
        F.col("repo.id").alias("repo_id"),
        F.col("repo.name").alias("name"),
        F.col("repo.url").alias("url"),
    )


def extract_repositories(events: DataFrame) -> DataFrame:
    """Repositories rows: the newest snapshot of each repository id (a renamed repository shows its latest name)."""
    newest = latest_per_key(repository_candidates(events), "repo_id", newest_first())
    return newest.select(*REPOSITORIES.columns)


def issue_snapshots(events: DataFrame) -> DataFrame:
    """Every issue snapshot of the feed as an Issues row, with the event order columns."""
    i = "payload.issue"
    return events.where(F.col(f"{i}.id").isNotNull()).select(
        *_event_cols(),
        F.col(f"{i}.id").alias("issue_id"),
        F.col(f"{i}.number").alias("issue_number"),
        F.col(f"{i}.title").alias("title"),
        F.col(f"{i}.body").alias("body"),
        F.col(f"{i}.state").alias("state"),
        F.col(f"{i}.locked").alias("locked"),
        F.col(f"{i}.html_url").alias("html_url"),
        F.col(f"{i}.comments").alias("comments_count"),
        F.col(f"{i}.created_at").alias("created_at"),
        F.col(f"{i}.updated_at").alias("updated_at"),
        F.col(f"{i}.closed_at").alias("closed_at"),
        F.col(f"{i}.user.id").alias("user_id"),
        F.col("repo.id").alias("repo_id"),
    )


def extract_issues(events: DataFrame, with_event: bool = False) -> DataFrame:
    """Issues rows: the newest snapshot of each issue, with author and repository keys."""
    newest = latest_per_key(issue_snapshots(events), "issue_id", newest_first())
    extra = [EVENT_AT, EVENT_NUM] if with_event else []
    return newest.select(*ISSUES.columns, *extra)


def comment_snapshots(events: DataFrame) -> DataFrame:
    c = "payload.comment"
    return events.where(F.col(f"{c}.id").isNotNull()).select(
        *_event_cols(),
        F.col(f"{c}.id").alias("comment_id"),
        F.col("payload.issue.id").alias("issue_id"),
        F.col(f"{c}.user.id").alias("user_id"),
        F.col(f"{c}.body").alias("body"),
        F.col(f"{c}.created_at").alias("created_at"),
        F.col(f"{c}.updated_at").alias("updated_at"),
        F.col("repo.id").alias("repo_id"),
    )


def extract_comments(events: DataFrame, with_repo: bool = False) -> DataFrame:
    """Comments rows: the newest snapshot of each comment, with issue and author keys."""
    newest = latest_per_key(comment_snapshots(events), "comment_id", newest_first())
    extra = ["repo_id"] if with_repo else []
    return newest.select(*COMMENTS.columns, *extra)


def extract_payloads(events: DataFrame) -> DataFrame:
    """Payloads rows: one per distinct event, linking its action to its issue and comment.

    Copies of an event are identical, so a plain ``distinct`` over the projected
    columns gives one row per event id.
    """
    return events.select(
        event_number("event_id").alias("payload_id"),
        F.col("payload.action").alias("action"),
        F.col("payload.issue.id").alias("issue_id"),
        F.col("payload.comment.id").alias("comment_id"),
    ).distinct().select(*PAYLOADS.columns)
