"""Boundary cases on small rows built here. Logins, ids and texts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from feedkeep.model import REPOSITORIES, USERS, ISSUES
from feedkeep.operators import checks, kv
from feedkeep.operators import extract as ex
from feedkeep.operators import relational_load as rl
from feedkeep.operators.documents import unique_index, validate_documents
from feedkeep.sinks.relational import RelationalStore

FEED_SCHEMA = """
event_id string, event_type string,
actor struct<id: bigint, login: string, gravatar_id: string, url: string, avatar_url: string>,
repo struct<id: bigint, name: string, url: string>,
payload struct<action: string,
  issue: struct<id: bigint, number: int, title: string,
    user: struct<id: bigint, login: string, gravatar_id: string, url: string, avatar_url: string, type: string, site_admin: boolean>,
    labels: array<struct<name: string, color: string>>, state: string, locked: boolean, comments: int,
    created_at: timestamp, updated_at: timestamp, closed_at: timestamp, body: string, html_url: string, assignee: string>,
  comment: struct<id: bigint,
    user: struct<id: bigint, login: string, gravatar_id: string, url: string, avatar_url: string, type: string, site_admin: boolean>,
    created_at: timestamp, updated_at: timestamp, body: string, html_url: string>>,
public boolean, created_at timestamp, received_at timestamp
"""

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _actor(uid, login, avatar="a?"):
    return (uid, login, "", None, avatar)


def _account(uid, login, avatar="a?v=4"):
    return (uid, login, "", None, avatar, "User", False)


def _event(eid, actor, repo=(1, "o/r", "u"), issue=None, comment=None, at=T0, action=None):
    return (eid, "IssueCommentEvent", actor, repo, (action, issue, comment), True, at, at)


def _issue(iid, user, title="t", state="open", body="b"):
    return (iid, 1, title, user, [("bug", "f00")], state, False, 0, T0, T0, None, body, "h", None)


def _feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_newest_snapshot_rules(spark):
    rows = [
        # "9" and "10" at the same time: 10 is newer as a number, though "9" > "10" as text.
        _event("9", _actor(7, "old")),
        _event("10", _actor(7, "new")),
        # One user in all three roles of one event: the actor's form wins.
        _event("20", _actor(8, "me", "actor?"), issue=_issue(100, _account(8, "me", "issue?v=4")),
               comment=(200, _account(8, "me", "comment?v=4"), T0, T0, "", "h"), at=T0 + dt.timedelta(hours=1)),
        # A NULL field in the newest row stays NULL; a NULL id is never merged.
        _event("30", (9, "x", "", "u", "v"), at=T0),
        _event("31", (9, "x", None, None, None), at=T0 + dt.timedelta(seconds=1)),
        _event("40", (None, "ghost", "", None, None)),
        _event("41", None),
    ]
    users = {r.user_id: r for r in ex.extract_users(_feed(spark, rows), include_authors=True).collect()}
    assert users[7].login == "new"
    assert users[8].avatar_url == "actor?"
    assert users[9].gravatar_id is None and users[9].url is None
    assert None not in users and len(users) == 3


def test_length_limits(spark):
    rows = [
        (1, "x" * 255, None, None, None),
        (2, "x" * 256, None, None, None),
        (3, "é" * 255, None, None, None),  # 255 characters, 510 bytes: fits
        (4, "x" * 255 + "   ", None, None, None),  # trailing spaces do not count
        (5, "", None, None, None),  # empty is not NULL
        (6, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, USERS.schema)
    flagged = checks.check_length(checks.check_not_null(df, USERS), USERS)
    got = {r.user_id: sorted(r.violations) for r in flagged.collect()}
    assert got == {1: [], 2: ["length"], 3: [], 4: [], 5: [], 6: ["not_null"]}
    bodies = spark.createDataFrame(
        [(1, "a" * 65_535), (2, "a" * 65_536), (3, "é" * 32_768)], "issue_id long, body string"
    ).select("issue_id", F.lit(None).cast("string").alias("title"), F.lit(None).cast("string").alias("html_url"),
             F.lit(None).cast("string").alias("state"), "body")
    got = {r.issue_id: r.violations for r in checks.check_length(bodies, ISSUES).collect()}
    assert got == {1: [], 2: ["length"], 3: ["length"]}


def test_document_rules(spark):
    docs = [
        (1, '{"user_id": 2147483647, "login": "a"}'),
        (2, '{"user_id": 2147483648, "login": "a"}'),
        (3, '{"user_id": "1", "login": "a"}'),
        (4, '{"user_id": 1.0, "login": "a"}'),
        (5, '{"login": "a"}'),
        (6, '{"user_id": 5, "login": null}'),
        (7, '{"user_id": 6, "login": "a", "url": null, "extra": [1]}'),
        (8, '[{"user_id": 7, "login": "a"}]'),
        (9, '{"user_id": 8, "login": "a"'),
        (10, '{"user_id": 9, "login": "a", "login": "b"}'),
        (11, '{"user_id": -2147483648, "login": "a", "avatar_url": 3}'),
        (12, '{"user_id": 6, "login": "b"}'),
        (13, '{"User_Id": 6, "login": "b"}'),
    ]
    v = {r.doc_seq: r for r in validate_documents(spark.createDataFrame(docs, "doc_seq long, doc string")).collect()}
    assert v[1].valid and v[1].user_id == 2147483647
    assert v[2].mistyped == ["user_id"] and v[3].mistyped == ["user_id"] and v[4].mistyped == ["user_id"]
    assert v[5].missing == ["user_id"] and v[6].mistyped == ["login"] and v[6].missing == []
    assert v[7].valid and v[7].url is None
    assert v[8].missing == ["$"] and v[9].missing == ["$"] and v[10].missing == ["$"]
    assert v[11].mistyped == ["avatar_url"]
    assert v[13].missing == ["user_id"]
    holders = {r.doc_seq: r.holder for r in unique_index(
        validate_documents(spark.createDataFrame(docs, "doc_seq long, doc string")).where("valid")).collect()}
    assert holders[12] == 7 and holders[7] == 7


def test_unique_key_against_batch_and_store(spark):
    batch = spark.createDataFrame([(1, 10), (2, 10), (3, 11), (4, None), (5, 12)], "seq long, user_id long")
    stored = spark.createDataFrame([(12,)], "user_id long")
    got = {r.seq: r.violations for r in checks.check_unique_key(batch, "user_id", "seq", stored).collect()}
    assert got == {1: [], 2: ["unique"], 3: [], 4: [], 5: ["unique"]}


def test_foreign_keys_use_accepted_parents(spark):
    users = spark.createDataFrame([(1, "a", None, None, None)], USERS.schema)
    repos = spark.createDataFrame([(1, "o/r", "u"), (2, "o/" + "r" * 300, "u")], REPOSITORIES.schema)
    rows = [
        _event("1", _actor(1, "a"), repo=(1, "o/r", "u"), issue=_issue(10, _account(1, "a"))),
        _event("2", _actor(1, "a"), repo=(2, "o/" + "r" * 300, "u"), issue=_issue(11, _account(1, "a"))),
        _event("3", _actor(1, "a"), repo=None, issue=_issue(12, None)),
        _event("4", _actor(1, "a"), repo=(1, "o/r", "u"), issue=_issue(13, _account(99, "z"))),
    ]
    feed = _feed(spark, rows)
    plan = rl.plan_relational_load(feed, users.limit(0), repos.limit(0))
    got = {r.issue_id: r.violations for r in plan["issues"].checked.collect()}
    # Issue 11's repository is rejected (name too long), so the issue fails its foreign key;
    # NULL keys pass; user 99 is only an issue author and is loaded as a user first.
    assert got == {10: [], 11: ["foreign_key"], 12: [], 13: []}


def test_key_value_semantics(spark):
    stored = spark.createDataFrame([("k1", "s1"), ("k2", "s2"), ("K1", "other")], "key string, value string")
    writes = spark.createDataFrame(
        [(5, "k1", "late-small"), (9, "k1", "big"), (1, "k3", ""), (2, "k1 ", "space")],
        "write_seq long, key string, value string",
    )
    pairs = {r.key: r.value for r in kv.apply_writes(stored, writes).collect()}
    assert pairs == {"k1": "big", "k2": "s2", "K1": "other", "k3": "", "k1 ": "space"}
    again = kv.apply_writes(kv.apply_writes(stored, writes), writes.where("write_seq < 9"))
    assert {r.key: r.value for r in again.collect()}["k1"] == "late-small"
    looked = {r.key: r.value for r in kv.lookup(spark.createDataFrame([("k3",), ("nope",)], "key string"),
                                                  kv.apply_writes(stored, writes)).collect()}
    assert looked == {"k3": "", "nope": None}


def test_insert_only_load_reruns_add_nothing(spark, scratch):
    store = RelationalStore(spark=spark, namespace="boundary_load", location=os.path.join(scratch, "boundary-load"))
    from feedkeep.model import LOAD_ORDER
    from feedkeep.plans.loads import run_relational_load

    store.provision(LOAD_ORDER)
    store.provision(LOAD_ORDER)
    feed = _feed(spark, [_event("1", _actor(1, "a")), _event("2", _actor(2, "")), _event("3", _actor(3, None))])
    _, counts = run_relational_load(feed, store, os.path.join(scratch, "boundary-rejects"), upto="users")
    assert {r.table_name: (r.inserted, r.rejected) for r in counts.collect()}["users"] == (2, 1)
    _, counts = run_relational_load(feed, store, os.path.join(scratch, "boundary-rejects2"), upto="users")
    assert {r.table_name: (r.inserted, r.already_stored) for r in counts.collect()}["users"] == (0, 2)
    rows = {r.user_id: r.login for r in store.read("users").collect()}
    assert rows == {1: "a", 2: ""}
    _, counts = run_relational_load(feed.limit(0), store, os.path.join(scratch, "boundary-rejects3"), upto="users")
    assert {r.table_name: r.candidates for r in counts.collect()}["users"] == 0


def _sessions_by_hand(events, gap):
    out = {}
    for key in {k for k, _, _ in events}:
        times = sorted((t, n) for k, t, n in events if k == key)
        start, prev = None, None
        for t, _ in times:
            if prev is None or (t - prev).total_seconds() > gap:
                start = t
            out.setdefault((key, start), []).append(t)
            prev = t
    return {k: (max(v), len(v)) for k, v in out.items()}


def test_sessions_across_buckets_and_hot_key(spark):
    from feedkeep.operators.sequence import sessionize

    base = dt.datetime(2026, 3, 1)
    events = []
    n = 0
    # A hot key: one event every 7 minutes for a day (one long session across many buckets),
    # then gaps of exactly 1,800 s (same session) and 1,801 s (new session), and equal times.
    for i in range(200):
        n += 1
        events.append((1, base + dt.timedelta(minutes=7 * i), n))
    last = events[-1][1]
    for step in (1800, 1801, 0, 1800, 5000):
        last = last + dt.timedelta(seconds=step)
        n += 1
        events.append((1, last, n))
    for i in range(30):
        n += 1
        events.append((2 + i % 3, base + dt.timedelta(seconds=997 * i * i), n))
    df = spark.createDataFrame(events, "k long, ts timestamp, n long")
    got = sessionize(df, "k", "ts", ["n"], 1800, bucket_seconds=300).groupBy("k", "session_start").agg(
        F.max("ts").alias("end"), F.count(F.lit(1)).alias("events")
    )
    assert {(r.k, r.session_start): (r.end, r.events) for r in got.collect()} == _sessions_by_hand(events, 1800)
