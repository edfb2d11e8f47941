"""Approximate reports against exact answers, the sample against its stated
bounds, and components against a plain union-find."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from feedkeep.operators.components import connected_components
from feedkeep.plans import approx, graph
from tests.compare import duckdb_rows


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_distinct_estimates_within_five_percent(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = {r.repo_id: r.actors_estimate for r in approx.approx_distinct_actors_per_repo(spark, d).collect()}
    want = duckdb_rows(approx.APPROX_DISTINCT_ACTORS_PER_REPO_SQL, d)
    assert set(got) == set(want.repo_id)
    for repo, exact in zip(want.repo_id, want.actors_estimate):
        assert abs(got[repo] - exact) <= 0.05 * exact
    got = {r.event_date: r.actors_estimate for r in approx.approx_daily_active_users(spark, d).collect()}
    want = duckdb_rows(approx.APPROX_DAILY_ACTIVE_USERS_SQL, d)
    assert len(got) == len(want)
    for day, exact in zip(want.event_date, want.actors_estimate):
        assert abs(got[day.date()] - exact) <= 0.05 * exact


def test_quantiles_within_rank_error(spark, small_dir):
    rows = approx.approx_comment_length_quantiles(spark, small_dir).collect()
    lengths = sorted(duckdb_rows(
        "SELECT length(body) AS n FROM (" + __import__("feedkeep.plans.entities", fromlist=["x"]).COMMENTS_SQL
        + ") WHERE body IS NOT NULL", small_dir).n)
    n = len(lengths)
    assert sorted(r.quantile for r in rows) == list(approx.QUANTILES)
    for r in rows:
        ranks = [i + 1 for i, v in enumerate(lengths) if v == r.length_chars]
        assert ranks, r
        target = r.quantile * n
        assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_bounds(spark, small_dir):
    got = {r.repo_id: r.events_estimate for r in approx.heavy_hitter_repos(spark, small_dir).collect()}
    exact = duckdb_rows(
        "SELECT repo.id AS repo_id, count(DISTINCT event_id) AS n FROM activity_events WHERE repo.id IS NOT NULL GROUP BY 1",
        small_dir,
    )
    total = duckdb_rows("SELECT count(DISTINCT event_id) AS n FROM activity_events", small_dir).n[0]
    for repo, n in zip(exact.repo_id, exact.n):
        if n >= 0.01 * total:
            assert abs(got[repo] - n) <= 0.1 * n
        if n < 0.005 * total:
            assert repo not in got
    assert got


def test_sample_is_repeatable_and_proportional(spark, small_dir):
    a = approx.sample_events_by_type(spark, small_dir)
    rows = a.collect()
    assert sorted(rows) == sorted(approx.sample_events_by_type(spark, small_dir).repartition(3).collect())
    assert len({r.event_id for r in rows}) == len(rows)
    per_type = duckdb_rows(
        "SELECT event_type, count(DISTINCT event_id) AS n FROM activity_events GROUP BY 1", small_dir
    )
    for t, n in zip(per_type.event_type, per_type.n):
        k = sum(1 for r in rows if r.event_type == t)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1, t


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_on_made_up_graph(spark):
    # A chain, a star, a cycle, a repeated edge in both directions, a self-loop and NULL ends.
    edges = [(1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (10, 11), (10, 12), (10, 13), (20, 21), (21, 22), (22, 20),
             (30, 31), (31, 30), (30, 31), (40, 40), (None, 7), (8, None), (2**40, 1)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    want = _union_find([e for e in edges if None not in e and e[0] != e[1]])
    assert got == want


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_components_match_union_find(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = {r.user_id: r.component_id for r in graph.user_interaction_components(spark, d).collect()}
    con = duckdb.connect()
    e = con.execute(
        f"SELECT payload.comment.user.id, payload.issue.user.id FROM '{os.path.join(d, 'activity_events.parquet')}' "
        "WHERE payload.comment.user.id IS NOT NULL AND payload.issue.user.id IS NOT NULL "
        "AND payload.comment.user.id <> payload.issue.user.id"
    ).fetchall()
    assert got == _union_find(e)
