"""Store jobs without an SQL statement: audits, provisioning, rewrites and plans."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from feedkeep.model import LOAD_ORDER
from feedkeep.plans import stores
from feedkeep.sources.jdbc import slice_report


def test_table_audit_counts_and_normalizes(spark, small_dir):
    got = {(r.store, r.object_name): (r.present, r.row_count) for r in stores.table_audit(spark, small_dir).collect()}
    required = pd.read_parquet(os.path.join(small_dir, "required_objects.parquet"))
    keys = {(s, o.strip().lower()) for s, o in zip(required.store, required.object_name)}
    assert set(got) == keys
    for (store, name), (present, count) in got.items():
        path = os.path.join(small_dir, f"{name}.parquet")
        if os.path.exists(path):
            assert present and count == len(pd.read_parquet(path))
        else:
            assert not present and count is None


def test_table_audit_strict_raises_on_missing(spark, small_dir):
    try:
        stores.table_audit(spark, small_dir, strict=True)
    except ValueError as e:
        assert "missing" in str(e)
    else:
        raise AssertionError("expected a missing object")


def test_provision_is_idempotent(spark, scratch):
    root = os.path.join(scratch, "provision-twice")
    rel, docs, kv = stores.provision_targets(spark, root)
    rel.append("users", spark.createDataFrame([(1, "a", "", None, None)], "user_id long, login string, gravatar_id string, url string, avatar_url string"))
    rel2, docs2, kv2 = stores.provision_targets(spark, root)
    assert rel2.count("users") == 1
    assert all(rel2.table_exists(t.name) for t in LOAD_ORDER)
    assert docs2.exists("users") and kv2.versions() == [1]


def test_export_rewrite_never_doubles(spark, small_dir, scratch):
    from feedkeep.sources.tables import read_feed

    target = os.path.join(scratch, "export-twice")
    stores.export_events_by_date(read_feed(spark, small_dir), target)
    first = spark.read.parquet(target).groupBy("event_date").count().collect()
    stores.export_events_by_date(read_feed(spark, small_dir), target)
    second = spark.read.parquet(target).groupBy("event_date").count().collect()
    assert sorted(first) == sorted(second)


def test_row_lookup_filter_reaches_the_scan(spark, small_dir):
    plan = stores.row_lookup(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,100002)]" in plan


def test_relational_read_slices_keep_every_row(spark):
    rows = [(i, f"u{i}") for i in (-5, 0, 1, 2**31 - 1, 2**31, 2**40)] + [(None, "none")]
    df = spark.createDataFrame(rows, "user_id long, login string")
    from feedkeep.sources.jdbc import sliced_read

    for n in (1, 2, 3, 7):
        got = sorted((r.user_id if r.user_id is not None else -99, r.login) for r in sliced_read(df, "user_id", n).collect())
        assert got == sorted((r[0] if r[0] is not None else -99, r[1]) for r in rows)


@pytest.mark.parametrize("ids", [[], [5], [3, 9, 10], list(range(8)), [i**4 for i in range(1000)], [2**40 + i for i in range(9999)] + [1]])
def test_slices_hold_similar_numbers_of_rows(spark, ids):
    rows = slice_report(spark.createDataFrame([(i,) for i in ids], "id long"), "id").orderBy("slice").collect()
    assert len(rows) == max(1, min(8, len(ids)))
    assert [r.lower_key for r in rows] == [None, *[r.upper_key for r in rows[:-1]]] and rows[-1].upper_key is None
    counts = [sum((r.lower_key is None or i >= r.lower_key) and (r.upper_key is None or i < r.upper_key) for i in ids) for r in rows]
    assert [r.row_count for r in rows] == counts and sum(counts) == len(ids)
    assert all(abs(c - len(ids) / len(rows)) <= max(1, 0.02 * len(ids)) for c in counts)
