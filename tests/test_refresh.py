"""Refreshes of the stores: a second one changes nothing, and one that stopped part-way is completed."""

from __future__ import annotations

import pytest

from feedkeep.plans.refresh import refresh_stores
from feedkeep.sinks.refreshed_tables import REJECTS, RefreshedTables, merge_newest


def _held(df) -> set:
    return {tuple(r) for r in df.drop("action").collect()}


def test_every_action(spark):
    stored = spark.createDataFrame([(1, "a", None), (2, "b", ""), (3, "c", "x"), (4, "d", None)], "id int, name string, url string")
    feed = spark.createDataFrame(
        [(2, "b", None, []), (3, "c", "x", []), (4, None, "y", ["not_null"]), (5, "e", None, []), (6, None, None, ["not_null"])],
        "id bigint, name string, url string, violations array<string>",
    )
    assert sorted(tuple(r) for r in merge_newest(stored, feed, "id", ["name", "url"]).collect()) == [
        (1, "kept", True, "a", None), (2, "updated", True, "b", None), (3, "unchanged", True, "c", "x"),
        (4, "rejected", True, "d", None), (5, "inserted", True, "e", None), (6, "rejected", False, None, None),
    ]


def test_second_refresh_changes_nothing(spark, odd_dir, tmp_path):
    location = str(tmp_path)
    first = refresh_stores(spark, odd_dir, location)
    before = _held(first)
    assert not first.where("action = 'updated'").isEmpty()
    second = refresh_stores(spark, odd_dir, location)
    assert _held(second) == before
    assert second.where("action IN ('inserted', 'updated')").isEmpty()


def test_stopped_refresh_is_completed(spark, tiny_dir, tmp_path, monkeypatch):
    expected = _held(refresh_stores(spark, tiny_dir))
    location = str(tmp_path)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(RefreshedTables, "complete", stop)
        with pytest.raises(KeyboardInterrupt):
            refresh_stores(spark, tiny_dir, location)
    tables = RefreshedTables(spark, location)
    assert tables.last_version() == 0
    assert _held(refresh_stores(spark, tiny_dir, location)) == expected
    documents = spark.read.json(tables.path(1, "collections", "users", "docs"))
    assert documents.count() == tables.read("documents").count()
    rejected = spark.read.parquet(tables.path(1, REJECTS, "documents"))
    assert rejected.where("size(violations) = 0").isEmpty()
