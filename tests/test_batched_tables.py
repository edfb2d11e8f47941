"""Batches change five tables together, text limits are declared, and NULL foreign keys are spread."""

from __future__ import annotations

import os

import pytest

from feedkeep.model import COMMENTS, ISSUES, LOAD_ORDER, USERS
from feedkeep.operators import checks
from feedkeep.plans import keyvalue, loads
from feedkeep.sinks.batched_tables import BatchedTables
from feedkeep.sources.tables import read_feed


def test_stopped_batch_leaves_all_tables_and_is_loaded_again(spark, tiny_dir, scratch, monkeypatch):
    whole = sorted(map(tuple, loads.incremental_relational_load(spark, tiny_dir).collect()))
    target = os.path.join(scratch, "stopped")
    write, written = BatchedTables._write, []

    def fail(self, rows, batch, *path):
        if batch == 2 and path == ("comments",):
            raise RuntimeError("stopped between two tables")
        written.append((batch, path))
        write(self, rows, batch, *path)

    monkeypatch.setattr(BatchedTables, "_write", fail)
    with pytest.raises(RuntimeError):
        loads.incremental_relational_load(spark, tiny_dir, target=target)
    monkeypatch.undo()
    tables = BatchedTables(spark, target)
    assert (2, ("users",)) in written and tables.last_batch() == 1
    inserted = {r.table_name: r.inserted for r in tables.report().collect()}
    assert tables.read("issues").count() == inserted["issues"]
    assert sorted(map(tuple, loads.incremental_relational_load(spark, tiny_dir, target=target).collect())) == whole
    for table in LOAD_ORDER:
        rows = tables.read(table.name)
        assert rows.count() == rows.select(table.key).distinct().count() > 0
    tables.load(read_feed(spark, tiny_dir).where("received_at >= TIMESTAMP '2026-03-22 00:00:00'"))
    assert {r.inserted for r in tables.report().where("batch = 5").collect()} == {0}


def test_declared_types():
    assert USERS.jdbc_column_types() == "user_id BIGINT, login VARCHAR(255), gravatar_id VARCHAR(255), url VARCHAR(255), avatar_url VARCHAR(255)"
    assert "body" not in COMMENTS.jdbc_column_types() and "`body` STRING" in COMMENTS.ddl(with_limits=True)
    assert [f.name for f in USERS.jdbc_schema() if not f.nullable] == ["user_id", "login"]
    assert (ISSUES.sql_type("body"), ISSUES.sql_type("state"), ISSUES.sql_type("issue_number"), ISSUES.sql_type("locked")) == ("TEXT", "VARCHAR(20)", "INT", "BOOLEAN")


def test_tables_with_limits_refuse_longer_text(spark, tiny_dir):
    store, _ = loads.open_store(spark, tiny_dir, with_limits=True)
    row = "user_id long, login string, gravatar_id string, url string, avatar_url string"
    store.append("users", spark.createDataFrame([(-1, "a" * 255 + "  ", None, None, None)], row))
    with pytest.raises(Exception, match="255"):
        store.append("users", spark.createDataFrame([(-2, "a" * 256, None, None, None)], row))


def test_null_foreign_keys_are_spread(spark, tiny_dir):
    issues = spark.range(100).selectExpr("id AS issue_id", "nullif(id % 3, 0) AS user_id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = checks.check_foreign_key(issues, "user_id", spark.range(5), "id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    dealt = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert any("xxhash64" in line for line in dealt) and any("__spread" in line for line in dealt), plan


def test_stores_count_what_they_write_even_nothing(spark, scratch):
    none = spark.createDataFrame([], USERS.schema)
    documents = keyvalue.write_users_as_documents(none, os.path.join(scratch, "no-docs"), os.path.join(scratch, "no-rejects"))
    pairs = keyvalue.write_users_as_pairs(none, spark.createDataFrame([("users:1", "x")], "key string, value string"), os.path.join(scratch, "no-pairs"))
    assert [tuple(r) for r in documents.unionByName(pairs).collect()] == [("document", 0, 0, 0, 0), ("keyvalue", 0, 0, 0, 0)]
