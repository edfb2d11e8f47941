"""Loads run again, or stopped after any table, leave each row stored once; long chains are one component."""

from __future__ import annotations

import os

import pytest

from feedkeep.model import LOAD_ORDER
from feedkeep.operators.components import connected_components
from feedkeep.plans.loads import open_store, run_relational_load
from feedkeep.sources.tables import read_feed


@pytest.mark.parametrize("first", ["issues", "payloads"])
def test_second_load_inserts_nothing_twice(spark, tiny_dir, scratch, first):
    store, run_dir = open_store(spark, tiny_dir)
    feed = read_feed(spark, tiny_dir)
    for n, upto in enumerate((first, "payloads", "payloads")):
        _, counts = run_relational_load(feed, store, os.path.join(run_dir, f"rejects-{n}"), upto=upto)
    for r in counts.collect():
        assert r.inserted == 0 and r.candidates == r.rejected + r.already_stored, r
    for table in LOAD_ORDER:
        rows = store.read(table.name)
        assert rows.count() == rows.select(table.columns[0]).distinct().count() > 0


def test_descending_chain_is_one_component(spark):
    chain = [(1, 300), *[(i, i - 1) for i in range(300, 2, -1)]]
    got = connected_components(spark.createDataFrame(chain, "src long, dst long")).collect()
    assert len(got) == 300 and {r.component for r in got} == {1}
