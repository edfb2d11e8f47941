"""The index of personal data against a plain program over all rows."""

from __future__ import annotations

import json
import re
from collections import Counter
from decimal import Decimal

from feedkeep.plans.privacy import  personal_data_index
from feedkeep.sources.tables import read_table


def _object(text):
    def unique(pairs):
        if len({k for k, _ in pairs}) < len(pairs):
            raise ValueError("repeated field")
        return dict(pairs)

    try:
        value = json.loads(text.strip(" \t\r\n"), object_pairs_hook=unique, parse_float=Decimal)
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def _at(value, path):
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    if isinstance(value, str):
        value = int(value) if re.fullmatch("[0-9]+", value) else None
    if isinstance(value, bool) or not isinstance(value, (int, Decimal)) or value != int(value):
        return None
    return int(value) if -2**63 <= value < 2**63 else None


JSON_PLACES = {"actor": "actor.id", "issue.user": "payload.issue.user.id", "comment.user": "payload.comment.user.id",
               "issue.assignee": "payload.issue.assignee.id"}


def _expected(spark, folder) -> Counter:
    held = Counter()
    for table in ("activity_events", "issue_updates"):
        for e in read_table(spark, folder, table).select("actor", "payload").collect():
            issue, comment = (e.payload.issue, e.payload.comment) if e.payload else (None, None)
            held[e.actor and e.actor.id, table, "actor"] += 1
            held[issue and issue.user and issue.user.id, table, "issue.user"] += 1
            held[comment and comment.user and comment.user.id, table, "comment.user"] += 1
            held[_at(_object((issue and issue.assignee) or ""), "id"), table, "issue.assignee"] += 1
    for row in read_table(spark, folder, "event_lines").collect():
        for place, path in JSON_PLACES.items():
            held[_at(_object(row.raw), path), "event_lines", place] += 1
    for row in read_table(spark, folder, "user_documents").collect():
        held[_at(_object(row.doc), "user_id"), "user_documents", "user_id"] += 1
    for row in read_table(spark, folder, "stored_users").collect():
        held[row.user_id, "stored_users", "user_id"] += 1
    for table in ("kv_store", "kv_writes"):
        for row in read_table(spark, folder, table).collect():
            found = re.fullmatch("users?:([0-9]+)", row.key.strip().lower())
            held[found and _at({"id": found[1]}, "id"), table, "key"] += 1
    return Counter({k: n for k, n in held.items() if k[0] is not None})


def test_index_matches_a_plain_program(spark, tiny_dir, odd_dir, tmp_path):
    for n, folder in enumerate((tiny_dir, odd_dir)):
        inspect = str(tmp_path / str(n))
        rows = personal_data_index(spark, folder, inspect).collect()
        assert {(r.user_id, r.table_name, r.place): r.held_rows for r in rows} == _expected(spark, folder)
        lines = spark.read.parquet(inspect).where("table_name = 'event_lines'")
        assert lines.count() == sum(not _object(r.raw) for r in read_table(spark, folder, "event_lines").collect())
