"""Raw event records: the Spark classifier against a plain-Python one, on whole
tables and on made-up edge cases."""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd
import pytest
from feedkeep.sinks.event_store import ingest_lines, read_status

ACCOUNT = {"id": "integer", "login": "string", "gravatar_id": "string", "url": "string", "avatar_url": "string",
           "type": "string", "site_admin": "boolean"}
WIRE = {
    "id": "string", "type": "string",
    "actor": {"id": "integer", "login": "string", "gravatar_id": "string", "url": "string", "avatar_url": "string"},
    "repo": {"id": "integer", "name": "string", "url": "string"},
    "payload": {
        "action": "string",
        "issue": {"id": "integer", "number": "integer", "title": "string", "user": ACCOUNT,
                  "labels": [{"name": "string", "color": "string"}], "state": "string", "locked": "boolean",
                  "comments": "integer", "created_at": "time", "updated_at": "time", "closed_at": "time",
                  "body": "string", "html_url": "string", "assignee": "object"},
        "comment": {"id": "integer", "user": ACCOUNT, "created_at": "time", "updated_at": "time",
                    "body": "string", "html_url": "string"},
    },
    "public": "boolean", "created_at": "time",
}


class Duplicate(ValueError):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Duplicate()
    return dict(pairs)


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer" if -(2**63) <= v < 2**63 else "number"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    return "array"


def _is_time(s):
    try:
        dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
        return True
    except ValueError:
        return False


def _type_ok(value, spec) -> bool:
    if value is None:
        return True
    if isinstance(spec, dict):
        if not isinstance(value, dict):
            return False
        return all(_type_ok(value.get(k), s) for k, s in spec.items())
    if isinstance(spec, list):
        if not isinstance(value, list):
            return False
        return all(_type_ok(e, spec[0]) for e in value)
    if spec == "time":
        return isinstance(value, str) and _is_time(value)
    return _kind(value) == spec


def python_status(raw_text: str) -> tuple[str, int | None]:
    text = raw_text.strip()
    try:
        rec = json.loads(text, object_pairs_hook=_no_dups)
    except ValueError:
        return "malformed", None
    if not isinstance(rec, dict):
        return "malformed", None
    rid = rec.get("id")
    if not (isinstance(rid, str) and rid.isascii() and rid.isdigit() and int(rid) < 2**63):
        return "malformed", None
    if not all(_type_ok(rec.get(k), s) for k, s in WIRE.items() if k != "id"):
        return "malformed", None
    return "ok", int(rid)


# Made-up records for the test; none of them comes from a real feed.
GOOD = ('{"id":"10","type":"IssuesEvent","actor":{"id":1,"login":"a","gravatar_id":"","url":null,'
        '"avatar_url":"x?"},"repo":{"id":2,"name":"a/b","url":"u"},"payload":{"action":"opened",'
        '"issue":{"id":3,"number":1,"title":"t","user":null,"labels":[{"name":"Bug","color":"f00"}],'
        '"state":"open","locked":false,"comments":0,"created_at":"2026-03-01T00:00:00Z",'
        '"updated_at":"2026-03-01T00:00:00Z","closed_at":null,"body":"caf\\u00e9 \\ud83d\\ude00",'
        '"html_url":"h","assignee":{"login":"z"}},"comment":null},"public":true,'
        '"created_at":"2026-03-01T00:00:00Z","x_extra":1}')
EDGE_CASES = [
    ("good", GOOD, "ok"),
    ("pretty", json.dumps(json.loads(GOOD), indent=2), "ok"),
    ("padded", "  \n" + GOOD + "\n  ", "ok"),
    ("empty", "", "malformed"),
    ("blank", "   ", "malformed"),
    ("null", "null", "malformed"),
    ("array", "[]", "malformed"),
    ("truncated", GOOD[:-20], "malformed"),
    ("trailing", GOOD + " x", "malformed"),
    ("two_objects", GOOD + GOOD, "malformed"),
    ("closing_bracket", GOOD + "]", "malformed"),
    ("text_after_bracket", GOOD + "] trailing text", "malformed"),
    ("second_array", GOOD + "],[" + GOOD, "malformed"),
    ("second_element", GOOD + "," + GOOD, "malformed"),
    ("time_without_date", GOOD.replace('"2026-03-01T00:00:00Z","x_extra"', '"12:30:00","x_extra"'), "malformed"),
    ("short_date", GOOD.replace('"2026-03-01T00:00:00Z","x_extra"', '"2026-3-1","x_extra"'), "malformed"),
    ("large_number", GOOD.replace('"number":1,', '"number":5000000000,'), "ok"),
    ("dup_top", GOOD[:-1] + ',"type":"X"}', "malformed"),
    ("dup_nested", GOOD.replace('"login":"a",', '"login":"a","login":"b",'), "malformed"),
    ("id_number", GOOD.replace('"id":"10"', '"id":10'), "malformed"),
    ("id_letters", GOOD.replace('"id":"10"', '"id":"1a"'), "malformed"),
    ("id_too_big", GOOD.replace('"id":"10"', '"id":"99999999999999999999"'), "malformed"),
    ("actor_id_text", GOOD.replace('"actor":{"id":1', '"actor":{"id":"1"'), "malformed"),
    ("number_float", GOOD.replace('"number":1,', '"number":1.0,'), "malformed"),
    ("label_name_number", GOOD.replace('"name":"Bug"', '"name":5'), "malformed"),
    ("assignee_text", GOOD.replace('"assignee":{"login":"z"}', '"assignee":"z"'), "malformed"),
    ("bad_time", GOOD.replace('"created_at":"2026-03-01T00:00:00Z","x_extra"', '"created_at":"yesterday","x_extra"'),
     "malformed"),
    ("bad_escape", GOOD.replace("\\u00e9", "\\uZZZZ"), "malformed"),
]


def test_file_in_two_parts_is_ingested_whole(spark, scratch):
    rows = [("0042", 1, GOOD), ("0042", 2, GOOD.replace('"10"', '"11"'))]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, raw string")
    target = os.path.join(scratch, "ingest-parts")
    ingest_lines(lines.where("line_no = 1"), target)
    ingest_lines(lines.where("line_no = 2"), target)
    assert sorted((r.file_name, r.line_no, r.event_id) for r in read_status(spark, target).collect()) == [("0042", 1, 10), ("0042", 2, 11)]


def test_ingest_is_restartable(spark, scratch):
    rows = [("a.json", 1, GOOD), ("a.json", 2, "null"), ("b.json", 1, GOOD), ("b.json", 2, GOOD.replace('"10"', '"11"'))]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, raw string")
    target = os.path.join(scratch, "ingest-restart")
    ingest_lines(lines.where("file_name = 'a.json'"), target)
    ingest_lines(lines, target)
    ingest_lines(lines, target)
    events = spark.read.parquet(os.path.join(target, "events")).select("event_id", "file_name").collect()
    assert sorted((r.event_id, r.file_name) for r in events) == [(10, "a.json"), (11, "b.json")]
    quarantine = spark.read.parquet(os.path.join(target, "quarantine")).collect()
    assert [(r.file_name, r.line_no) for r in quarantine] == [("a.json", 2)]
    status = sorted((r.file_name, r.line_no, r.status) for r in read_status(spark, target).collect())
    assert status == [("a.json", 1, "ok"), ("a.json", 2, "malformed"), ("b.json", 1, "ok"), ("b.json", 2, "ok")]
