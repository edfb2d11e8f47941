"""Recovery of events from quarantined records. All record texts below are made up for the test."""

from __future__ import annotations

import json

import pytest
from feedkeep.sinks import event_store
from feedkeep.sources.repair import objects_in

LINES = "file_name string, line_no bigint, raw string"
OUTCOMES = ["file_name", "line_no", "object_no", "outcome", "event_id"]


def event(number, **fields) -> str:
    return json.dumps({"id": str(number), "type": "PushEvent", **fields})


def outcomes(df) -> list:
    return sorted(tuple(r) for r in df.select(*OUTCOMES).collect())


def records(spark):
    return spark.createDataFrame([
        ("a", 1, event(1)),
        ("a", 2, event(2) + " " + event(1) + "\n" + event(2) + " rest"),
        ("a", 3, event(3, actor={"id": "0042", "login": "7"}, payload={"issue": {"number": "5", "comments": 1.5}})),
        ("a", 4, event(4, actor={"id": "0042", "login": "7"})),
        ("a", 5, "no object " + event(5)),
        ("a", 6, ""),
        ("a", 7, '{"id": "7", "id": "7"}'),
        ("b", 1, event(4, actor={"id": "42"})),
        ("b", 2, event(6)[:-1]),
        ("b", 3, event(8) + '{"id": "9", "actor": {"id": 99999999999999999999}}'),
    ], LINES)


EXPECTED = [
    ("a", 2, 1, "recovered", 2), ("a", 2, 2, "duplicate", 1), ("a", 2, 3, "duplicate", 2), ("a", 3, 1, "unrecoverable", None),
    ("a", 4, 1, "recovered", 4), ("a", 5, 0, "unrecoverable", None), ("a", 6, 0, "unrecoverable", None),
    ("a", 7, 1, "unrecoverable", None), ("b", 1, 1, "duplicate", 4), ("b", 2, 0, "unrecoverable", None),
    ("b", 3, 1, "recovered", 8), ("b", 3, 2, "unrecoverable", None),
]


def test_outcomes_events_and_rest(spark, tmp_path):
    target = str(tmp_path)
    event_store.ingest_lines(records(spark), target)
    assert outcomes(event_store.recover_events(spark, target)) == EXPECTED
    assert outcomes(event_store.recover_events(spark, target)) == EXPECTED
    events = event_store.read_batches(spark, target, event_store.EVENTS)
    assert sorted(r.event_id for r in events.select("event_id").collect()) == [1, 2, 4, 8]
    assert events.where("event_id = 4").first().actor.asDict()["id"] == 42
    rest = event_store.read_quarantine(spark, target).collect()
    assert sorted((r.file_name, r.line_no) for r in rest) == [("a", 3), ("a", 5), ("a", 6), ("a", 7), ("b", 2), ("b", 3)]
    assert all(r.raw is not None for r in rest)


def test_a_stopped_recovery_leaves_no_trace_in_the_next_batch(spark, tmp_path, monkeypatch):
    target = str(tmp_path)
    event_store.ingest_lines(records(spark), target)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(event_store, "_complete", stop)
        with pytest.raises(KeyboardInterrupt):
            event_store.recover_events(spark, target)
    assert outcomes(event_store.read_recovery(spark, target)) == []
    event_store.ingest_lines(spark.createDataFrame([("c", 1, event(10))], LINES), target)
    assert outcomes(event_store.read_recovery(spark, target)) == []
    assert outcomes(event_store.recover_events(spark, target)) == EXPECTED
    events = event_store.read_batches(spark, target, event_store.EVENTS)
    assert sorted(r.event_id for r in events.select("event_id").collect()) == [1, 2, 4, 8, 10]


def test_numbers_and_texts_stay_as_written():
    text = '{"id":"1","x":1.50,"y":1E5,"z":["\\u00e9\\ud800",null,true,{"id":"7"}]}'
    assert objects_in(f" {text}\n{text}NaN") == [text, text]
    assert objects_in('{"x": NaN}') == objects_in("[" * 100_000) == objects_in('{"a":' * 100_000) == objects_in(None) == []
