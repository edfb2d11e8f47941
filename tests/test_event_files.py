"""Raw event files in both forms, and stored ids that come again."""

from __future__ import annotations

import json
import os

from feedkeep.sinks.event_store import EVENTS, ingest_lines, read_batches
from feedkeep.sources.event_files import read_event_files, read_event_folder


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)


def test_lines_are_numbered_across_blocks(spark, scratch):
    folder = os.path.join(scratch, "event-lines")
    for name, lines in (("a", 500), ("b", 1), ("deep/c", 70)):
        write(f"{folder}/{name}.json", "".join(f"{name} {i}\n" for i in range(1, lines + 1)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        rows = read_event_files(spark, folder, multiline=False).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 571
    assert all(int(r.raw.split(" ")[1]) == r.line_no and r.file_name.endswith(f"{r.raw.split(' ')[0]}.json") for r in rows)


def test_folder_of_both_forms(spark, scratch):
    # Made-up events.
    event = {"id": "5", "type": "WatchEvent", "created_at": "2026-03-01T00:00:00Z"}
    folder = os.path.join(scratch, "event-folder")
    assert read_event_folder(spark, folder).count() == 0
    write(f"{folder}/lines/x.json", json.dumps(event) + "\r\n\n{\"id\": \"6\"")
    assert read_event_folder(spark, folder).count() == 3
    write(f"{folder}/records/y.json", json.dumps(event | {"id": "7"}, indent=2) + "\n")
    status = ingest_lines(read_event_folder(spark, folder), os.path.join(scratch, "event-folder-target"))
    assert sorted((os.path.basename(r.file_name), r.line_no, r.status, r.event_id) for r in status.collect()) == [
        ("x.json", 1, "ok", 5), ("x.json", 2, "malformed", None), ("x.json", 3, "malformed", None), ("y.json", 1, "ok", 7),
    ]


def test_an_event_that_comes_again_with_another_time_is_kept_once(spark, scratch):
    target = os.path.join(scratch, "again")
    times = ["2026-03-01T00:00:00Z", "2026-03-20T00:00:00Z", None]
    for n, time in enumerate(times):
        # Made-up events.
        raw = [json.dumps({"id": i, "created_at": time}) for i in ("1", str(n + 10))]
        ingest_lines(spark.createDataFrame([(f"f{n}", i, r) for i, r in enumerate(raw)], "file_name string, line_no long, raw string"), target)
    kept = read_batches(spark, target, EVENTS).orderBy("event_id").collect()
    assert [(r.event_id, r.file_name) for r in kept] == [(1, "f0"), (10, "f0"), (11, "f1"), (12, "f2")]
