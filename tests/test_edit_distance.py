"""Edit distances of comment bodies against a plain dynamic program over code points."""

from __future__ import annotations

from feedkeep.plans.followup import all_events, comment_edit_distance


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, diagonal + (x != y))
    return row[-1]


def _expected(spark, data_dir: str) -> dict:
    comments: dict = {}
    events = all_events(spark, data_dir).where("payload.comment.id IS NOT NULL")
    for r in events.select("event_id", "created_at", "payload.comment").collect():
        comments.setdefault(r.comment.id, {})[(r.created_at, int(r.event_id))] = r.comment
    out = {}
    for key, versions in comments.items():
        first, last = versions[min(versions)], versions[max(versions)]
        if len(versions) < 2 or not (last.updated_at and last.created_at and last.updated_at > last.created_at):
            continue
        a, b = first.body, last.body
        lengths = [None if x is None else len(x) for x in (a, b)]
        out[key] = (*lengths, None if None in lengths else _distance(a, b))
    return out


def test_distances_match_a_plain_program(spark, tiny_dir, odd_dir):
    for folder in (tiny_dir, odd_dir):
        rows = comment_edit_distance(spark, folder).collect()
        expected = _expected(spark, folder)
        assert {r[0]: tuple(r[1:]) for r in rows} == expected
        assert len(rows) == len(expected)
