"""Plan properties: hot keys collapse before the shuffle, scans read only the
nested fields a job uses, and no job evaluates Python per row."""

from __future__ import annotations

import pytest

from feedkeep.plans import activity, approx, documents, entities, quality


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_per_key_limits_before_the_shuffle(spark, small_dir):
    plan = _physical(entities.extract_repositories(spark, small_dir))
    lines = [ln.strip() for ln in plan.split("\n")]
    exchange = next(i for i, ln in enumerate(lines) if "Exchange" in ln)
    assert any("WindowGroupLimit" in ln for ln in lines[exchange + 1:]), plan
    assert any("WindowGroupLimit" in ln for ln in lines[:exchange]), plan


def test_scan_reads_only_used_nested_fields(spark, small_dir):
    plan = _physical(entities.extract_repositories(spark, small_dir))
    schema = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    assert "payload" not in schema and "actor" not in schema and "repo:struct<id:bigint,name:string,url:string>" in schema
    plan = _physical(activity.daily_event_counts(spark, small_dir))
    schema = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    assert schema == "ReadSchema: struct<event_id:string,event_type:string,created_at:timestamp>"


@pytest.mark.parametrize("job", [documents.check_required_fields, documents.check_field_types])
def test_documents_are_parsed_once(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parse_json") + plan.count("parseJson") == 1, plan


@pytest.mark.parametrize("job", [quality.check_length, approx.approx_comment_length_quantiles])
def test_texts_are_measured_before_the_shuffle(spark, small_dir, job):
    lines = _physical(job(spark, small_dir)).split("\n")
    below = [lines[i + 1 :] for i, line in enumerate(lines) if "Exchange hashpartitioning(comment_id" in line]
    assert below
    for rest in below:
        first = next(line for line in rest if "Project" in line)
        assert "length(" in first and ".comment.body AS body" not in first, first
