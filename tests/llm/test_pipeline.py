"""Every stage of the corpus pipeline takes effect on what the one before it kept."""

from __future__ import annotations

import os

import corpus_pipeline
from feedkeep.workspace import new_run_dir


def test_stages_take_effect_in_turn(spark, small_dir):
    folder, kept = new_run_dir(spark, "pipeline-test"), []
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, small_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        kept.append(docs)
        assert name == "packing" or docs.columns == columns
    first = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()}
    good, cleaned, single, mixed, pieces = ([r.asDict() for r in k.collect()] for k in kept)

    marks = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(small_dir, "labels.parquet")).collect()}
    ids = {r["doc_id"] for r in good}
    share = {q: sum(i in ids for i, m in marks.items() if m == q and i in first) / sum(m == q and i in first for i, m in marks.items()) for q in (0, 1)}
    assert share[1] > 0.9 > 0.3 > share[0]
    assert {r["doc_id"] for r in cleaned} == ids and sum(r["text"] != first[r["doc_id"]] for r in cleaned) > 0
    assert 0 < len(single) < len(cleaned) and len({r["doc_id"] for r in single}) == len(single)
    assert {r["doc_id"] for r in mixed} <= {r["doc_id"] for r in single} and max(len(first[r["doc_id"]] or "") for r in mixed) > 0
    assert {r["doc_id"] for r in pieces} == {r["doc_id"] for r in mixed}
    filled = {}
    for r in pieces:
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in filled.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(places), sorted(places)[1:], strict=False)) and sum(n for _, n in places) <= 4096


def test_pipeline_of_nothing_and_of_odd_rows(spark, corpus, odd_texts):
    labels = ([(i, i % 2, 0) for i in range(len(odd_texts))], "doc_id long, quality int, toxic int")
    assert corpus_pipeline.run(spark, corpus([], labels=labels)).count() == 0
    assert corpus_pipeline.run(spark, corpus(odd_texts, labels=labels)).count() > 0
