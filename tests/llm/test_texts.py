"""Counts, tokens, token files, packing and mixing against plain Python over the same rows."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedkeep.llm import mixing, packing, token_files
from feedkeep.llm.statistics import with_statistics
from feedkeep.llm.tokens import encoder, tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    words, seen, repeats = WORD.findall(text or ""), set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            repeats += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), repeats, len(covered)


def test_statistics_equal_plain_counts(spark, corpus, odd_texts, odd_dir):
    for folder in (corpus(odd_texts), odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        for r in with_statistics(docs.withColumn("N_WORDS", F.lit("clash"))).collect():
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counted(r.text), r.doc_id


def whole_ids(name, end, texts):
    tokenizer = encoder(open(tokenizer_path(name), encoding="utf-8").read()).tokenizer
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, end], "<u4") for t in texts]


# Made up: contractions, signs, white space of all kinds and the spelling of a special token.
TRICKY = ["don't 'tis it's", "x   y\n\n z\r\n", "e\u0301 e \u0301x", "12 3a4b.5'6", "<|endoftext|> a<|endoftext|>", "a \u00a0 b\u3000c", "中文 字符 🙂'll"]


def test_token_files_round_trip(spark, corpus, odd_texts):
    texts = odd_texts + TRICKY
    want, before = whole_ids(token_files.TOKENIZER, token_files.END_ID, texts), 0
    rows = token_files.tokenize_documents(spark, corpus(texts)).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for r, ids in zip(rows, want, strict=True):
        assert (r.start, r.n_tokens, r.ids_crc32) == (before, len(ids), zlib.crc32(ids.tobytes()))
        before += len(ids)
    assert token_files.tokenize_documents(spark, corpus([])).count() == 0


def test_damaged_frame_is_noticed(tmp_path):
    import pyarrow as pa

    with open(tmp_path / "f", "wb") as out:
        writer = token_files.FrameWriter(out)
        for part in (b"abcd" * 50, b"efgh" * 9):
            writer.add(part)
        writer.finish()
    raw = bytearray((tmp_path / "f").read_bytes())
    assert token_files.FrameReader(pa.BufferReader(pa.py_buffer(bytes(raw)))).frame(1) == b"efgh" * 9
    raw[-12] ^= 1
    with pytest.raises(ValueError):
        token_files.FrameReader(pa.BufferReader(pa.py_buffer(bytes(raw)))).frame(1)


def test_packing_places_every_token_once(spark, corpus, odd_texts):
    texts = odd_texts + TRICKY
    want = whole_ids(packing.TOKENIZER, packing.END_ID, texts)
    docs = spark.read.parquet(f"{corpus(texts)}/documents.parquet").withColumn("offset", F.lit("clash"))
    pieces = packing.pack(docs, tokenizer_path(packing.TOKENIZER)).toPandas()
    for doc_id, rows in pieces.sort_values("start").groupby("doc_id"):
        assert b"".join(rows.ids) == want[doc_id].tobytes()
        assert set(rows.doc_tokens) == {len(want[doc_id])}
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert (rows.offset == rows.length.cumsum() - rows.length).all() and rows.length.sum() <= packing.CAPACITY
    assert packing.pack(docs.limit(0), tokenizer_path(packing.TOKENIZER)).count() == 0


def test_differencing_balances():
    sizes = np.random.default_rng(3).integers(1, 900, 400)
    groups = packing.differencing(sizes, 40)
    assert sorted(i for g in groups for i in g) == list(range(400))
    totals = [sizes[g].sum() for g in groups]
    assert len(groups) == 40 and max(totals) - min(totals) < 20


def test_mixture_meets_targets(spark, small_dir):
    rows = mixing.mix_documents(spark, small_dir).toPandas()
    again = mixing.mix_documents(spark, small_dir).toPandas()
    assert rows.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    assert (rows.taken <= 3 * rows["size"]).all()
    by = rows.groupby(["source_size", "target"]).taken.sum().reset_index()
    assert (abs(by.taken - by.target) <= rows["size"].max()).all()
    assert abs(by.target.sum() - rows["size"].sum()) < 1


def test_targets_stop_at_three_times_the_size():
    assert mixing.targets([10, 90, 100], [5, 2, 1]) == [30.0, pytest.approx(170 * 2 / 3), pytest.approx(170 / 3)]


def test_mixture_of_odd_rows(spark, corpus, odd_texts):
    docs = spark.read.parquet(f"{corpus(odd_texts)}/documents.parquet")
    docs = docs.unionByName(docs.withColumn("doc_id", F.lit(None).cast("long")))
    mixed = mixing.repeat_documents(docs)
    assert mixed.columns == docs.columns
    most = mixed.where("doc_id IS NOT NULL").groupBy("doc_id").count().agg(F.max("count")).first()[0]
    assert most <= 3 and mixing.repeat_documents(docs.limit(0)).count() == 0
