"""Lexical search against a plain program, whitening against numpy, languages on texts that were held out."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedkeep.llm import languages, lexical_search, whitening
from feedkeep.llm.portions import portions

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ranked(texts, items):
    """The plain form of the search: every document is scored for every item."""
    counts = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in enumerate(texts)]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    n, terms = len(counts), sum(s for _, _, s in counts)
    holders = Counter(t for _, c, _ in counts for t in c)
    out = []
    for name, text in items:
        asked, scores = TERM.findall((text or "").translate(LOWER)), []
        for i, c, size in counts:
            length = 100 - 75 + 75 * size * n // terms
            weights = ((t, math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1)))) for t in asked if t in c)
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t, w in weights)
            if score > 0:
                scores.append((-score, i))
        out += [(name, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:10], 1)]
    return sorted(out)


def invented(rng, words, count, size):
    """Made-up texts of words that follow a skewed distribution."""
    return [" ".join(words[np.minimum(rng.zipf(1.3, int(rng.integers(1, size))), len(words)) - 1]) for _ in range(count)]


def searched(spark, folder):
    rows = lexical_search.find_benchmark_items(spark, folder)
    assert rows.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, rows.collect()))


@pytest.mark.parametrize("leaf", [1, 5, 64])
def test_trees_find_the_best_rows_and_skip_others(leaf):
    rng = np.random.default_rng(6)
    best, names = np.zeros((2, 12, 7), np.int64)
    queries = rng.integers(0, 9, (12, 40)) * (rng.random((12, 40)) < 0.2)
    rows, scored = [], []
    for tree_number in range(3):
        # Rows of a few kinds that differ little, and many copies, so that scores tie.
        kinds = rng.integers(1, 900, (9, 40)) * (rng.random((9, 40)) < 0.3)
        dense = (kinds[rng.integers(0, 9, 400)] + (rng.random((400, 40)) < 0.02))[rng.integers(0, 400, 500)]
        dense[:, 0] += 1
        ids = rng.permutation(500) + 1000 * tree_number
        where, terms = np.nonzero(dense)
        tree = lexical_search.BallTree(np.searchsorted(where, np.arange(501)), terms.astype(np.int32), dense[where, terms], 40, leaf)
        score = tree._score
        tree._score = lambda queries, who, found, *rest: (scored.append(len(who) * len(found)), score(queries, who, found, *rest))
        tree.search(queries, ids, best, names)
        rows += zip(ids.tolist(), dense, strict=True)
    for query, scores, found in zip(queries, best, names, strict=True):
        want = sorted((-int(query @ row), i) for i, row in rows if query @ row > 0)[:7]
        assert [(-s, i) for s, i in zip(scores.tolist(), found.tolist(), strict=True) if s] == want
    assert sum(scored) < 12 * 1500 * (0.9 if leaf < 64 else 1.01)


def test_search_equals_a_plain_program(spark, corpus, odd_texts):
    rng = np.random.default_rng(3)
    words = np.array([f"w{i}é" if i % 5 == 0 else f"W{i}" for i in range(400)])
    texts = odd_texts + invented(rng, words, 300, 80)
    texts += texts[20:60]  # ties between copies
    items = [(i, t) for i, t in enumerate(invented(rng, words, 20, 40))] + [(90, None), (91, "?!"), (92, "one-TWO, a a a"), (93, "nowhere")]
    folder = corpus(texts, benchmark=(items, "item_id long, text string"))
    assert searched(spark, folder) == ranked(texts, items)


def test_queries_in_blocks_give_the_same(spark, corpus, odd_texts, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES", 3)
    items = [(i, t) for i, t in enumerate(["one two", "x y", "a", "u7 u8 u9", "w", "ten extra", "b c", "eleven"])]
    folder = corpus(odd_texts, benchmark=(items, "item_id long, text string"))
    assert searched(spark, folder) == ranked(odd_texts, items)


def test_search_of_nothing(spark, corpus):
    items = ([(1, "one two")], "item_id long, text string")
    assert searched(spark, corpus([], benchmark=items)) == []
    assert searched(spark, corpus(["one"], benchmark=([], items[1]))) == []


def test_search_takes_rows_with_other_columns_and_nulls(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "y"), (None, "a", None), (2, None, None)], "doc_id long, text string, score string")
    found = lexical_search.rank_documents(docs, docs.select(docs.doc_id.alias("item_id"), "text", "score").where("doc_id = 1"))
    assert [(r.item_id, r["rank"], r.doc_id) for r in found.orderBy("rank").collect()] == [(1, 1, 1), (1, 2, 1)]


@pytest.mark.parametrize("limit", [1, 2, 5, 64])
def test_portions_never_cut_a_word(limit):
    texts = pa.array(["ab cde f", None, "", "ghijklmnopq", " r s ", "tu", "v"])
    inside = lexical_search.TERM
    found = [""] * len(texts)
    for data, offsets, first in portions(texts, inside, limit):
        for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
            found[first + k] += "".join(f"[{w}]" for w in data[a:b].tobytes().decode().split())
    assert found == ["[ab][cde][f]", "", "", "[ghijklmnopq]", "[r][s]", "[tu]", "[v]"]


def embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string")


def test_whitening_equals_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(8)
    vectors = (rng.normal(size=(150, 6)) @ rng.normal(size=(6, 6)) + 3).astype(np.float32)
    vectors = np.concatenate((vectors, np.repeat(vectors[:1], 70, axis=0)))  # a third are copies of one vector
    odd = [(900, None, "x"), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], None), (902, [float("nan")] * 6, None), (903, [float("inf")] * 6, None), (904, [], None), (905, [1.0], "")]
    rows = whitening.whiten(embeddings(spark, [(i, v.tolist(), "") for i, v in enumerate(vectors)] + odd)).orderBy("vec_id", "component").collect()

    x = np.floor(256 * vectors.astype(float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, turned = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = ((x - sums / n) @ turned[:, ::-1] / np.sqrt(values[::-1]))[:, :4]
    got = np.array([r.whitened for r in rows]).reshape(-1, 4)
    assert [(r.vec_id, r.component) for r in rows] == [(i, c) for i in range(len(vectors)) for c in range(1, 5)]
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9
    assert {r.n for r in rows} == {n} and max(r.identity_error for r in rows) < 1e-9
    assert [r.deviation for r in rows[::4]] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose([r.explained for r in rows[:4]], values[::-1][:4] / values.sum())


def test_whitening_where_little_varies(spark):
    assert whitening.whiten(embeddings(spark, [])).count() == 0
    assert whitening.whiten(embeddings(spark, [(1, None, None)])).count() == 0
    alike = whitening.whiten(embeddings(spark, [(1, [1.0, 2.0], None), (1, [1.0, 2.0], None)])).collect()
    assert [(r.component, r.n, r.deviation, r.whitened, r.identity_error) for r in alike] == [(1, 1, 0, None, None), (2, 1, 0, None, None)] * 2
    line = whitening.whiten(embeddings(spark, [(i, [float(i), 1e12, 0.0], None) for i in range(9)])).where("component > 1")
    assert {r.whitened for r in line.collect()} == {None}


def language_rows(rng):
    """Made-up languages: words of syllables of their own, some of them shared."""
    own = {"aa": "ka ki ku la", "bb": "tor ter tir la", "cc": "ñu ño ñé la", "dd": "жи жа жу ла"}
    rows = []
    for i in range(1200):
        name = list(own)[int(rng.choice(4, p=[0.85, 0.05, 0.05, 0.05]))]
        syllables = np.array(own[name].split())
        rows.append((i, " ".join("".join(rng.choice(syllables, 3)) for _ in range(6)).title(), name))
    return rows


def test_languages_of_held_out_texts(spark, corpus):
    rows = language_rows(np.random.default_rng(1))
    odd = [(5000, None, "aa"), (5001, "", None), (5002, "12 ?", "bb"), (5003, "漢字", None), (5004, "x" * 3_000_000, None), (None, "kakika", "aa"), (5005, "kikaku", None), (5005, "kikaku", None)]
    docs = [(i, t, lang, None, None) for i, t, lang in rows + odd]
    folder = f"{corpus([])}-languages"
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    found = languages.identify_documents(spark, folder).collect()
    assert len(found) == len(docs)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in found)
    got = {r.doc_id: r.lang_pred for r in found}
    fresh = [(got[i], lang) for i, _, lang in rows if zlib.crc32(str(i).encode()) % 4 == 2]
    assert len(fresh) > 200 and sum(a == b for a, b in fresh) / len(fresh) > 0.99
    assert [got[i] for i in (5000, 5001, 5002)] == ["und"] * 3 and got[5005] == got[None] == "aa" and got[5003] in {"aa", "bb", "cc", "dd"}


def test_nothing_to_learn_languages_from(spark):
    docs = spark.createDataFrame([(1, "ab", None, "x")], "doc_id long, text string, lang string, Score string")
    rows = languages.identify(docs, languages.learn(docs)).collect()
    assert [(r.lang_pred, r.score) for r in rows] == [("und", 0.0)]
    assert languages.identify(docs.limit(0), languages.learn(docs)).count() == 0
