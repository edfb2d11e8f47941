"""Near-duplicates, components, recurring lines and vector search against brute force."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from feedkeep.llm import near_duplicates, vector_search
from feedkeep.llm.stars import star_components


def shingles(text):
    words = [w.lower() if w.isascii() else w for w in (text or "").replace("\n", " ").split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def linked(texts, percent):
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root, strict=True)]


def copies():
    """Made-up texts: chains of edits, exact copies and unrelated ones."""
    rng = np.random.default_rng(5)
    out = [None, "", "a b", "A b", "a b"]
    for _ in range(12):
        words = rng.integers(0, 10**6, int(rng.integers(20, 400))).astype(str)
        for _ in range(8):
            out.append(" ".join(words))
            if rng.random() < 0.7:
                words = words.copy()
                words[rng.integers(0, len(words), max(1, len(words) // 120))] = "edit"
    return out


def test_near_duplicates_equal_all_pairs(spark, corpus):
    texts = copies()
    rows = near_duplicates.near_duplicate_groups(spark, corpus(texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == linked(texts, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_large_groups_are_compared_in_tiles(spark, corpus, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_DOCUMENTS", 3)
    texts = copies()
    rows = near_duplicates.near_duplicate_groups(spark, corpus(texts)).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == [root for _, root in linked(texts, 85)]


def test_keep_one_of_each(spark, corpus, odd_texts):
    docs = spark.read.parquet(f"{corpus(odd_texts)}/documents.parquet")
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {6, 0, 1, 2} <= {r.doc_id for r in kept.collect()} and kept.where("doc_id IN (7, 8)").isEmpty()
    assert near_duplicates.keep_one_of_each(docs.limit(0)).count() == 0


@pytest.mark.parametrize("edges", [[(300 - i, 299 - i) for i in range(299)], [(1, 300)] + [(i, i - 1) for i in range(300, 2, -1)], [(5, 5)], []])
def test_components_of_chains(spark, edges):
    rows = star_components(spark.createDataFrame(edges, "a long, b long")).collect()
    nodes = {n for e in edges if e[0] != e[1] for n in e}
    assert {r.node: r.root for r in rows} == {n: min(nodes) for n in nodes if n != min(nodes)}


def test_nearest_neighbours(spark, corpus):
    rng = np.random.default_rng(7)
    vectors = [[float(x) for x in v] for v in rng.normal(size=(900, 8)).astype("f4")] + [[1.0] * 8] * 60
    vectors[3:9] = [None, [0.0] * 8, [float("nan")] * 8, [None] * 8, [float("inf")] * 8, [2.0]]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    usable = [i for i, v in enumerate(vectors) if i not in range(3, 9)]
    matrix = np.array([vectors[i] for i in usable])
    ids = np.array(usable)
    found = vector_search.nearest(table, table.where("vec_id % 20 = 0"), relax=1.0).toPandas()
    assert set(found.query_id) == {i for i in usable if i % 20 == 0}
    for query, rows in found.sort_values("rank").groupby("query_id"):
        scores = (matrix * np.array(vectors[query])).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:20]
        assert rows.vec_id.tolist() == ids[order].tolist() and np.allclose(rows.score, scores[order], rtol=0, atol=1e-12)


def test_recall_of_relaxed_search():
    rng = np.random.default_rng(8)
    points = (rng.normal(size=(40, 32))[rng.integers(0, 40, 5000)] + rng.normal(size=(5000, 32)) * 0.3).astype("f4")
    tree, queries = vector_search.VantageTree(points), points[::50]
    exact = np.argsort(-(queries.astype(float) @ points.astype(float).T), axis=1)[:, :20]
    recall = lambda relax: np.mean([len(set(a) & set(b)) / 20 for a, b in zip(tree.search(queries, 20, relax), exact, strict=True)])
    assert recall(1.0) == 1 and recall(vector_search.RELAX) >= 0.9


def test_tied_neighbours_go_to_the_smaller_id(spark):
    """Made-up vectors of small whole numbers, so that many products are equal."""
    rng = np.random.default_rng(3)
    points = rng.integers(-2, 3, (1500, 4)).astype(float)
    ids = rng.permutation(1500)
    table = spark.createDataFrame([(int(i), p.tolist()) for i, p in zip(ids, points, strict=True)], "vec_id long, embedding array<float>")
    found = vector_search.nearest(table, table.where("vec_id % 20 = 0"), relax=1.0).toPandas()
    usable = {int(i): p for i, p in zip(ids, points, strict=True) if p.any()}
    for query, rows in found.groupby("query_id"):
        ranked = sorted((-float(p @ usable[query]), i) for i, p in usable.items() if i != query)[:20]
        assert list(rows.sort_values("rank").vec_id) == [i for _, i in ranked]
    assert found.query_id.nunique() == sum(i % 20 == 0 for i in usable)


def test_memory_of_a_comparison_does_not_grow_with_its_texts():
    # Made-up texts: long, of few different words, as lists and tables have them.
    texts = [" ".join([f"row{i % 7} a b c d e f g"] * 4000 + [f"end{i}"]) for i in range(300)]
    numbers = list(range(300))
    group = pa.table({"one": [0] * 300, "two": [1] * 300, "tile": [i % 2 for i in numbers], "node": numbers, "text": texts})
    tracemalloc.start()
    links = near_duplicates._confirm(80, near_duplicates.bands_for(80), 2)(group)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert {(a % 7, b % 7) for a, b in zip(*links.to_pydict().values(), strict=True)} == {(i, i) for i in range(7)}
    assert most < 8 * group["text"].nbytes
