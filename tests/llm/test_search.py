"""Ranked search and nearest neighbours against plain versions that compare everything."""

import math
import random
import re

import numpy as np
import pytest

from shoplytics.llm import nearest_vectors, ranked_search

COMMON = [f"w{k}" for k in range(300)]


def ranked(docs, query, k):
    """Score every document for a query."""
    split = [(i, re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").lower())) for i, t in docs]
    n_docs, total = sum(bool(w) for _, w in split), sum(len(w) for _, w in split)
    scores = []
    for doc_id, words in split:
        score = 0
        for term in set(re.findall(r"\w+", (query or "").lower())):
            df, tf = sum(term in w for _, w in split), words.count(term)
            if tf:
                m = 10 + 90 * len(words) * n_docs // total
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
        if score and doc_id is not None:
            scores.append((-score, doc_id))
    return [(r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]


@pytest.mark.parametrize("postings, chars", [(1_000_000, 5_000_000), (200, 30)])
def test_best_documents(spark, monkeypatch, postings, chars):
    monkeypatch.setattr(ranked_search, "POSTINGS", postings)
    monkeypatch.setattr(ranked_search, "BLOCK_CHARS", chars)
    monkeypatch.setattr(ranked_search, "INTERVALS", 3)
    draw = random.Random(3)
    texts = [" ".join(draw.choices(COMMON, [1 / (k + 1) for k in range(300)], k=draw.randint(1, 80))) for _ in range(150)]
    texts += [None, "", "?!", texts[0], texts[0], texts[1].upper() + ", w5!", "w250 " * 3000]
    docs = list(enumerate(texts)) + [(None, texts[2])]
    queries = [(1, texts[0]), (2, "W1 w250 w7-w8"), (3, None), (4, "nowhere"), (5, "w299"), (5, "w3")]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id bigint, text string, item_id string, rank int")
    found = ranked_search.best_documents(table, spark.createDataFrame(queries, "item_id int, text string"), 7)
    got = sorted((r.item_id, r["rank"], r.doc_id, r.score) for r in found.collect())
    assert got == sorted((q, *row) for q, text in queries for row in ranked(docs, text, 7))


def test_best_documents_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert ranked_search.best_documents(docs.limit(0), items).count() == 0
    none = ranked_search.best_documents(docs, items.limit(0))
    assert none.count() == 0 and none.columns == ["item_id", "rank", "doc_id", "score"]


@pytest.mark.parametrize("cell_rows, part_rows, lot", [(20_000, 50_000, 50_000), (300, 200, 20)])
def test_nearest_vectors(spark, monkeypatch, cell_rows, part_rows, lot):
    for name, value in (("CELL_ROWS", cell_rows), ("PART_ROWS", part_rows), ("LOT", lot)):
        monkeypatch.setattr(nearest_vectors, name, value)
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((20, 24))
    rows = [(centres[k % 20] + draw.standard_normal(24) * 0.5).astype(np.float32).tolist() for k in range(2000)]
    rows[100:900] = [rows[0]] * 800
    odd = [None, [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [], [1.0, 2.0]]
    table = spark.createDataFrame([(k, v, 1) for k, v in enumerate(rows + odd)] + [(None, rows[5], 1)],
                                  "vec_id bigint, embedding array<float>, rank int")
    found = nearest_vectors.nearest(table, table.where("vec_id % 25 = 0 OR vec_id >= 2000")).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    unit = np.array(rows, float) / np.linalg.norm(np.array(rows, float), axis=1)[:, None]
    met = 0
    assert sorted(got) == list(range(0, 2000, 25))
    for q, near in got.items():
        cosines = unit @ unit[q]
        cosines[q] = -2
        best = np.lexsort((np.arange(2000), -np.round(cosines, 12)))[:5].tolist()
        met += len({v for v, _ in near} & set(best))
        assert len(near) == 5 and all(abs(s - cosines[v]) < 1e-12 for v, s in near)
    assert met >= 0.95 * 5 * len(got)
    # Copies of one vector are found in order of their ids.
    assert [v for v, _ in got[500]] == [0, 100, 101, 102, 103] and [v for v, _ in got[0]] == [100, 101, 102, 103, 104]


def test_nearest_vectors_of_small_tables(spark):
    few = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0])], "vec_id int, embedding array<double>")
    got = [tuple(r) for r in nearest_vectors.nearest(few, few).orderBy("query_id").collect()]
    assert [r[:3] for r in got] == [(1, 1, 2), (2, 1, 1)] and abs(got[0][3] - 0.5 ** 0.5) < 1e-12
    assert nearest_vectors.nearest(few.limit(0), few).count() == nearest_vectors.nearest(few, few.limit(0)).count() == 0
