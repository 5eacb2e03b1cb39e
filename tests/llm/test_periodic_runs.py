"""Runs of repeated words against a search of every period."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from shoplytics.llm.periodic_runs import collapse_runs, find_runs, search


def every_run(words, min_length, min_repeats):
    found = {}
    for p in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            if i + p - start >= max(min_length, min_repeats * p):
                found.setdefault((start, i + p - start), p)
            i += 1
    return sorted((s, n, p) for (s, n), p in found.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("abc", max_size=40), max_size=4), st.sampled_from([(6, 4), (2, 2), (3, 3)]))
def test_runs_equal_a_search_of_every_period(texts, limits):
    found = search([" ".join(t) for t in texts], *limits)
    assert [[(r["start"], r["length"], r["period"]) for r in row["runs"]] for row in found] \
        == [every_run(t, *limits) for t in texts]


def test_long_repetitive_texts():
    draw = random.Random(1)
    once = [str(draw.randint(0, 9999)) for _ in range(5000)]
    one, two, three = search(["ha " * 200_000, " ".join(once * 5 + once[:7]), " ".join(once)], 6, 4)
    assert one["runs"] == [{"start": 0, "length": 200_000, "period": 1}] and one["collapsed"] == "ha"
    assert two["runs"] == [{"start": 0, "length": 25_007, "period": 5000}] and two["collapsed"] == " ".join(once)
    assert three["runs"] == []


def test_documents_with_odd_rows(spark):
    texts = [None, "", " \n", "one", "Buy now buy now Buy now buy now buy now. End", "a\tb a b a b", "x x x x x x", "x x x x x x"]
    docs = spark.createDataFrame([(k, t, "r", 1) for k, t in enumerate(texts)] + [(None, "x x x x x x", None, None)],
                                 "doc_id bigint, text string, runs string, collapsed int")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in find_runs(docs).collect()]
    assert sorted(got, key=lambda r: -1 if r[0] is None else r[0]) == [
        (None, [(0, 6, 1)], "x"), (0, [], ""), (1, [], ""), (2, [], ""), (3, [], "one"), (4, [], texts[4]),
        (5, [], "a b a b a b"), (6, [(0, 6, 1)], "x"), (7, [(0, 6, 1)], "x")]
    rest = collapse_runs(docs)
    assert rest.columns == docs.columns
    assert {r.doc_id: r.text for r in rest.collect()} == {**dict(enumerate(texts)), 6: "x", 7: "x", None: "x"}
    assert find_runs(docs.limit(0)).count() == collapse_runs(docs.limit(0)).count() == 0
