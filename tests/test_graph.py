"""Graph analyses against brute-force versions computed from DuckDB pair counts."""


import numpy as np

from helpers import duck
from shoplytics.operators import baskets, graph
from shoplytics.plans import graphs


def _pairs(tables_dir):
    return duck(tables_dir).sql(baskets.CO_PURCHASE_PAIRS_SQL).fetchall()


def test_components_match_union_find(spark, tables_dir):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, n in _pairs(tables_dir):
        if n >= 3:
            parent.setdefault(a, a)
            parent.setdefault(b, b)
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for x in parent:
        members.setdefault(find(x), []).append(x)
    expected = {x: (min(m), len(m)) for m in members.values() for x in m}
    got = {r.product_id: (r.component_id, r.component_size)
           for r in graphs.copurchase_product_groups(spark, tables_dir).collect()}
    assert got == expected


def test_components_on_a_chain(spark):
    # A long path needs several rounds; pointer jumping must still land on the minimum.
    n = 40
    rows = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(n)] + [("x1", "x2")]
    edges = spark.createDataFrame(rows + [(b, a) for a, b in rows], "src string, dst string")
    got = {r.node: r.component for r in graph.connected_components(edges).collect()}
    assert all(got[f"n{i:03d}"] == "n000" for i in range(n + 1)) and got["x2"] == "x1"


def test_components_on_a_chain_whose_ids_run_against_it(spark, monkeypatch):
    # 0, 299, 298, ..., 1: the smallest id meets the next smallest at the far end, the slow case for label passing.
    order = [0, *range(299, 0, -1)]
    rows = list(zip(order, order[1:]))
    rounds, written = [], graph.written
    monkeypatch.setattr(graph, "written", lambda df, job: rounds.append(df) or written(df, job))
    edges = spark.createDataFrame(rows + [(b, a) for a, b in rows], "src long, dst long")
    assert {r.component for r in graph.connected_components(edges).collect()} == {0}
    assert len(rounds) < 2 + 2 * 15
    # Each round is planned from stored rows, so its estimated size must not build on that of the rounds before.
    digits = [len(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) for df in rounds[2:]]
    assert max(digits[2:]) <= max(digits[:2]) + 2


def test_pagerank_matches_power_iteration(spark, tiny_dir):
    pairs = _pairs(tiny_dir)
    nodes = sorted({a for a, _, _ in pairs} | {b for _, b, _ in pairs})
    idx = {x: i for i, x in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, n in pairs:
        w[idx[a], idx[b]] = n
    p = w / w.sum(axis=1, keepdims=True)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(3000):
        r = 0.15 / len(nodes) + 0.85 * r @ p
    got = {row.product_id: row.rank for row in graphs.product_rank_copurchase(spark, tiny_dir).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[x] - r[idx[x]]) / r[idx[x]] for x in nodes) < 1e-6


def _shares(spark, entry, moves):
    found = graph.long_run_shares(spark.createDataFrame(entry, "state string, p double"),
                                  spark.createDataFrame(moves, "src string, dst string, p double"))
    return {r.state: r.share for r in found.collect()}


def test_long_run_shares_of_special_chains(spark):
    # Two pages that always alternate: the plain power never settles, the average is one half each.
    shares = _shares(spark, [("a", 1.0)], [("a", "b", 1.0), ("b", "a", 1.0)])
    assert abs(shares["a"] - 0.5) < 1e-12 and abs(shares["b"] - 0.5) < 1e-12
    # An absorbing page keeps its share.
    shares = _shares(spark, [("a", 1.0)], [("a", "a", 0.5), ("a", "c", 0.5)])
    assert abs(shares["c"] - 1.0) < 1e-9
    # Two pages that visitors hardly ever leave: the shares follow from the rates of leaving, 1 to 3.
    shares = _shares(spark, [("a", 1.0)], [("a", "a", 1 - 1e-6), ("a", "b", 1e-6), ("b", "b", 1 - 3e-6), ("b", "a", 3e-6)])
    assert abs(shares["a"] - 0.75) < 1e-6 and abs(shares["b"] - 0.25) < 1e-6


def test_page_steady_state_matches_cesaro_average(spark, tables_dir):
    rows = duck(tables_dir).sql("""
        WITH steps AS (
          SELECT CASE WHEN i > 1 THEN page_views[i - 1].page_type END AS f, page_views[i].page_type AS t
          FROM (SELECT page_views, generate_subscripts(page_views, 1) AS i FROM shop_sessions
                WHERE page_views IS NOT NULL))
        SELECT f, t, COUNT(*) FROM steps GROUP BY ALL""").fetchall()
    pages = sorted({t for _, t, _ in rows if t is not None} | {f for f, _, _ in rows if f is not None})
    idx = {x: i for i, x in enumerate(pages)}
    counts = np.zeros((len(pages), len(pages)))
    entry = np.zeros(len(pages))
    for f, t, n in rows:
        if f is None:
            entry[idx[t]] += n
        else:
            counts[idx[f], idx[t]] += n
    entry /= entry.sum()
    p = np.where(counts.sum(axis=1, keepdims=True) > 0, counts / np.maximum(counts.sum(axis=1, keepdims=True), 1),
                 np.eye(len(pages)))
    x, acc, steps = entry, np.zeros(len(pages)), 20000
    for _ in range(steps):
        x = x @ p
        acc += x
    expected = acc / steps
    got = {r.page_type: r.share for r in graphs.page_journey_steady_state(spark, tables_dir).collect()}
    assert set(got) == set(pages)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[k] - expected[idx[k]]) for k in pages) < 1e-3


def test_graph_queries_match_sql(spark, tables_dir):
    from helpers import assert_same
    assert_same(graphs.copurchase_product_groups(spark, tables_dir), tables_dir,
                graph.COPURCHASE_PRODUCT_GROUPS_SQL)
    assert_same(graphs.product_rank_copurchase(spark, tables_dir), tables_dir,
                graph.PRODUCT_RANK_COPURCHASE_SQL, places=9, rel_tol=1e-6)
    assert_same(graphs.page_journey_steady_state(spark, tables_dir), tables_dir,
                graph.PAGE_JOURNEY_STEADY_STATE_SQL, places=9, rel_tol=1e-6)
