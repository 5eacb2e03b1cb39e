"""Graph analyses over co-purchase pairs and page transitions.

The co-purchase graph is an edge list DataFrame; connected components and
PageRank run as iterative DataFrame jobs (join, aggregate, repeat).  Each
round's result is written to the session's shared folder and read back, so a
lost executor recomputes one round, not the whole loop, and every round is
planned from the real size of its input.  Only one convergence number per round
reaches the driver.

The page-journey chain is a table of transition probabilities.  Joining it with
itself doubles the number of steps it stands for, so its long-run shares take a
few rounds, however slowly visitors move between parts of the shop.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.operators.baskets import co_purchase_pairs
from shoplytics.operators.behavior import page_transitions
from shoplytics.session import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id reachable from it.

    ``edges`` has columns ``src`` and ``dst`` and must hold both directions
    of each undirected edge.  Each round takes the smallest label among a
    node's neighbours, passes it on to the node that the old label names (so
    a whole labelled group moves at once), and then jumps to the label's own
    label.  Long chains therefore settle in a few rounds, not one per link.
    Labels only ever fall, and the loop ends with the first round that
    changes none.  Returns ``node``, ``component``.
    """
    links = written(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct(), "links")
    labels = written(links.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node")), "labels")
    while True:
        neighbour_min = (links.join(labels.withColumnRenamed("node", "src"), "src")
                         .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("m")))
        seen = labels.join(neighbour_min, "node", "left").select(
            "node", "label", F.least("label", F.coalesce("m", "label")).alias("m"))
        passed_on = seen.groupBy(F.col("label").alias("node")).agg(F.min("m").alias("group_m"))
        stepped = written(seen.join(passed_on, "node", "left").select(
            "node", F.col("label").alias("old"), F.least("m", F.coalesce("group_m", "m")).alias("label")), "labels")
        parent = stepped.select(F.col("node").alias("label"), F.col("label").alias("parent"))
        jumped = written(stepped.join(parent, "label").select("node", "old", F.least("label", "parent").alias("label")),
                         "labels")
        settled = jumped.where(F.col("label") != F.col("old")).isEmpty()
        labels = jumped.select("node", "label")
        if settled:
            return labels.withColumnRenamed("label", "component")


def copurchase_product_groups(tx: DataFrame, min_count: int = 3) -> DataFrame:
    """Products joined by frequent co-purchase (pair count >= ``min_count``), as connected components.

    ``component_id`` is the smallest product id in the component and
    ``component_size`` its number of products.
    """
    edges = (co_purchase_pairs(tx).where(F.col("pair_count") >= min_count)
             .select(F.col("product_A").alias("src"), F.col("product_B").alias("dst")))
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "component")
            .select(F.col("node").alias("product_id"), F.col("component").alias("component_id"),
                    F.col("component_size").cast("long"))
            .orderBy("component_id", "product_id"))


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, rel_tol: float = 1e-7,
                      check_every: int = 4) -> DataFrame:
    """PageRank over a weighted directed graph where every node has an outgoing edge.

    rank(b) = (1 - d) / N + d x sum_a rank(a) x w(a, b) / W(a).  Iteration
    starts from the weighted out-degree share (the walk's stationary
    distribution without teleport on a symmetric graph).  Every
    ``check_every`` rounds the ranks are written and the change of the
    last round is measured; iteration stops once that change bounds the
    remaining error below ``rel_tol`` of the smallest possible rank.  Every
    round shrinks the error by ``damping`` at least, so the number of rounds
    that is always enough is known from the start.
    ``edges``: ``src``, ``dst``, ``weight``.  Returns ``node``, ``rank``.
    """
    spark = edges.sparkSession
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("W"))
    moves = written(edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("W")).alias("p")), "moves")
    nodes = written(moves.select(F.col("src").alias("node")).union(moves.select("dst")).distinct(), "nodes")
    total_weight = out_weight.agg(F.sum("W")).first()[0]
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    rank = written(nodes.join(out_weight.withColumnRenamed("src", "node"), "node", "left")
                   .select("node", (F.coalesce("W", F.lit(0)) / F.lit(float(total_weight))).alias("rank")), "ranks")
    # Error after a round is at most d / (1 - d) times that round's L1 change; ranks are at least (1 - d) / N.
    tolerance = rel_tol * (1 - damping) / n * (1 - damping) / damping

    def step(current: DataFrame) -> DataFrame:
        flow = (moves.join(current.withColumnRenamed("node", "src"), "src")
                .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
        return nodes.join(flow, "node", "left").select(
            "node", (F.lit((1 - damping) / n) + damping * F.coalesce("inflow", F.lit(0.0))).alias("rank"))

    enough = math.ceil(math.log(rel_tol * (1 - damping) / (2 * n)) / math.log(damping))
    for _ in range(0, enough, check_every):
        for _ in range(check_every - 1):
            rank = step(rank)
        before = written(rank, "ranks")
        rank = written(step(before), "ranks")
        change = rank.join(before.withColumnRenamed("rank", "old"), "node") \
            .agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
        if change <= tolerance:
            break
    return rank


def product_rank_copurchase(tx: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of products in the co-purchase graph weighted by pair counts."""
    edges = co_purchase_pairs(tx).select(F.col("product_A").alias("src"), F.col("product_B").alias("dst"),
                                         F.col("pair_count").cast("double").alias("weight"))
    return (weighted_pagerank(edges, damping)
            .select(F.col("node").alias("product_id"), "rank").orderBy(F.desc("rank"), "product_id"))


def long_run_shares(entry: DataFrame, moves: DataFrame) -> DataFrame:
    """Average share of time a Markov chain spends in each state, from an entry distribution.

    ``entry`` has ``state`` and ``p``, ``moves`` has ``src``, ``dst`` and ``p``; a state
    with no outgoing row keeps its share.  Returns ``state``, ``share``.  The
    average over all steps exists for every chain, periodic ones included, and
    is the limit of the lazy chain, which stays put half of the time.  Each
    round squares the lazy chain's step; the loop ends when that no longer
    changes the shares.
    """
    states = (entry.select("state").union(moves.select("src")).union(moves.select("dst"))).distinct()
    ends = states.join(moves.select(F.col("src").alias("state")), "state", "left_anti")
    steps = written(moves.select("src", "dst", F.col("p") / 2)
                    .union(states.select("state", "state", F.lit(0.5))).union(ends.select("state", "state", F.lit(0.5)))
                    .toDF("src", "dst", "p").groupBy("src", "dst").agg(F.sum("p").alias("p")), "steps")
    shares = entry.select("state", F.col("p").alias("share"))
    while True:
        before = shares
        shares = written(entry.select(F.col("state").alias("src"), F.col("p").alias("start")).join(steps, "src")
                         .groupBy(F.col("dst").alias("state"))
                         .agg(F.sum(F.col("start") * F.col("p")).alias("share")), "shares")
        change = (shares.join(before.withColumnRenamed("share", "old"), "state", "left")
                  .agg(F.max(F.abs(F.col("share") - F.coalesce("old", F.lit(0.0))))).first()[0])
        if change is None or change <= 1e-13:
            return shares
        twice = (steps.toDF("src", "via", "p").join(steps.toDF("via", "dst", "q"), "via")
                 .groupBy("src", "dst").agg(F.sum(F.col("p") * F.col("q")).alias("p")))
        # Rounding errors would double with every round if the rows did not add up to 1 again.
        total = twice.groupBy("src").agg(F.sum("p").alias("total"))
        steps = written(twice.join(total, "src").select("src", "dst", (F.col("p") / F.col("total")).alias("p")), "steps")


def page_journey_steady_state(sessions: DataFrame) -> DataFrame:
    """Long-run share of page types implied by the measured page transitions.

    Pages are wrapped in an array while they are states, so that a missing page type joins itself.
    """
    rows = written(page_transitions(sessions).select("from_page", "to_page", "probability"), "transitions")
    entry = rows.where("from_page IS NULL").select(F.array("to_page").alias("state"), F.col("probability").alias("p"))
    moves = rows.where("from_page IS NOT NULL").select(
        F.array("from_page").alias("src"), F.array("to_page").alias("dst"), F.col("probability").alias("p"))
    return (long_run_shares(entry, moves).select(F.col("state")[0].alias("page_type"), "share")
            .where("page_type IS NOT NULL").orderBy("page_type"))


CO_PURCHASE_EDGES_SQL = """
pairs AS (
  SELECT a.pid AS a, b.pid AS b, COUNT(*) AS n
  FROM (SELECT rid, unnest(items).product_id AS pid, generate_subscripts(items, 1) AS pos
        FROM (SELECT row_number() OVER () AS rid, items FROM shop_transactions)) a
  JOIN (SELECT rid, unnest(items).product_id AS pid, generate_subscripts(items, 1) AS pos
        FROM (SELECT row_number() OVER () AS rid, items FROM shop_transactions)) b
    ON a.rid = b.rid AND a.pos <> b.pos
  WHERE a.pid IS NOT NULL AND b.pid IS NOT NULL AND a.pid <> b.pid
  GROUP BY 1, 2)
"""

COPURCHASE_PRODUCT_GROUPS_SQL = """
WITH RECURSIVE """ + CO_PURCHASE_EDGES_SQL.strip() + """,
edges AS (SELECT a, b FROM pairs WHERE n >= 3),
reach(node, comp) AS (
  SELECT a, a FROM edges
  UNION
  SELECT e.b, r.comp FROM reach r JOIN edges e ON r.node = e.a),
labels AS (SELECT node, MIN(comp) AS component_id FROM reach GROUP BY node)
SELECT node AS product_id, component_id,
       CAST(COUNT(*) OVER (PARTITION BY component_id) AS BIGINT) AS component_size
FROM labels
"""

PRODUCT_RANK_COPURCHASE_SQL = """
WITH RECURSIVE """ + CO_PURCHASE_EDGES_SQL.strip() + """,
w AS (SELECT a, b, n / SUM(n) OVER (PARTITION BY a) AS p FROM pairs),
nodes AS (SELECT DISTINCT a AS node FROM pairs),
cnt AS (SELECT COUNT(*) AS k FROM nodes),
pr(it, node, rank) AS (
  SELECT 0, node, 1.0 / (SELECT k FROM cnt) FROM nodes
  UNION ALL
  SELECT pr.it + 1, w.b, 0.15 / (SELECT k FROM cnt) + 0.85 * SUM(pr.rank * w.p)
  FROM pr JOIN w ON pr.node = w.a WHERE pr.it < 300 GROUP BY pr.it, w.b)
SELECT node AS product_id, rank FROM pr WHERE it = 300
"""

PAGE_JOURNEY_STEADY_STATE_SQL = """
WITH RECURSIVE steps AS (
  SELECT CASE WHEN i > 1 THEN page_views[i - 1].page_type END AS f, page_views[i].page_type AS t
  FROM (SELECT page_views, generate_subscripts(page_views, 1) AS i FROM shop_sessions
        WHERE page_views IS NOT NULL)),
c AS (SELECT f, t, COUNT(*) AS n FROM steps GROUP BY ALL),
entry AS (SELECT t AS page, SUM(n) / SUM(SUM(n)) OVER () AS p FROM c WHERE f IS NULL GROUP BY t),
moves AS (SELECT f, t, n / SUM(n) OVER (PARTITION BY f) AS p FROM c WHERE f IS NOT NULL),
pages AS (SELECT f AS page FROM c WHERE f IS NOT NULL UNION SELECT t FROM c WHERE t IS NOT NULL),
chain AS (
  SELECT f, t, p FROM moves
  UNION ALL SELECT page, page, 1.0 FROM pages WHERE page NOT IN (SELECT f FROM moves)),
lazy AS (SELECT f, t, SUM(p) / 2 + CASE WHEN f = t THEN 0.5 ELSE 0 END AS p FROM chain GROUP BY f, t
         UNION ALL
         SELECT page, page, 0.5 FROM pages WHERE page NOT IN (SELECT f FROM chain WHERE f = t)),
walk(it, page, p) AS (
  SELECT 0, page, p FROM entry
  UNION ALL
  SELECT walk.it + 1, lazy.t, SUM(walk.p * lazy.p) FROM walk JOIN lazy ON walk.page = lazy.f
  WHERE walk.it < 4000 GROUP BY walk.it, lazy.t)
SELECT page AS page_type, p AS share FROM walk WHERE it = 4000 AND page IS NOT NULL
"""
