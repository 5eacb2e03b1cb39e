"""Approximate nearest neighbours by cosine, through a few random projections.

On unit vectors the largest cosine is the smallest distance.  ``PLACES`` projections on
normally distributed directions keep distances in the following sense: the squared projected
distance of two vectors, divided by their squared distance, follows the chi-square
distribution with ``PLACES`` degrees of freedom.

1. The projected vectors are dealt into the cells of a kd-tree.  Its cuts are medians of a
   sample of at most about ``SAMPLE`` vectors; every vector is in a cell.  Large cells
   are searched in several parts.
2. A query first looks through its own cell.  Cells are kd-trees themselves.  A query takes their leaves, and
   in them the vectors, from the nearest projections outwards, and computes true cosines.
3. It stops where the chi-square test holds: a vector nearer than the k-th found would, with
   probability ``SURE``, have had its projection nearer than those still to come.
4. The same test tells which other cells the query has to visit.

A vector that many rows have is searched, and asks, only once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from shoplytics.session import written
from shoplytics.sources.tables import read_table

# Number of projections; the closed form of the chi-square distribution below needs an even number.
PLACES = 8
SURE = 0.95
# Vectors whose medians cut the space into cells.
SAMPLE = 50_000
# Rows that a cell is meant to have, most cells, and rows that are searched together in one task.
CELL_ROWS, MOST_CELLS, PART_ROWS = 20_000, 1024, 50_000
# Query vectors that visit a part of a cell together.
LOT = 50_000
LEAF = 128


def chi_square_limit(sure: float, freedom: int = PLACES) -> float:
    """The value that a chi-square variable stays below with probability ``sure``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        below = 1 - math.exp(-x / 2) * sum((x / 2) ** j / math.factorial(j) for j in range(freedom // 2))
        low, high = (x, high) if below < sure else (low, x)
    return high


LIMIT = chi_square_limit(SURE)


def unit(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of length 1."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if not len(vectors):
        return np.zeros((0, 1))
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def projected(rows: np.ndarray) -> np.ndarray:
    return rows @ np.random.default_rng(1).standard_normal((rows.shape[1], PLACES))


class Tree:
    """A kd-tree of ``2**depth`` cells; each level cuts every cell at the median of its widest place."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth = depth
        self.place, self.cut = np.zeros(1 << depth, np.int64), np.zeros(1 << depth)
        self.low, self.high = np.full((2, 2 << depth, PLACES), -np.inf)
        self.high[:] = np.inf
        inside = {1: points}
        for node in range(1, 1 << depth):
            own = inside.pop(node)
            widest = int(np.ptp(own, axis=0).argmax()) if len(own) else 0
            cut = float(np.median(own[:, widest])) if len(own) else 0.0
            right = own[:, widest] >= cut
            inside[2 * node], inside[2 * node + 1] = own[~right], own[right]
            self.place[node], self.cut[node] = widest, cut
            for child in (2 * node, 2 * node + 1):
                self.low[child], self.high[child] = self.low[node], self.high[node]
            self.high[2 * node, widest] = self.low[2 * node + 1, widest] = cut
        self.low, self.high = self.low[1 << depth:], self.high[1 << depth:]

    def cells(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (points[np.arange(len(points)), self.place[node]] >= self.cut[node])
        return node - (1 << self.depth)

    def distances(self, point: np.ndarray) -> np.ndarray:
        """Squared distance from a point to every cell."""
        return (np.maximum(np.maximum(self.low - point, point - self.high), 0) ** 2).sum(axis=1)


def look(vectors: np.ndarray, first_ids: np.ndarray, queries: np.ndarray, reach: np.ndarray, k: int):
    """For each query the places and cosines of the ``k`` nearest vectors; ``reach``: squared distances known to suffice."""
    points, asked = projected(vectors), projected(queries)
    tree = Tree(points, max(0, math.ceil(math.log2(max(1, len(points)) / LEAF))))
    leaf = tree.cells(points)
    order = np.argsort(leaf, kind="stable")
    vectors, points, first_ids = vectors[order], points[order], first_ids[order]
    edges = np.searchsorted(leaf[order], np.arange((1 << tree.depth) + 1))
    for query, point, limit in zip(queries, asked, reach):
        away = tree.distances(point)
        nearest = np.argsort(away)
        best, cosines, seen = np.zeros(0, np.int64), np.zeros(0), 0
        while seen < len(nearest) and away[nearest[seen]] <= LIMIT * limit:
            # A few leaves at first, then more at a time.
            leaves = nearest[seen:seen + 4 + seen // 2]
            seen += len(leaves)
            rows = np.concatenate([np.arange(edges[c], edges[c + 1]) for c in leaves])
            rows = rows[((points[rows] - point) ** 2).sum(axis=1) <= LIMIT * limit]
            best, cosines = np.concatenate([best, rows]), np.concatenate([cosines, vectors[rows] @ query])
            if len(best) > k:
                close = np.flatnonzero(cosines >= np.partition(cosines, -k)[-k])
                close = close[np.lexsort((first_ids[best[close]], -cosines[close]))][:k]
                best, cosines = best[close], cosines[close]
            if len(best) == k:
                limit = min(limit, max(0.0, 2 - 2 * cosines.min()))
        yield order[best], cosines


def _look_through(k: int):
    def found(vectors: pa.Table, visits: pa.Table) -> pa.Table:
        askers, lists, scores = [], [], []
        if len(vectors) and len(visits):
            ids = vectors["ids"].combine_chunks()
            first = np.array([i[0].as_py() for i in ids], np.int64)
            results = look(unit(vectors["embedding"]), first, unit(visits["embedding"]), visits["reach"].to_numpy(), k)
            for asker, (best, cosines) in zip(visits["asker"].to_pylist(), results):
                askers += [asker] * len(best)
                lists.append(ids.take(pa.array(best)))
                scores.append(cosines)
        kind = pa.list_(pa.int64())
        return pa.table({"asker": pa.array(askers, pa.int64()),
                         "ids": pa.chunked_array([x.cast(kind) for x in lists], kind),
                         "score": pa.array(np.concatenate(scores) if scores else [], pa.float64())})

    return found


def _usable(rows: DataFrame) -> DataFrame:
    """Rows with an id and a vector that has a direction."""
    return (rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
            .where("vec_id IS NOT NULL AND exists(embedding, x -> x != 0)"
                   " AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest cosine to each row of ``queries``, other than itself.

    Both need an integer ``vec_id`` and ``embedding``, an array of numbers; other columns are not read.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine in double precision;
    equal cosines rank by ``vec_id``.  A query has fewer than ``k`` rows only where there are fewer vectors.
    Rows without an id take no part, nor do vectors that are null, zero, or hold a null or non-finite number,
    or whose length is not the most frequent one.  Each neighbour is found with a probability of about
    ``SURE`` or more.
    """
    lengths = _usable(vectors).groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = _usable(vectors).where(F.size("embedding") == (lengths.n if lengths else 0))
    asking = _usable(queries).where(F.size("embedding") == (lengths.n if lengths else 0))
    # The query itself may be among the nearest rows, so one more is looked for.
    same = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = written(usable.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
                       .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    total = distinct.count()
    share = min(1.0, SAMPLE / max(1, total))
    places = F.arrow_udf(lambda rows: pa.array(list(projected(unit(rows))), pa.list_(pa.float64())), ArrayType(DoubleType()))
    sample = distinct.where((F.xxhash64("ids") / F.lit(2.0 ** 64) + 0.5) < share).select(places("embedding").alias("p")).toArrow()
    depth = max(0, math.ceil(math.log2(min(MOST_CELLS, max(1, total / CELL_ROWS)))))
    tree = Tree(sample["p"].combine_chunks().flatten().to_numpy().reshape(-1, PLACES), depth)
    cell = F.arrow_udf(lambda rows: pa.array(tree.cells(projected(unit(rows))), pa.int32()), IntegerType())

    dealt = distinct.withColumn("cell", cell("embedding"))
    rows = dict(map(tuple, dealt.groupBy("cell").count().collect()))
    parts = F.array(*(F.lit(math.ceil(rows.get(c, 0) / PART_ROWS)) for c in range(1 << depth)))[F.col("cell")]
    askers = written(asking.groupBy("embedding").agg(F.min("vec_id").alias("asker")).withColumn("cell", cell("embedding")),
                     "queries")
    lots = max(1, math.ceil(askers.count() / LOT))
    dealt = (dealt.withColumn("part", F.pmod(F.xxhash64("ids"), parts))
             .withColumn("lot", F.explode(F.sequence(F.lit(0), F.lit(lots - 1)))))

    def visit(visits: DataFrame) -> DataFrame:
        """The nearest rows that each asker finds in the cells it visits."""
        there = (visits.withColumn("part", F.explode(F.expr("sequence(0L, n - 1L)")))
                 .withColumn("lot", F.pmod(F.xxhash64("asker"), F.lit(lots)).cast("int")))
        key = ["cell", "part", "lot"]
        found = (dealt.groupBy(*key).cogroup(there.groupBy(*key))
                 .applyInArrow(_look_through(k + 1), "asker bigint, ids array<bigint>, score double"))
        return found.select("asker", F.explode("ids").alias("vec_id"), "score")

    def first_rows(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("asker").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1).drop("n")

    near = written(first_rows(visit(askers.withColumn("reach", F.lit(5.0)).withColumn("n", parts).where("n > 0"))), "near")
    reached = near.groupBy("asker").agg(F.when(F.count("*") > k, 2 - 2 * F.min("score")).alias("reach"))
    onward = (askers.join(reached, "asker", "left").withColumn("reach", F.greatest(F.coalesce("reach", F.lit(5.0)), F.lit(0.0)))
              .withColumn("home", F.col("cell")))

    def cells_within(embeddings: pa.Array, reach: pa.Array) -> pa.Array:
        return pa.array([np.flatnonzero(tree.distances(p) <= LIMIT * r) for p, r in
                         zip(projected(unit(embeddings)), reach.to_numpy())], pa.list_(pa.int32()))

    within = F.arrow_udf(cells_within, ArrayType(IntegerType()))
    other = (onward.withColumn("cell", F.explode(within("embedding", "reach"))).where("cell != home")
             .withColumn("n", parts).where("n > 0"))
    all_near = near if depth == 0 else first_rows(near.union(visit(other)))
    answers = all_near.join(askers.select("asker", "embedding"), "asker").select("embedding", "vec_id", "score")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asking.withColumnRenamed("vec_id", "query_id").join(answers, "embedding").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector of the ``embeddings`` table."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
