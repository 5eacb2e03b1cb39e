"""Products bought together.

Pairs are generated inside each order's ``items`` array with higher-order
array functions, so no self-join of lines (and no shuffle of line pairs by
order) is needed; the only shuffle is the final count per pair, which Spark
pre-aggregates map-side.  Work per order grows with the square of its line
count, as the definition requires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def basket_pairs(tx: DataFrame) -> DataFrame:
    """Every ordered pair of lines of one order row with two different non-null products."""
    ids = F.transform("items", lambda it: it["product_id"])
    pairs = F.flatten(F.transform(
        ids, lambda a: F.transform(F.filter(ids, lambda b: a != b),
                                   lambda b: F.struct(a.alias("product_A"), b.alias("product_B")))))
    return tx.where(F.size("items") > 1).select("transaction_id", F.inline(pairs))


def co_purchase_pairs(tx: DataFrame) -> DataFrame:
    """Count of ordered product pairs bought on different lines of the same order.

    A product on two lines pairs twice with each other line; lines of the same
    product never pair.  Counts are symmetric: (a, b) equals (b, a).
    """
    return (basket_pairs(tx).groupBy("product_A", "product_B")
            .agg(F.count(F.lit(1)).alias("pair_count")))


CO_PURCHASE_PAIRS_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, items FROM shop_transactions),
l AS (SELECT rid, unnest(items).product_id AS pid, generate_subscripts(items, 1) AS pos FROM r)
SELECT a.pid AS product_A, b.pid AS product_B, CAST(COUNT(*) AS BIGINT) AS pair_count
FROM l a JOIN l b ON a.rid = b.rid AND a.pos <> b.pos
WHERE a.pid IS NOT NULL AND b.pid IS NOT NULL AND a.pid <> b.pid
GROUP BY 1, 2
"""
