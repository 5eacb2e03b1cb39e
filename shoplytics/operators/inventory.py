"""Catalog and stock rules: dataset summary, order re-pricing and stock allocation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.money import MONEY_SUM, round_half_up
from shoplytics.operators.flatten import line_items
from shoplytics.session import work_root


def dataset_summary(users: DataFrame, categories: DataFrame, products: DataFrame,
                    tx: DataFrame) -> DataFrame:
    """Row counts per entity and the total remaining stock, one row per metric."""
    def count_of(df: DataFrame, metric: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("long").alias("value")).select(F.lit(metric).alias("metric"), "value")

    stock = products.agg(F.coalesce(F.sum("current_stock"), F.lit(0)).cast("long").alias("value")) \
        .select(F.lit("remaining_stock").alias("metric"), "value")
    return (count_of(users, "users").unionByName(count_of(categories, "categories"))
            .unionByName(count_of(products, "products")).unionByName(count_of(tx, "transactions"))
            .unionByName(stock))


def price_orders(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Re-price orders from the catalog and reapply each order's discount rate.

    Lines of inactive products or products without a base price are dropped;
    a line's new subtotal is quantity x base price.  The order's rate is its
    given discount over its given subtotal in whole percent (half up; 0 when
    unknown); the new discount is the kept subtotal x rate / 100 to cents.
    Orders with no kept line vanish.  Each order row, repeats included, is
    priced separately: rows are tagged before unnesting and regrouped by tag
    in the same plan.
    """
    rate = F.when(F.col("discount").isNull() | F.col("subtotal").isNull() | (F.col("subtotal") == 0), F.lit(0)) \
        .otherwise(round_half_up(F.col("discount") * 100 / F.col("subtotal"), 0)).cast("int")
    tagged = (tx.select(F.monotonically_increasing_id().alias("_row"), "transaction_id", rate.alias("rate"), "items")
              .select("_row", "transaction_id", "rate", F.posexplode("items").alias("pos", "item")))
    sellable = (products.where(F.col("is_active") & F.col("base_price").isNotNull())
                .select("product_id", "base_price"))
    kept = tagged.join(sellable, F.col("item.product_id") == F.col("product_id"))
    per_order = (kept.groupBy("_row", "transaction_id", "rate")
                 .agg(F.count(F.lit(1)).cast("int").alias("line_count"),
                      F.sum(F.col("item.quantity") * F.col("base_price")).cast(MONEY_SUM).alias("subtotal")))
    discount = round_half_up(F.col("subtotal") * F.col("rate") / 100, 2).cast(MONEY_SUM)
    return per_order.select("transaction_id", "line_count", "rate", "subtotal", discount.alias("discount"),
                            (F.col("subtotal") - discount).cast(MONEY_SUM).alias("total"))


ALLOCATION_SCHEMA = ("transaction_id string, pos int, product_id string, quantity bigint, "
                     "accepted boolean, stock_after bigint")
EDGE_SCHEMA = "part int, product_id string, opening bigint, consumed bigint, table array<bigint>"


def request_order() -> list:
    """Product, then timestamp (nulls last), transaction id and line position."""
    return ["product_id", F.asc_nulls_last("timestamp"), "transaction_id", "pos"]


def transfer_table(opening: int, quantities: np.ndarray) -> tuple[np.ndarray, int]:
    """Remaining stock after a run of requests, for every starting stock.

    Returns ``(table, consumed)``: ``table[r]`` is the stock left from a start
    of ``r`` for ``r`` up to ``min(opening, consumed)``, and any larger start
    covers every request, leaving ``r - consumed`` (``consumed`` is the run's
    total requested quantity).  All starting values are simulated together;
    values that meet stay merged, so after the first few requests only a
    handful of distinct values remain and each further request costs little.
    """
    valid = quantities[quantities >= 0]
    consumed = int(valid.sum())
    top = min(opening, consumed)
    values = np.arange(top + 1, dtype=np.int64)
    index = np.arange(top + 1)
    for i, q in enumerate(valid):
        values = np.where(values >= q, values - q, values)
        if i % 32 == 31:
            values, back = np.unique(values, return_inverse=True)
            index = back[index]
    return values[index], consumed


def _apply(table: list, consumed: int, stock: int) -> int:
    return table[stock] if stock < len(table) else stock - consumed


def _quantities(pdf: pd.DataFrame) -> np.ndarray:
    """Request quantities, with null as a request nothing can satisfy."""
    return pdf["quantity"].fillna(-1).to_numpy(dtype=np.int64)


def _edge_tables(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For one partition of requests in request order: the transfer tables of its
    first and last product runs (the only runs that can continue in a
    neighbouring partition)."""
    part = None
    runs: list[list] = []  # [product, opening, [quantity arrays]] for the first and the current run
    for pdf in batches:
        if pdf.empty:
            continue
        part = int(pdf["_part"].iloc[0])
        products = pdf["product_id"].to_numpy()
        change = np.flatnonzero(products[1:] != products[:-1]) + 1
        starts = np.concatenate([[0], change])
        ends = np.concatenate([change, [len(pdf)]])
        quantities = _quantities(pdf)
        for a, b in zip(starts, ends):
            product = products[a]
            if runs and runs[-1][0] == product:
                runs[-1][2].append(quantities[a:b])
            else:
                if len(runs) == 2:
                    runs.pop()  # a middle run: it cannot reach another partition
                runs.append([product, int(pdf["opening"].iloc[a]), [quantities[a:b]]])
    rows = []
    for product, opening, qs in runs:
        table, consumed = transfer_table(opening, np.concatenate(qs))
        rows.append((part, product, opening, consumed, table.tolist()))
    yield pd.DataFrame(rows, columns=["part", "product_id", "opening", "consumed", "table"])


def _fold(starts: dict):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Walk one partition in request order, starting each product run from its
        known stock; only the current remaining stock is kept between rows."""
        current, remaining = None, 0
        for pdf in batches:
            if pdf.empty:
                continue
            part = int(pdf["_part"].iloc[0])
            products = pdf["product_id"].to_numpy()
            opening = pdf["opening"].to_numpy()
            qty = _quantities(pdf)
            accepted = np.zeros(len(pdf), dtype=bool)
            after = np.zeros(len(pdf), dtype=np.int64)
            for i in range(len(pdf)):
                if products[i] != current:
                    current = products[i]
                    remaining = starts.get((part, current), int(opening[i]))
                q = qty[i]
                if 0 <= q <= remaining:
                    remaining -= q
                    accepted[i] = True
                after[i] = remaining
            yield pd.DataFrame({"transaction_id": pdf["transaction_id"], "pos": pdf["pos"],
                                "product_id": pdf["product_id"], "quantity": pdf["quantity"],
                                "accepted": accepted, "stock_after": after})
    return fold


def allocate_stock(tx: DataFrame, products: DataFrame, partitions: int | None = None) -> DataFrame:
    """Take order lines in time order against product stock, whole lines only.

    Requests are ordered by timestamp (nulls last), transaction id and line
    position.  A request is accepted when its product is in the catalog and
    the remaining stock covers its quantity; a refused request uses no stock,
    so a later smaller one may pass.  Unknown or null products, and null
    quantities, are refused; unknown products get a null ``stock_after``.

    The fold is sequential per product, yet a promoted product may hold a
    large share of all lines, so its requests must not sit in one task.
    Requests are range-partitioned in request order (product first) and
    materialised with ``checkpoint()``: a hot product then spans several
    partitions.  Pass one computes, in parallel, the transfer table
    (remaining stock out for every stock in) of the first and last product
    run of each partition; the driver composes those few tables in partition
    order to find the stock each run starts with; pass two folds every
    partition in parallel from those starting values.  Only two tables per
    partition reach the driver, each at most ``opening stock + 1`` values.
    """
    spark = tx.sparkSession
    requests = line_items(tx).select("transaction_id", "pos", "product_id", "quantity", "timestamp")
    stock = products.select("product_id", F.coalesce("current_stock", F.lit(0)).cast("long").alias("opening"))
    joined = requests.join(stock, "product_id", "left")
    refused = (joined.where(F.col("opening").isNull())
               .select("transaction_id", "pos", "product_id", "quantity",
                       F.lit(False).alias("accepted"), F.lit(None).cast("long").alias("stock_after")))
    n = partitions or max(spark.sparkContext.defaultParallelism,
                          int(spark.conf.get("spark.sql.shuffle.partitions")))
    work_root(spark)
    ordered = (joined.where(F.col("opening").isNotNull())
               .repartitionByRange(n, *request_order()).sortWithinPartitions(*request_order())
               .select("transaction_id", "pos", "product_id", "quantity", "opening",
                       F.spark_partition_id().alias("_part"))
               .checkpoint())
    edges = ordered.mapInPandas(_edge_tables, EDGE_SCHEMA).collect()
    runs: dict[str, list] = {}
    for row in edges:
        if row.product_id is not None:
            runs.setdefault(row.product_id, []).append(row)
    starts = {}
    for product, parts in runs.items():
        if len(parts) < 2:
            continue
        remaining = parts[0].opening
        for row in sorted(parts, key=lambda r: r.part):
            starts[(row.part, product)] = remaining
            remaining = _apply(row.table, row.consumed, remaining)
    folded = ordered.mapInPandas(_fold(starts), ALLOCATION_SCHEMA)
    return folded.unionByName(refused)


def stock_after_orders(allocations: DataFrame, products: DataFrame) -> DataFrame:
    """Opening stock, accepted units, refused lines and closing stock per catalog product."""
    per_product = (allocations.where(F.col("product_id").isNotNull())
                   .groupBy("product_id")
                   .agg(F.coalesce(F.sum(F.when(F.col("accepted"), F.col("quantity"))), F.lit(0))
                        .cast("long").alias("accepted_units"),
                        F.count(F.when(~F.col("accepted"), 1)).cast("long").alias("refused_lines")))
    opening = F.coalesce("current_stock", F.lit(0)).cast("long")
    return (products.select("product_id", opening.alias("opening_stock"))
            .join(per_product, "product_id", "left")
            .select("product_id", "opening_stock",
                    F.coalesce("accepted_units", F.lit(0)).cast("long").alias("accepted_units"),
                    F.coalesce("refused_lines", F.lit(0)).cast("long").alias("refused_lines"),
                    (F.col("opening_stock") - F.coalesce("accepted_units", F.lit(0))).cast("long")
                    .alias("closing_stock")))


DATASET_SUMMARY_SQL = """
SELECT 'users' AS metric, CAST(COUNT(*) AS BIGINT) AS value FROM shop_users
UNION ALL SELECT 'categories', COUNT(*) FROM shop_categories
UNION ALL SELECT 'products', COUNT(*) FROM shop_products
UNION ALL SELECT 'transactions', COUNT(*) FROM shop_transactions
UNION ALL SELECT 'remaining_stock', CAST(COALESCE(SUM(current_stock), 0) AS BIGINT) FROM shop_products
"""

PRICE_ORDERS_SQL = """
WITH r AS (
  SELECT row_number() OVER () AS rid, transaction_id, items,
         CASE WHEN discount IS NULL OR subtotal IS NULL OR subtotal = 0 THEN 0
              ELSE CAST(ROUND(discount * 100 / subtotal) AS INTEGER) END AS rate
  FROM shop_transactions),
l AS (SELECT rid, transaction_id, rate, unnest(items) AS it FROM r),
k AS (SELECT l.rid, l.transaction_id, l.rate, COUNT(*) AS line_count,
             CAST(SUM(l.it.quantity * p.base_price) AS DECIMAL(28,2)) AS subtotal
      FROM l JOIN shop_products p ON l.it.product_id = p.product_id
      WHERE p.is_active AND p.base_price IS NOT NULL
      GROUP BY l.rid, l.transaction_id, l.rate)
SELECT transaction_id, CAST(line_count AS INTEGER) AS line_count, rate, subtotal,
       CAST(d AS DECIMAL(28,2)) AS discount, CAST(subtotal - d AS DECIMAL(28,2)) AS total
FROM (SELECT *, CAST((CAST(subtotal * 100 AS HUGEINT) * rate + 50) // 100 AS DECIMAL(28,0)) * 0.01 AS d FROM k)
"""
