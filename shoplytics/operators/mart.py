"""The sales mart: clean order lines for reporting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.money import MONEY_SUM, money_sum
from shoplytics.operators.dedup import status_rank


def settled_orders(tx: DataFrame) -> DataFrame:
    """One row per ``transaction_id``: ``order``, its current copy, and ``conflicting``.

    The copies with the most advanced status count.  If they differ in any column, the order is conflicting.
    Only the least and the greatest of them are kept while grouping, so an order sent very often is no burden.
    """
    copy = F.struct(*(F.col(c) for c in tx.columns))
    return (tx.select("transaction_id", status_rank().alias("rank"), copy.alias("copy")).groupBy("transaction_id")
            .agg(F.max(F.struct("rank", "copy")).alias("last"), F.min(F.struct(-F.col("rank"), "copy")).alias("first"))
            .select("transaction_id", F.col("last.copy").alias("order"),
                    (~F.col("last.copy").eqNullSafe(F.col("first.copy"))).alias("conflicting")))


def conflicting_copies(tx: DataFrame, settled: DataFrame) -> DataFrame:
    """Every row of ``tx`` whose order is conflicting."""
    return tx.join(settled.where("conflicting").select("transaction_id"), "transaction_id", "left_semi")


def sales_facts(settled: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """One row per line of every settled order, with its share of the order's discount, buyer country and category.

    What the lines up to one have received is the discount times their part of the order, rounded half away from
    zero to cents.  A line's share is the difference to the line before, so that the shares add up to the discount.
    """
    lines = (settled.where("NOT conflicting")
             .select("order.transaction_id", "order.user_id", F.to_date("order.timestamp").alias("order_day"), "order.discount",
                     F.posexplode("order.items").alias("pos", "item"))
             .withColumn("gross", F.coalesce(F.col("item.subtotal"), F.lit(0)).cast(MONEY_SUM)))
    order = Window.partitionBy("transaction_id")
    sums = lines.withColumns({
        "whole": F.sum("gross").over(order),
        "running": F.sum("gross").over(order.orderBy("pos").rowsBetween(Window.unboundedPreceding, 0))})
    return (sums.withColumn("discount", _received("running") - _received("running - gross"))
            .join(users.select("user_id", F.col("geo_data.country").alias("country")), "user_id", "left")
            .withColumn("product_id", F.col("item.product_id"))
            .join(products.select("product_id", "category_id"), "product_id", "left")
            .select("transaction_id", F.col("pos").cast("int").alias("pos"), "order_day", "user_id", "country", "product_id",
                    "category_id", "item.quantity", "gross", F.col("discount").cast(MONEY_SUM).alias("discount"),
                    (F.col("gross") - F.col("discount")).cast(MONEY_SUM).alias("net")))


def _received(part: str) -> Column:
    """The discount on ``part`` of an order's ``whole``; worked out in whole cents, as decimal quotients lose digits."""
    product = f"(cast(({part}) * 100 AS decimal(20,0)) * cast(discount * 100 AS decimal(17,0)))"
    whole = "cast(whole * 100 AS decimal(20,0))"
    return F.expr(f"""if(discount IS NULL OR whole = 0, 0, cast(sign({product}) * sign(whole) AS decimal(1,0)) * cast(
        (2 * abs({product}) + abs({whole})) div (2 * abs({whole})) AS decimal(20,0)) / 100)""").cast(MONEY_SUM)


def sales_cube(facts: DataFrame) -> DataFrame:
    """Orders, buyers, units and revenue of the mart's lines by month, country and category, with all subtotals.

    ``grouped_by`` names the dimensions that a row is for; the others are null.  No distinct counts are needed: an order has
    one month and buyer, and a buyer one country.  So lines are summed per order, orders per buyer, and buyers are
    counted last, each from rows that the step before has already reduced.
    """
    sums = [F.sum(c).alias(c) for c in ("units", "revenue")]
    parts = (facts.groupBy("transaction_id", "user_id", F.trunc("order_day", "month").alias("month"), "country", "category_id")
             .agg(F.sum("quantity").alias("units"), F.sum("net").alias("revenue")))
    # An order counts in each of its categories, but once where categories are added up.
    first = F.row_number().over(Window.partitionBy("transaction_id").orderBy("category_id")) == 1
    buyers = (parts.withColumn("whole", first.cast("int")).groupBy("user_id", "month", "country", "category_id")
              .agg(F.count("*").alias("in_category"), F.sum("whole").alias("whole"), *sums))
    kept = F.array(*(F.struct(F.lit(m).alias("by_month"), F.lit(c).alias("by_category")) for m in (True, False) for c in (True, False)))
    per_buyer = (buyers.select("*", F.inline(kept))
                 .groupBy("user_id", "country", "by_month", "by_category", F.when(F.col("by_month"), F.col("month")).alias("month"),
                          F.when(F.col("by_category"), F.col("category_id")).alias("category_id"))
                 .agg(F.sum(F.when(F.col("by_category"), F.col("in_category")).otherwise(F.col("whole"))).alias("orders"), *sums))
    grouped_by = F.concat_ws(",", F.when(F.col("by_month"), F.lit("month")), F.when(F.col("by_country"), F.lit("country")),
                             F.when(F.col("by_category"), F.lit("category_id")))
    return (per_buyer.withColumn("by_country", F.explode(F.array(F.lit(True), F.lit(False))))
            .groupBy(grouped_by.alias("grouped_by"), "month", F.when(F.col("by_country"), F.col("country")).alias("country"), "category_id")
            .agg(F.sum("orders").alias("orders"), F.count("user_id").alias("buyers"),
                 F.coalesce(F.sum("units"), F.lit(0)).alias("units"), money_sum("revenue").alias("revenue")))


BUILD_SALES_MART_SQL = """
WITH ranked AS (
  SELECT DISTINCT *, CASE status WHEN 'delivered' THEN 3 WHEN 'shipped' THEN 2 WHEN 'processing' THEN 1
                     ELSE CASE WHEN status IS NULL THEN -1 ELSE 0 END END AS rank FROM shop_transactions),
last AS (SELECT * FROM ranked QUALIFY rank = MAX(rank) OVER (PARTITION BY transaction_id)),
orders AS (SELECT * FROM last QUALIFY COUNT(*) OVER (PARTITION BY transaction_id) = 1),
lines AS (SELECT transaction_id, user_id, "timestamp", discount AS d, unnest(items) AS l, generate_subscripts(items, 1) - 1 AS pos
          FROM orders),
cents AS (
  SELECT *, CAST(COALESCE(l.subtotal, 0) * 100 AS HUGEINT) AS g, CAST(COALESCE(d, 0) * 100 AS HUGEINT) AS dc FROM lines),
sums AS (
  SELECT *, CAST(SUM(g) OVER (PARTITION BY transaction_id) AS HUGEINT) AS w,
         CAST(SUM(g) OVER (PARTITION BY transaction_id ORDER BY pos) AS HUGEINT) AS r FROM cents),
shares AS (
  SELECT *, CASE WHEN w = 0 THEN 0 ELSE sign(r * dc) * sign(w) * ((2 * abs(r * dc) + abs(w)) // (2 * abs(w)))
                 - sign((r - g) * dc) * sign(w) * ((2 * abs((r - g) * dc) + abs(w)) // (2 * abs(w))) END AS s FROM sums)
SELECT transaction_id, CAST(pos AS INT) AS pos, CAST("timestamp" AS DATE) AS order_day, s.user_id, u.geo_data.country AS country,
       l.product_id AS product_id, p.category_id, l.quantity AS quantity, CAST(g / 100 AS DECIMAL(28,2)) AS gross,
       CAST(s / 100 AS DECIMAL(28,2)) AS discount, CAST((g - s) / 100 AS DECIMAL(28,2)) AS net
FROM shares s LEFT JOIN shop_users u ON u.user_id = s.user_id LEFT JOIN shop_products p ON p.product_id = l.product_id
"""

SALES_CUBE_SQL = f"""
WITH mart AS ({BUILD_SALES_MART_SQL}),
lines AS (SELECT *, CAST(date_trunc('month', order_day) AS DATE) AS month FROM mart)
SELECT concat_ws(',', CASE WHEN GROUPING(month) = 0 THEN 'month' END, CASE WHEN GROUPING(country) = 0 THEN 'country' END,
                 CASE WHEN GROUPING(category_id) = 0 THEN 'category_id' END) AS grouped_by, month, country, category_id,
       COUNT(DISTINCT transaction_id) AS orders, COUNT(DISTINCT user_id) AS buyers,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units, CAST(COALESCE(SUM(net), 0) AS DECIMAL(28,2)) AS revenue
FROM lines GROUP BY CUBE (month, country, category_id) HAVING COUNT(*) > 0
"""
