"""Sales reports over order lines: best sellers, category revenue, weekly sales.

Every report reads order rows as delivered, repeats included.  Lines come from
``line_items``; joins to the catalog are equi-joins on ``product_id`` that
Catalyst may plan as broadcast joins when the catalog is small at runtime
(adaptive execution measures it), and as sort-merge joins with skew splitting
otherwise - a promoted product can hold a large share of all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.dates import week_ending
from shoplytics.functions.money import MONEY_SUM, money_sum
from shoplytics.operators.flatten import line_items
from shoplytics.sources.sql import sql_query


def _catalog_categories(products: DataFrame) -> DataFrame:
    return products.select("product_id", "category_id")


def _per_product(lines: DataFrame, keys: list[str], *aggs) -> DataFrame:
    """Aggregate lines per product (and ``keys``) before meeting the catalog.

    The join then sees at most one row per product and key instead of one per
    line, so a promoted product holding a large share of lines cannot skew it.
    """
    return lines.where(F.col("product_id").isNotNull()).groupBy("product_id", *keys).agg(*aggs)


def best_sellers(tx: DataFrame, k: int | None = 10) -> DataFrame:
    """Products ranked by units sold over all lines, with their line revenue.

    A null product id is a group of its own; ties go to the smaller product id.
    ``k=None`` returns every product.
    """
    ranked = (line_items(tx).groupBy("product_id")
              .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_sold"),
                   money_sum("subtotal").alias("revenue"))
              .orderBy(F.desc("total_sold"), F.asc_nulls_last("product_id")))
    return ranked.limit(k) if k is not None else ranked


def category_revenue(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Line subtotals (before order discounts) per product category, largest first.

    Lines whose product is null or not in the catalog drop out.
    """
    per_product = _per_product(line_items(tx), [], F.sum("subtotal").alias("subtotal"))
    return (per_product.join(_catalog_categories(products), "product_id").groupBy("category_id")
            .agg(money_sum("subtotal").alias("total_revenue"))
            .orderBy(F.desc("total_revenue"), F.asc_nulls_last("category_id")))


# The SQL report: every matched line adds its whole order total.
CATEGORY_ORDER_VALUE_SPARK_SQL = """
SELECT p.category_id, SUM(l.total) AS total_revenue
FROM (SELECT item.product_id AS product_id, SUM(t.total) AS total
      FROM {transactions} t LATERAL VIEW explode(t.items) exploded AS item
      WHERE item.product_id IS NOT NULL
      GROUP BY item.product_id) l
JOIN {products} p ON l.product_id = p.product_id
GROUP BY p.category_id
ORDER BY total_revenue DESC NULLS LAST, p.category_id ASC NULLS LAST
"""


def category_order_value(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Per category, the whole order total summed once per matched line.

    An order with three matched lines adds its total three times; this is the
    SQL report's definition and is kept as its own measure, distinct from
    ``category_revenue``.  Written as one SQL statement over the two tables;
    the statement sums per product before joining the catalog.
    """
    result = sql_query(tx.sparkSession, CATEGORY_ORDER_VALUE_SPARK_SQL,
                       transactions=tx, products=products)
    return result.select("category_id", F.col("total_revenue").cast(MONEY_SUM))


def weekly_sales(tx: DataFrame) -> DataFrame:
    """Order totals per Monday-to-Sunday week labelled by its Sunday.

    Every week from the first to the last one with orders appears; weeks
    without orders show 0.  The calendar is generated from the two end weeks,
    so it is as long as the time span, not the data.
    """
    weekly = (tx.where(F.col("timestamp").isNotNull())
              .groupBy(week_ending("timestamp").alias("week_end"))
              .agg(money_sum("total").alias("total_revenue")))
    calendar = (weekly.agg(F.min("week_end").alias("lo"), F.max("week_end").alias("hi"))
                .where(F.col("lo").isNotNull())
                .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_end")))
    return (calendar.join(weekly, "week_end", "left")
            .select("week_end", F.coalesce("total_revenue", F.lit(0).cast(MONEY_SUM))
                    .cast(MONEY_SUM).alias("total_revenue"))
            .orderBy("week_end"))


def cohort_revenue(tx: DataFrame, users: DataFrame) -> DataFrame:
    """Order totals by the buyer's registration year and month.

    Orders of null or unknown users drop out (inner join); a null
    registration date forms one group.  Orders are summed per user before
    the join, so the join sees one row per buyer however many orders a
    single account holds.
    """
    reg = users.select("user_id", F.year("registration_date").alias("reg_year"),
                       F.month("registration_date").alias("reg_month"))
    per_user = (tx.where(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.sum("total").alias("total")))
    return (per_user.join(reg, "user_id")
            .groupBy("reg_year", "reg_month")
            .agg(F.sum("total").cast(MONEY_SUM).alias("total_revenue"))
            .orderBy(F.asc_nulls_first("reg_year"), F.asc_nulls_first("reg_month")))


def category_seasonality(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Line revenue per category and calendar month, against the category's mean month.

    ``seasonal_index`` is revenue divided by the mean revenue of the category
    over its months present; null when that mean is 0.  The window runs over
    at most twelve aggregated rows per category.
    """
    lines = line_items(tx.where(F.col("timestamp").isNotNull())).withColumn("month", F.month("timestamp"))
    per_product = _per_product(lines, ["month"], F.sum("subtotal").alias("subtotal"))
    monthly = (per_product.join(_catalog_categories(products), "product_id")
               .groupBy("category_id", "month").agg(money_sum("subtotal").alias("revenue")))
    mean = F.avg(F.col("revenue").cast("double")).over(Window.partitionBy("category_id"))
    return (monthly.withColumn("_mean", mean)
            .select("category_id", F.col("month").cast("int"), "revenue",
                    F.when(F.col("_mean") != 0, F.col("revenue").cast("double") / F.col("_mean"))
                    .alias("seasonal_index"))
            .orderBy(F.asc_nulls_last("category_id"), "month"))


def category_best_sellers(tx: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The top ``k`` products by units within each category, ties by product id.

    Spark turns the rank filter into a per-task group limit, so each task
    sends at most ``k`` rows per category to the final ranking.
    """
    per_product = (_per_product(line_items(tx), [],
                                F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
                                money_sum("subtotal").alias("revenue"))
                   .join(_catalog_categories(products), "product_id"))
    order = Window.partitionBy("category_id").orderBy(F.desc("units"), F.asc("product_id"))
    return (per_product.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select("category_id", "rank", "product_id", "units", "revenue")
            .orderBy(F.asc_nulls_last("category_id"), "rank"))


def category_margin_estimate(tx: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Line revenue per category times the mean profit margin of its subcategories.

    Products do not say which subcategory they belong to, so each subcategory weighs the same.  The margin is null
    for a category without any.
    """
    margins = (categories.select("category_id", F.explode("subcategories.profit_margin").alias("margin"))
               .groupBy("category_id").agg(F.avg(F.col("margin").cast("double")).alias("mean_margin")))
    return (category_revenue(tx, products).join(margins, "category_id", "left")
            .select("category_id", F.col("total_revenue").alias("revenue"), "mean_margin",
                    (F.col("total_revenue").cast("double") * F.col("mean_margin")).alias("estimated_margin"))
            .orderBy(F.desc_nulls_last("estimated_margin"), F.asc_nulls_last("category_id")))


CATEGORY_MARGIN_ESTIMATE_SQL = """
WITH r AS (SELECT p.category_id, CAST(COALESCE(SUM(l.it.subtotal), 0) AS DECIMAL(28,2)) AS revenue
           FROM (SELECT unnest(items) AS it FROM shop_transactions) l JOIN shop_products p ON l.it.product_id = p.product_id
           GROUP BY 1),
m AS (SELECT category_id, AVG(CAST(s.profit_margin AS DOUBLE)) AS mean_margin
      FROM (SELECT category_id, unnest(subcategories) AS s FROM shop_categories) GROUP BY 1)
SELECT category_id, revenue, mean_margin, CAST(revenue AS DOUBLE) * mean_margin AS estimated_margin FROM r LEFT JOIN m USING (category_id)
"""

BEST_SELLERS_SQL = """
SELECT it.product_id AS product_id, CAST(COALESCE(SUM(it.quantity), 0) AS BIGINT) AS total_sold,
       CAST(COALESCE(SUM(it.subtotal), 0) AS DECIMAL(28,2)) AS revenue
FROM (SELECT unnest(items) AS it FROM shop_transactions)
GROUP BY it.product_id
ORDER BY total_sold DESC, product_id ASC NULLS LAST
LIMIT 10
"""

CATEGORY_REVENUE_SQL = """
SELECT p.category_id, CAST(COALESCE(SUM(l.it.subtotal), 0) AS DECIMAL(28,2)) AS total_revenue
FROM (SELECT unnest(items) AS it FROM shop_transactions) l
JOIN shop_products p ON l.it.product_id = p.product_id
GROUP BY p.category_id
ORDER BY total_revenue DESC, p.category_id ASC NULLS LAST
"""

CATEGORY_ORDER_VALUE_SQL = """
SELECT p.category_id, CAST(SUM(l.total) AS DECIMAL(28,2)) AS total_revenue
FROM (SELECT total, unnest(items) AS it FROM shop_transactions) l
JOIN shop_products p ON l.it.product_id = p.product_id
GROUP BY p.category_id
ORDER BY total_revenue DESC NULLS LAST, p.category_id ASC NULLS LAST
"""

WEEKLY_SALES_SQL = """
WITH w AS (
  SELECT CAST(date_trunc('week', CAST("timestamp" AS DATE)) + INTERVAL 6 DAY AS DATE) AS week_end,
         SUM(total) AS revenue
  FROM shop_transactions WHERE "timestamp" IS NOT NULL GROUP BY 1),
cal AS (
  SELECT CAST(unnest(generate_series(MIN(week_end), MAX(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end
  FROM w HAVING MIN(week_end) IS NOT NULL)
SELECT cal.week_end, CAST(COALESCE(w.revenue, 0) AS DECIMAL(28,2)) AS total_revenue
FROM cal LEFT JOIN w USING (week_end)
ORDER BY cal.week_end
"""

COHORT_REVENUE_SQL = """
SELECT CAST(year(u.registration_date) AS INTEGER) AS reg_year,
       CAST(month(u.registration_date) AS INTEGER) AS reg_month,
       CAST(SUM(t.total) AS DECIMAL(28,2)) AS total_revenue
FROM shop_transactions t JOIN shop_users u ON t.user_id = u.user_id
GROUP BY 1, 2
ORDER BY 1 ASC NULLS FIRST, 2 ASC NULLS FIRST
"""

CATEGORY_SEASONALITY_SQL = """
WITH m AS (
  SELECT p.category_id, CAST(month(l."timestamp") AS INTEGER) AS month,
         CAST(COALESCE(SUM(l.it.subtotal), 0) AS DECIMAL(28,2)) AS revenue
  FROM (SELECT "timestamp", unnest(items) AS it FROM shop_transactions WHERE "timestamp" IS NOT NULL) l
  JOIN shop_products p ON l.it.product_id = p.product_id
  GROUP BY 1, 2)
SELECT category_id, month, revenue,
       CASE WHEN AVG(CAST(revenue AS DOUBLE)) OVER (PARTITION BY category_id) <> 0
            THEN CAST(revenue AS DOUBLE) / AVG(CAST(revenue AS DOUBLE)) OVER (PARTITION BY category_id)
       END AS seasonal_index
FROM m
ORDER BY category_id ASC NULLS LAST, month
"""

CATEGORY_BEST_SELLERS_SQL = """
WITH per AS (
  SELECT p.category_id, l.it.product_id AS product_id,
         CAST(COALESCE(SUM(l.it.quantity), 0) AS BIGINT) AS units,
         CAST(COALESCE(SUM(l.it.subtotal), 0) AS DECIMAL(28,2)) AS revenue
  FROM (SELECT unnest(items) AS it FROM shop_transactions) l
  JOIN shop_products p ON l.it.product_id = p.product_id
  GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category_id ORDER BY units DESC, product_id) AS INTEGER) AS rank
      FROM per)
SELECT category_id, rank, product_id, units, revenue FROM r WHERE rank <= 3
ORDER BY category_id ASC NULLS LAST, rank
"""
