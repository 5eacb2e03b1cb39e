"""Sales by price period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.money import money_sum
from shoplytics.operators.flatten import line_items


def price_periods(products: DataFrame) -> DataFrame:
    """Each product with ``periods``, its price history as an array of ``valid_from``, ``valid_to`` and ``price`` by time.

    Entries without a date open no period; of several with one date the last in the history counts.
    """
    dated = F.expr("""transform(price_history, (h, i) -> struct(h.date AS valid_from, i AS place, h.price AS price))""")
    ordered = F.array_sort(F.filter(dated, lambda h: h["valid_from"].isNotNull()))
    return (products.select("product_id", ordered.alias("h"))
            .withColumn("h", F.expr("filter(h, (x, i) -> i + 1 = size(h) OR h[i + 1].valid_from > x.valid_from)"))
            .select("product_id", F.expr("""transform(h, (x, i) -> struct(
                x.valid_from AS valid_from, get(h, i + 1).valid_from AS valid_to, x.price AS price))""").alias("periods")))


def price_period_sales(products: DataFrame, tx: DataFrame) -> DataFrame:
    """Units and revenue of each product in each period of its price history, 0 where nothing was sold.

    A line is joined to its product alone and finds its period in the product's own array, so lines never meet
    the periods they do not belong to.  Lines before the first period or without a known product or time drop out.
    """
    periods = price_periods(products)
    lines = line_items(tx).where("timestamp IS NOT NULL").select("product_id", "timestamp", "quantity", "subtotal")
    started = F.size(F.filter("starts", lambda start: start <= F.col("timestamp")))
    sold = (lines.join(periods.select("product_id", F.col("periods.valid_from").alias("starts")), "product_id")
            .withColumn("period", started - 1).where("period >= 0")
            .groupBy("product_id", "period")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"), money_sum("subtotal").alias("revenue")))
    return (periods.select("product_id", F.posexplode("periods").alias("period", "p"))
            .join(sold, ["product_id", "period"], "left")
            .select("product_id", "p.valid_from", "p.valid_to", "p.price", F.coalesce("units", F.lit(0)).alias("units"),
                    F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue")))


PRICE_PERIOD_SALES_SQL = """
WITH h AS (SELECT product_id, unnest(price_history) AS h, generate_subscripts(price_history, 1) AS i FROM shop_products),
p AS (SELECT product_id, h.date AS valid_from, arg_max(struct_pack(p := h.price), i).p AS price
      FROM h WHERE h.date IS NOT NULL GROUP BY 1, 2),
periods AS (SELECT product_id, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to, price
            FROM p),
lines AS (SELECT "timestamp" AS t, unnest(items) AS l FROM shop_transactions)
SELECT p.product_id, valid_from, valid_to, price, CAST(COALESCE(SUM(l.quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(l.subtotal), 0) AS DECIMAL(28,2)) AS revenue
FROM periods p LEFT JOIN lines ON l.product_id = p.product_id AND t >= valid_from AND (valid_to IS NULL OR t < valid_to)
GROUP BY ALL
"""
