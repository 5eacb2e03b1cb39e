"""When products run out of stock at their recent rate of sale."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stock_cover(products: DataFrame, tx: DataFrame, within: datetime.timedelta = datetime.timedelta(days=30),
                lead_days: float = 14) -> DataFrame:
    """Per product: ``stock``, ``units_sold`` lately, for how many days the stock lasts, and whether to ``reorder``.

    Units count in the orders of the last ``within`` before the latest order, whose time is looked up first, so that
    the scan can leave out older orders.  ``days_left`` is null for products that did not sell.  Active products that
    last less than ``lead_days`` are to be reordered.
    """
    latest = tx.agg(F.max("timestamp")).first()[0]
    recent = tx.where(F.col("timestamp") > F.lit(latest - within)) if latest else tx.limit(0)
    sold = (recent.select(F.explode("items").alias("item")).where("item.product_id IS NOT NULL")
            .groupBy(F.col("item.product_id").alias("product_id")).agg(F.sum("item.quantity").alias("units_sold")))
    days = within / datetime.timedelta(days=1)
    days_left = F.when(F.col("units_sold") > 0, F.col("stock") * F.lit(float(days)) / F.col("units_sold"))
    return (products.select("product_id", F.coalesce("current_stock", F.lit(0)).cast("bigint").alias("stock"), "is_active")
            .join(sold, "product_id", "left")
            .withColumn("units_sold", F.coalesce("units_sold", F.lit(0)).cast("bigint"))
            .withColumn("days_left", days_left)
            .select("product_id", "stock", "units_sold", "days_left",
                    F.coalesce(F.col("is_active") & (F.col("days_left") < lead_days), F.lit(False)).alias("reorder")))


STOCK_COVER_SQL = """
WITH sold AS (
  SELECT l.product_id AS product_id, SUM(l.quantity) AS units
  FROM (SELECT unnest(items) AS l FROM shop_transactions
        WHERE "timestamp" > (SELECT MAX("timestamp") FROM shop_transactions) - INTERVAL 30 DAY)
  GROUP BY 1)
SELECT p.product_id, COALESCE(current_stock, 0) AS stock, CAST(COALESCE(units, 0) AS BIGINT) AS units_sold,
       CASE WHEN units > 0 THEN COALESCE(current_stock, 0) * 30.0::DOUBLE / units END AS days_left,
       COALESCE(is_active AND units > 0 AND COALESCE(current_stock, 0) * 30.0::DOUBLE / units < 14, FALSE) AS reorder
FROM shop_products p LEFT JOIN sold USING (product_id)
"""
