"""Who to remind of products left in a cart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def abandoned_cart_reminders(sessions: DataFrame, tx: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Products that registered users left in abandoned carts, have not bought since and can still buy.

    A session is abandoned if a copy of it says so and none says that it converted.  Carts and purchases are reduced
    to one row per user and product before they meet, so that an account with very many of them is no burden.
    """
    status = F.col("conversion_status")
    abandoned = (sessions.where(status.isin("abandoned", "converted")).groupBy("session_id")
                 .agg(F.max(status == "converted").alias("converted")).where("NOT converted").select("session_id"))
    left = (sessions.where("user_id IS NOT NULL AND size(cart_contents) > 0").join(abandoned, "session_id", "left_semi")
            .select("user_id", "start_time", F.explode(F.map_keys("cart_contents")).alias("product_id"))
            .groupBy("user_id", "product_id").agg(F.max("start_time").alias("carted_at")))
    bought = (tx.where("user_id IS NOT NULL AND timestamp IS NOT NULL")
              .select("user_id", "timestamp", F.explode("items.product_id").alias("product_id"))
              .groupBy("user_id", "product_id").agg(F.max("timestamp").alias("bought_at")))
    sellable = products.where("is_active AND current_stock > 0").select("product_id", "name", "base_price")
    return (left.join(bought, ["user_id", "product_id"], "left").where("bought_at IS NULL OR bought_at < carted_at")
            .join(users.select("user_id"), "user_id", "left_semi").join(sellable, "product_id")
            .select("user_id", "product_id", "carted_at", "name", "base_price"))


ABANDONED_CART_REMINDERS_SQL = """
WITH abandoned AS (
  SELECT session_id FROM shop_sessions GROUP BY 1
  HAVING bool_or(conversion_status = 'abandoned') AND NOT COALESCE(bool_or(conversion_status = 'converted'), FALSE)),
carted AS (
  SELECT user_id, unnest(map_keys(cart_contents)) AS product_id, start_time
  FROM shop_sessions WHERE session_id IN (FROM abandoned)),
dropped AS (SELECT user_id, product_id, MAX(start_time) AS carted_at FROM carted GROUP BY 1, 2),
bought AS (SELECT user_id, "timestamp" AS t, unnest(items).product_id AS product_id FROM shop_transactions)
SELECT user_id, product_id, carted_at, name, base_price FROM dropped d JOIN shop_products p USING (product_id)
WHERE is_active AND current_stock > 0 AND user_id IN (SELECT user_id FROM shop_users)
  AND NOT EXISTS (FROM bought b WHERE b.user_id = d.user_id AND b.product_id = d.product_id AND b.t >= d.carted_at)
"""
