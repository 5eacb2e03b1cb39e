"""Which visit an order came from, and which carts were bought."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.text import normalized_device
from shoplytics.operators.asof import with_latest

ORDER_LINK_COLUMNS = ["transaction_id", "user_id", "timestamp", "total", "session_id", "link"]


def attribute_orders_to_sessions(tx: DataFrame, sessions: DataFrame,
                                 within: datetime.timedelta = datetime.timedelta(days=7)) -> DataFrame:
    """Every order row with the session it came from.

    ``link`` is 'recorded' where the order names a known session.  Otherwise it is 'inferred', with the
    buyer's latest session that started at or before the order and at most ``within`` earlier (of
    several with the same start, the greatest id), or 'none'.
    """
    known = sessions.select(F.col("session_id").alias("known_id")).distinct()
    # Most orders name no session. Their join key is made up from the order, or they would all meet in one task.
    sought = F.coalesce("session_id", F.concat(F.lit("no session of "), "transaction_id"))
    orders = (tx.select("transaction_id", "user_id", "timestamp", "total", "session_id")
              .join(known, (sought == F.col("known_id")) & F.col("session_id").isNotNull(), "left"))
    recorded = orders.where("known_id IS NOT NULL").select(*ORDER_LINK_COLUMNS[:5], F.lit("recorded").alias("link"))
    visits = sessions.select("user_id", "start_time", "session_id")
    inferred = with_latest(orders.where("known_id IS NULL").select(*ORDER_LINK_COLUMNS[:4]), visits,
                           "user_id", "timestamp", "start_time", within, name="visit")
    return recorded.union(inferred.select(
        *ORDER_LINK_COLUMNS[:4], "visit.session_id",
        F.when(F.col("visit").isNotNull(), F.lit("inferred")).otherwise(F.lit("none"))))


def session_cart_to_order(sessions: DataFrame, tx: DataFrame,
                          within: datetime.timedelta = datetime.timedelta(days=1)) -> DataFrame:
    """Per device, the sessions with a cart, and those whose user ordered cart products within a day.

    ``ordered_sessions`` counts sessions with any cart product in one of the orders from their start to ``within``
    later, ``fully_ordered_sessions`` those where one order holds the whole cart.  Repeated rows count each.
    Equal carts of one moment are compared once.  Carts and orders meet by user, product and day,
    so only orders that hold a cart product are ever paired with a session.
    """
    carts = (sessions.where(F.size("cart_contents") > 0)
             .groupBy("user_id", "start_time", normalized_device("device_profile.type").alias("device"),
                      F.array_sort(F.map_keys("cart_contents")).alias("cart")).agg(F.count("*").alias("n")))
    days = F.sequence(F.to_date("start_time"), F.to_date(F.col("start_time") + F.lit(within)))
    wanted = (carts.where("user_id IS NOT NULL").select("user_id", "start_time", "device", "cart", F.explode(days).alias("day"))
              .select("*", F.explode("cart").alias("product_id")))
    bought = (tx.where("user_id IS NOT NULL AND timestamp IS NOT NULL")
              .select("user_id", "timestamp", F.array_sort(F.array_distinct("items.product_id")).alias("basket")).distinct()
              .select("*", F.to_date("timestamp").alias("day"), F.explode("basket").alias("product_id")))
    cart = ["user_id", "start_time", "device", "cart"]
    matched = (wanted.join(bought, ["user_id", "day", "product_id"])
               .where((F.col("timestamp") >= F.col("start_time")) & (F.col("timestamp") <= F.col("start_time") + F.lit(within)))
               .groupBy(*cart).agg(F.max(F.size(F.array_except("cart", "basket")) == 0).alias("whole")))
    # Carts without a user stay, as they match no order.
    found = carts.join(matched, cart, "left")
    ordered = F.coalesce(F.sum(F.when(F.col("whole").isNotNull(), F.col("n"))), F.lit(0))
    return (found.groupBy("device")
            .agg(F.sum("n").alias("cart_sessions"), ordered.alias("ordered_sessions"),
                 F.coalesce(F.sum(F.when(F.col("whole"), F.col("n"))), F.lit(0)).alias("fully_ordered_sessions"))
            .withColumn("order_rate", F.col("ordered_sessions") / F.col("cart_sessions")).orderBy("device"))


ATTRIBUTE_ORDERS_TO_SESSIONS_SQL = """
WITH o AS (SELECT row_number() OVER () AS rid, * FROM shop_transactions),
inferred AS (
  SELECT rid, MAX(struct_pack(a := s.start_time, b := s.session_id)).b AS session_id
  FROM o JOIN shop_sessions s ON o.user_id = s.user_id AND s.start_time <= o."timestamp"
    AND s.start_time >= o."timestamp" - INTERVAL 7 DAY
  GROUP BY rid)
SELECT transaction_id, user_id, "timestamp", total,
       CASE WHEN known THEN o.session_id ELSE i.session_id END AS session_id,
       CASE WHEN known THEN 'recorded' WHEN i.session_id IS NOT NULL THEN 'inferred' ELSE 'none' END AS link
FROM (SELECT *, session_id IS NOT NULL AND session_id IN (SELECT session_id FROM shop_sessions) AS known FROM o) o
LEFT JOIN inferred i USING (rid)
"""

SESSION_CART_TO_ORDER_SQL = """
WITH s AS (
  SELECT row_number() OVER () AS sid, user_id, start_time, map_keys(cart_contents) AS cart,
         COALESCE(NULLIF(lower(regexp_replace(device_profile.type, '^\\s+|\\s+$', '', 'g')), ''), 'unknown') AS device
  FROM shop_sessions WHERE cardinality(cart_contents) > 0),
o AS (SELECT user_id, "timestamp" AS t, [i.product_id for i in items] AS basket FROM shop_transactions),
m AS (SELECT sid, MAX(CAST(list_has_all(basket, cart) AS INT)) AS whole
      FROM s JOIN o ON s.user_id = o.user_id AND t >= start_time AND t <= start_time + INTERVAL 24 HOUR
      WHERE list_has_any(basket, cart) GROUP BY sid)
SELECT device, COUNT(*) AS cart_sessions, COUNT(whole) AS ordered_sessions,
       CAST(COALESCE(SUM(whole), 0) AS BIGINT) AS fully_ordered_sessions, COUNT(whole) / COUNT(*) AS order_rate
FROM s LEFT JOIN m USING (sid) GROUP BY device ORDER BY device
"""
