"""Joins between orders, lines, users, products and categories.

The catalog, category and user tables are dimension tables: Catalyst and
adaptive execution broadcast them when their measured size is small and fall
back to shuffled sort-merge joins (with skew splitting) when not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.operators.flatten import line_items

ORDER_STRUCT = "array<struct<transaction_id:string,timestamp:timestamp_ntz,total:decimal(18,2),status:string>>"


def sellable_products(products: DataFrame) -> DataFrame:
    """Active products with stock above zero (a null in either makes it unsellable)."""
    return (products.where(F.col("is_active") & (F.col("current_stock") > 0))
            .select("product_id", "name", "category_id", "base_price", "current_stock"))


def products_with_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Each product with its category's name and subcategory count (null when absent)."""
    cats = categories.select("category_id", F.col("name").alias("category_name"),
                             F.size("subcategories").cast("int").alias("subcategory_count"))
    return products.select("product_id", "category_id").join(cats, "category_id", "left") \
        .select("product_id", "category_id", "category_name", "subcategory_count")


def order_lines_with_products(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines whose product is in the catalog, with the product's attributes."""
    catalog = products.select("product_id", "category_id", "base_price", "is_active")
    return (line_items(tx).join(catalog, "product_id")
            .select("transaction_id", "pos", "product_id", "quantity", "subtotal", "total",
                    "category_id", "base_price", "is_active"))


def orders_with_users(tx: DataFrame, users: DataFrame) -> DataFrame:
    """Orders of registered users with the buyer's registration date and country."""
    buyers = users.select("user_id", "registration_date", F.col("geo_data.country").alias("country"))
    return (tx.select("transaction_id", "user_id", "timestamp", "total", "status")
            .join(buyers, "user_id")
            .select("transaction_id", "user_id", "timestamp", "total", "status",
                    "registration_date", "country"))


def users_with_orders(users: DataFrame, tx: DataFrame) -> DataFrame:
    """Each registered user with their orders embedded as an array (document style).

    Orders are grouped per user before the join; the array is empty, never
    null, for users without orders.  A user's array holds all of that user's
    order rows, so its size is bounded by the user's orders.
    """
    grouped = (tx.where(F.col("user_id").isNotNull())
               .groupBy("user_id")
               .agg(F.collect_list(F.struct("transaction_id", "timestamp", "total", "status")).alias("orders")))
    orders = F.coalesce(F.col("orders"), F.array().cast(ORDER_STRUCT))
    return (users.select("user_id").join(grouped, "user_id", "left")
            .select("user_id", F.size(orders).cast("int").alias("order_count"), orders.alias("orders")))


SELLABLE_PRODUCTS_SQL = """
SELECT product_id, name, category_id, base_price, current_stock FROM shop_products
WHERE is_active AND current_stock > 0
"""

PRODUCTS_WITH_CATEGORY_SQL = """
SELECT p.product_id, p.category_id, c.name AS category_name,
       CAST(len(c.subcategories) AS INTEGER) AS subcategory_count
FROM shop_products p LEFT JOIN shop_categories c ON p.category_id = c.category_id
"""

ORDER_LINES_WITH_PRODUCTS_SQL = """
SELECT l.transaction_id, l.pos, l.it.product_id AS product_id, l.it.quantity AS quantity,
       l.it.subtotal AS subtotal, l.total, p.category_id, p.base_price, p.is_active
FROM (SELECT transaction_id, total, unnest(items) AS it,
             CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS pos FROM shop_transactions) l
JOIN shop_products p ON l.it.product_id = p.product_id
"""

ORDERS_WITH_USERS_SQL = """
SELECT t.transaction_id, t.user_id, t."timestamp", t.total, t.status, u.registration_date,
       u.geo_data.country AS country
FROM shop_transactions t JOIN shop_users u ON t.user_id = u.user_id
"""


def lookup(left: DataFrame, right: DataFrame, local: str, foreign: str, alias: str,
           unwind: bool = False) -> DataFrame:
    """Attach to each left row the array of right rows whose ``foreign`` equals its ``local``.

    Document-style lookup: the array is empty (never null) when nothing
    matches.  Right rows are grouped per key before the join, so each left
    row meets one grouped row.  With ``unwind`` the result has one row per
    match instead (an inner join), with the match as a struct column.
    """
    matches = F.struct(*[F.col(c) for c in right.columns])
    if unwind:
        return left.join(right.select(F.col(foreign).alias("_key"), matches.alias(alias)),
                         left[local] == F.col("_key")).drop("_key")
    grouped = (right.where(F.col(foreign).isNotNull()).groupBy(F.col(foreign).alias("_key"))
               .agg(F.collect_list(matches).alias(alias)))
    empty = F.array().cast(grouped.schema[alias].dataType)
    return (left.join(grouped, left[local] == F.col("_key"), "left").drop("_key")
            .withColumn(alias, F.coalesce(F.col(alias), empty)))
