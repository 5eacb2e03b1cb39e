"""Jobs that tie orders to visits and to prices."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import attribution, pricing
from shoplytics.sources.tables import ShopTables


def attribute_orders_to_sessions(spark: SparkSession, tables_dir: str,
                                 within: datetime.timedelta = datetime.timedelta(days=7)) -> DataFrame:
    """Every order with the visit it came from: recorded, inferred or none."""
    t = ShopTables(spark, tables_dir)
    return attribution.attribute_orders_to_sessions(t.transactions, t.sessions, within)


def session_cart_to_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device, how many carts were ordered within a day."""
    t = ShopTables(spark, tables_dir)
    return attribution.session_cart_to_order(t.sessions, t.transactions)


def price_period_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue of every product in each period of its price history."""
    t = ShopTables(spark, tables_dir)
    return pricing.price_period_sales(t.products, t.transactions)
