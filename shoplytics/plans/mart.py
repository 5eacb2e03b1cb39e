"""Jobs that build tables for analysts: the sales mart and product rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.operators import mart, rules
from shoplytics.session import written
from shoplytics.sources.published import publish
from shoplytics.sources.tables import ShopTables


def build_sales_mart(spark: SparkSession, tables_dir: str, name: str = "sales_mart") -> DataFrame:
    """Build the sales fact table ``name``, partitioned by ``order_day``, and ``<name>_quarantine``.

    The quarantine has every copy of the orders whose current copies contradict each other.
    """
    t = ShopTables(spark, tables_dir)
    settled = written(mart.settled_orders(t.transactions), "settled-orders")
    publish(mart.conflicting_copies(t.transactions, settled), f"{name}_quarantine")
    facts = mart.sales_facts(settled, t.products, t.users)
    # One day's rows are written together, a day with very many rows by several tasks.
    return publish(facts.hint("rebalance", F.col("order_day")), name, "order_day")


def sales_cube(spark: SparkSession, tables_dir: str, name: str = "sales_cube") -> DataFrame:
    """Build the sales mart anew, and from it the dashboard's table ``name``, which replaces the earlier one."""
    return publish(mart.sales_cube(build_sales_mart(spark, tables_dir)), name)


def basket_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules of the form "who buys these products also buys that one"."""
    return rules.basket_association_rules(ShopTables(spark, tables_dir).transactions)
