"""Jobs over the catalog, orders and stock: joins, pricing, allocation, summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.operators import baskets, inventory, relations
from shoplytics.session import new_run_dir
from shoplytics.sources.tables import ShopTables


def sellable_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active products in stock."""
    return relations.sellable_products(ShopTables(spark, tables_dir).products)


def products_with_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with their category's name and subcategory count."""
    t = ShopTables(spark, tables_dir)
    return relations.products_with_category(t.products, t.categories)


def order_lines_with_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines joined to their catalog product."""
    t = ShopTables(spark, tables_dir)
    return relations.order_lines_with_products(t.transactions, t.products)


def orders_with_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders joined to their registered buyer."""
    t = ShopTables(spark, tables_dir)
    return relations.orders_with_users(t.transactions, t.users)


def users_with_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered users with their orders embedded."""
    t = ShopTables(spark, tables_dir)
    return relations.users_with_orders(t.users, t.transactions)


def co_purchase_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered product pairs bought on different lines of one order."""
    return baskets.co_purchase_pairs(ShopTables(spark, tables_dir).transactions)


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts per entity and remaining stock."""
    t = ShopTables(spark, tables_dir)
    return inventory.dataset_summary(t.users, t.categories, t.products, t.transactions)


def price_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders re-priced from the catalog."""
    t = ShopTables(spark, tables_dir)
    return inventory.price_orders(t.transactions, t.products)


def allocate_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines taken against stock in time order."""
    t = ShopTables(spark, tables_dir)
    return inventory.allocate_stock(t.transactions, t.products)


def stock_after_orders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Opening, accepted and closing stock per product; writes the closing stock as a new products table.

    The allocation is written once and both the report and the new products
    table are derived from that written copy, so the fold runs once.
    """
    t = ShopTables(spark, tables_dir)
    out = out_dir or new_run_dir(spark, "stock_after_orders")
    inventory.allocate_stock(t.transactions, t.products).write.mode("overwrite").parquet(f"{out}/allocations")
    allocations = spark.read.parquet(f"{out}/allocations")
    report = inventory.stock_after_orders(allocations, t.products)
    report.write.mode("overwrite").parquet(f"{out}/stock")
    stock = spark.read.parquet(f"{out}/stock")
    products = t.products
    new_products = (products.join(stock.select("product_id", "closing_stock"), "product_id", "left")
                    .withColumn("current_stock", F.col("closing_stock")).select(*products.columns))
    new_products.write.mode("overwrite").parquet(f"{out}/shop_products.parquet")
    return stock
