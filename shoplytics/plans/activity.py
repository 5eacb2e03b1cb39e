"""Jobs for browsing-behaviour reports."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import behavior
from shoplytics.session import new_run_dir
from shoplytics.sources.tables import ShopTables


def top_viewed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View entries per product, every product, most viewed first."""
    return behavior.top_viewed_products(ShopTables(spark, tables_dir).sessions)


def product_performance(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Order lines against views for the top products by lines."""
    t = ShopTables(spark, tables_dir)
    return behavior.product_performance(t.transactions, t.sessions, k)


def conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total views, cart keys and orders."""
    t = ShopTables(spark, tables_dir)
    return behavior.conversion_funnel(t.sessions, t.transactions)


def engagement_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of duration and views with conversion."""
    return behavior.engagement_conversion(ShopTables(spark, tables_dir).sessions)


def conversion_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions and conversions per normalised device type."""
    return behavior.conversion_by_device(ShopTables(spark, tables_dir).sessions)


def abandoned_cart_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products left in abandoned carts."""
    return behavior.abandoned_cart_products(ShopTables(spark, tables_dir).sessions)


def daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily dashboard figures."""
    t = ShopTables(spark, tables_dir)
    return behavior.daily_kpis(t.sessions, t.transactions)


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured page-to-page transition counts and probabilities."""
    return behavior.page_transitions(ShopTables(spark, tables_dir).sessions)


def product_daily_metrics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per product and day interactions, written as a keyed table ordered by row key.

    The table is range-partitioned and sorted by ``row_key`` so Parquet
    statistics let key and prefix lookups skip files and row groups.
    """
    t = ShopTables(spark, tables_dir)
    metrics = behavior.product_daily_metrics(t.sessions, t.transactions)
    path = out_dir or f"{new_run_dir(spark, 'product_daily_metrics')}/metrics"
    (metrics.repartitionByRange("row_key").sortWithinPartitions("row_key")
     .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path)


def approx_distinct_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct viewers per product."""
    return behavior.approx_distinct_viewers(ShopTables(spark, tables_dir).sessions)


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct active users per day."""
    return behavior.approx_daily_active_users(ShopTables(spark, tables_dir).sessions)


DEFAULT_ACTIVITY_USER = "user_00000007"
DEFAULT_ACTIVITY_START = datetime.datetime(2026, 4, 1)
DEFAULT_ACTIVITY_END = datetime.datetime(2026, 4, 8)


def user_activity_range(spark: SparkSession, tables_dir: str, user_id: str = DEFAULT_ACTIVITY_USER,
                        start: datetime.datetime = DEFAULT_ACTIVITY_START,
                        end: datetime.datetime = DEFAULT_ACTIVITY_END) -> DataFrame:
    """One user's sessions starting within a time range, in time order."""
    return behavior.user_activity_range(ShopTables(spark, tables_dir).sessions, user_id, start, end)


def product_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product view."""
    from shoplytics.operators.flatten import product_views as flatten_views
    return flatten_views(ShopTables(spark, tables_dir).sessions)


def line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order line."""
    from shoplytics.operators.flatten import line_items as flatten_lines
    return flatten_lines(ShopTables(spark, tables_dir).transactions)


def ordered_page_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device, how many sessions reach product page, cart, checkout and confirmation in that order."""
    return behavior.ordered_page_funnel(ShopTables(spark, tables_dir).sessions)
