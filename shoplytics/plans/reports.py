"""Jobs for the sales and customer reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import customers, forecast, sales
from shoplytics.sources.tables import ShopTables


def best_sellers(spark: SparkSession, tables_dir: str, k: int | None = 10) -> DataFrame:
    """Top products by units sold, with line revenue."""
    return sales.best_sellers(ShopTables(spark, tables_dir).transactions, k)


def category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line revenue per product category."""
    t = ShopTables(spark, tables_dir)
    return sales.category_revenue(t.transactions, t.products)


def category_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order totals counted once per matched line, per category (the SQL report)."""
    t = ShopTables(spark, tables_dir)
    return sales.category_order_value(t.transactions, t.products)


def weekly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order totals per Sunday-ending week, empty weeks as zero."""
    return sales.weekly_sales(ShopTables(spark, tables_dir).transactions)


def cohort_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order totals by the buyer's registration month."""
    t = ShopTables(spark, tables_dir)
    return sales.cohort_revenue(t.transactions, t.users)


def category_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly line revenue per category against the category's mean month."""
    t = ShopTables(spark, tables_dir)
    return sales.category_seasonality(t.transactions, t.products)


def category_best_sellers(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Top products by units within each category."""
    t = ShopTables(spark, tables_dir)
    return sales.category_best_sellers(t.transactions, t.products, k)


def purchase_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and spend per user, most frequent first."""
    return customers.purchase_frequency(ShopTables(spark, tables_dir).transactions)


def top_customers(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k biggest spenders."""
    return customers.top_customers(ShopTables(spark, tables_dir).transactions, k)


def spend_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every buyer labelled by spend bin."""
    return customers.spend_segments(ShopTables(spark, tables_dir).transactions)


def segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean spend per spend bin."""
    return customers.segment_summary(ShopTables(spark, tables_dir).transactions)


def user_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session count and duration per user."""
    return customers.user_engagement(ShopTables(spark, tables_dir).sessions)


def customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per registered user with orders and engagement."""
    t = ShopTables(spark, tables_dir)
    return customers.customer_profile(t.users, t.sessions, t.transactions)


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heuristic lifetime value per registered user."""
    t = ShopTables(spark, tables_dir)
    return customers.customer_lifetime_value(t.users, t.sessions, t.transactions)


def revenue_concentration(spark: SparkSession, tables_dir: str, buckets: int = 10) -> DataFrame:
    """Revenue share of equal-count spend buckets."""
    return customers.revenue_concentration(ShopTables(spark, tables_dir).transactions, buckets)


def spend_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate spend percentiles."""
    return customers.spend_percentiles(ShopTables(spark, tables_dir).transactions)


def repeat_purchase_rate(spark: SparkSession, tables_dir: str, window_days: int = 30) -> DataFrame:
    """Share of buyers ordering again within a window of their first order, per registration cohort."""
    t = ShopTables(spark, tables_dir)
    return customers.repeat_purchase_rate(t.transactions, t.users, window_days)


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every buyer scored from 1 to 5 on how recently, how often and for how much they bought."""
    return customers.rfm_scores(ShopTables(spark, tables_dir).transactions)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of each month's new users who are active in each later month."""
    t = ShopTables(spark, tables_dir)
    return customers.cohort_retention(t.users, t.sessions, t.transactions)


def category_margin_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated profit per category."""
    t = ShopTables(spark, tables_dir)
    return sales.category_margin_estimate(t.transactions, t.products, t.categories)


def category_demand_forecast(spark: SparkSession, tables_dir: str, days: int = 28) -> DataFrame:
    """Units that each category is expected to sell on each of the coming days."""
    t = ShopTables(spark, tables_dir)
    return forecast.category_demand_forecast(t.transactions, t.products, days)
