"""Jobs for the graph analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import graph
from shoplytics.sources.tables import ShopTables


def copurchase_product_groups(spark: SparkSession, tables_dir: str, min_count: int = 3) -> DataFrame:
    """Connected groups of frequently co-purchased products."""
    return graph.copurchase_product_groups(ShopTables(spark, tables_dir).transactions, min_count)


def product_rank_copurchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of products in the co-purchase graph."""
    return graph.product_rank_copurchase(ShopTables(spark, tables_dir).transactions)


def page_journey_steady_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-run page-type shares of the measured page journeys."""
    return graph.page_journey_steady_state(ShopTables(spark, tables_dir).sessions)
