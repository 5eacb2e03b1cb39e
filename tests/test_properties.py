"""Laws that hold whatever the data: partition-count independence and totals that add up."""

import pytest
from pyspark.sql import functions as F

from helpers import norm
from shoplytics.plans import activity, catalog, reports


def _rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=str)


@pytest.mark.parametrize("job", [reports.category_revenue, reports.revenue_concentration, catalog.co_purchase_pairs,
                                 catalog.allocate_stock, activity.daily_kpis, activity.page_transitions],
                         ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partitioning(spark, odd_dir, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = _rows(job(spark, odd_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = _rows(job(spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_weeks_add_up_to_all_revenue(spark, tables_dir):
    weeks = reports.weekly_sales(spark, tables_dir).agg(F.sum("total_revenue")).first()[0]
    tx = spark.read.parquet(f"{tables_dir}/shop_transactions.parquet")
    total = tx.where(F.col("timestamp").isNotNull()).agg(F.sum("total")).first()[0]
    assert weeks == total


def test_category_revenue_adds_up_to_matched_lines(spark, tables_dir):
    revenue = reports.category_revenue(spark, tables_dir).agg(F.sum("total_revenue")).first()[0]
    matched = catalog.order_lines_with_products(spark, tables_dir).agg(F.sum("subtotal")).first()[0]
    assert revenue == matched


def test_pair_counts_equal_line_pairs(spark, tables_dir):
    pairs = catalog.co_purchase_pairs(spark, tables_dir).agg(F.sum("pair_count")).first()[0] or 0
    tx = spark.read.parquet(f"{tables_dir}/shop_transactions.parquet")
    ids = F.transform("items", lambda it: it["product_id"])
    per_order = F.aggregate(ids, F.lit(0), lambda acc, a: acc + F.size(F.filter(ids, lambda b: a != b)))
    expected = tx.where(F.col("items").isNotNull()).agg(F.sum(per_order)).first()[0] or 0
    assert pairs == expected
