"""A hand-built shop with answers worked out by hand.

All rows are made up for the test: four users, five products, five orders
(one at the end of a Sunday, one with an unknown product, one by an unknown
user with a repeated product) and five sessions (two of one user in the same
second).
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplytics.operators import (baskets, behavior, inventory, keyed_sessions, relations, sales)

ITEMS = "array<struct<product_id:string,quantity:bigint,unit_price:decimal(18,2),subtotal:decimal(18,2)>>"
D = Decimal


@pytest.fixture(scope="module")
def shop(spark):
    users = spark.createDataFrame([
        ("u1", None, dt.datetime(2025, 1, 15, 8), None),
        ("u2", None, dt.datetime(2025, 1, 31, 23, 59, 59, 500000), None),
        ("u3", None, dt.datetime(2025, 2, 1), None),
        ("u4", None, dt.datetime(2024, 12, 10, 12), None),
    ], "user_id string, geo_data struct<city:string,state:string,country:string>, "
       "registration_date timestamp_ntz, last_active timestamp_ntz")
    products = spark.createDataFrame([
        ("p1", "c0", D("50"), 5, True), ("p2", "c0", D("100"), 10, True), ("p3", "c1", D("400"), 10, True),
        ("p4", "c1", D("20"), 0, True), ("p5", "c999", D("10"), 7, False),
    ], "product_id string, category_id string, base_price decimal(18,2), current_stock bigint, is_active boolean")

    def line(p, q, price):
        return (p, q, D(price), D(price) * q)

    tx = spark.createDataFrame([
        ("t1", "u1", dt.datetime(2025, 6, 1, 23, 59, 59), [line("p1", 2, "50")], D("100"), D("0"), D("100")),
        ("t2", "u2", dt.datetime(2025, 6, 2), [line("p1", 2, "50"), line("p2", 1, "100"), line("p3", 1, "400")],
         D("600"), D("120"), D("480")),
        ("t3", "u2", dt.datetime(2025, 6, 3, 12), [line("p99", 1, "20")], D("20"), D("0"), D("20")),
        ("t4", "u3", dt.datetime(2025, 6, 16, 9), [line("p1", 3, "50"), line("p3", 3, "400")],
         D("1350"), D("0"), D("1350")),
        ("t5", "u9", dt.datetime(2025, 6, 17, 9), [line("p1", 1, "50"), line("p2", 1, "100"), line("p2", 2, "100")],
         D("350"), D("35"), D("315")),
    ], f"transaction_id string, user_id string, timestamp timestamp_ntz, items {ITEMS}, "
       "subtotal decimal(18,2), discount decimal(18,2), total decimal(18,2)")
    sessions = spark.createDataFrame([
        ("s1", "u1", dt.datetime(2025, 6, 1, 23, 50), 600, "converted", ["p1", "p1", "p4"], {"p1": "1"}),
        ("s2", "u2", dt.datetime(2025, 6, 1, 23, 55), 300, "converted", ["p1", "p2", "p3"],
         {"p1": "1", "p2": "1", "p3": "1"}),
        ("s3", "u2", dt.datetime(2025, 6, 5, 10, 0, 0, 250000), 60, "browsed", [], {}),
        ("s4", "u2", dt.datetime(2025, 6, 5, 10, 0, 0, 750000), 120, None, ["p4"], None),
        ("s5", "u4", dt.datetime(2025, 6, 6, 9), 30, "abandoned", ["p4"], {"p2": "1"}),
    ], "session_id string, user_id string, start_time timestamp_ntz, duration_seconds bigint, "
       "conversion_status string, viewed_products array<string>, cart_contents map<string,string>")
    sessions = (sessions.withColumn("end_time", F.col("start_time") + F.make_interval(secs=F.col("duration_seconds")))
                .withColumn("source_file", F.lit("sessions_0001.json"))
                .withColumn("device_profile", F.lit(None).cast("struct<type:string,os:string,browser:string>"))
                .withColumn("geo_data", F.lit(None).cast(
                    "struct<country:string,state:string,city:string,ip_address:string>")))
    return {"users": users, "products": products, "tx": tx, "sessions": sessions}


def _map(df, key, *values):
    return {r[key]: tuple(r[v] for v in values) if len(values) > 1 else r[values[0]] for r in df.collect()}


def test_sales_reports(shop):
    tx, products = shop["tx"], shop["products"]
    assert _map(sales.best_sellers(tx), "product_id", "total_sold", "revenue") == {
        "p1": (8, D("400")), "p2": (4, D("400")), "p3": (4, D("1600")), "p99": (1, D("20"))}
    assert _map(sales.category_revenue(tx, products), "category_id", "total_revenue") == {
        "c1": D("1600"), "c0": D("800")}
    assert _map(sales.category_order_value(tx, products), "category_id", "total_revenue") == {
        "c0": D("3355"), "c1": D("1830")}
    assert _map(sales.weekly_sales(tx), "week_end", "total_revenue") == {
        dt.date(2025, 6, 1): D("100"), dt.date(2025, 6, 8): D("500"), dt.date(2025, 6, 15): D("0"),
        dt.date(2025, 6, 22): D("1665")}
    assert [(r.reg_year, r.reg_month, r.total_revenue) for r in sales.cohort_revenue(tx, shop["users"]).collect()] == [
        (2025, 1, D("600")), (2025, 2, D("1350"))]


def test_behaviour_reports(shop):
    tx, sessions = shop["tx"], shop["sessions"]
    assert _map(behavior.top_viewed_products(sessions), "product_id", "views") == {
        "p1": 3, "p4": 3, "p2": 1, "p3": 1}
    assert _map(behavior.product_performance(tx, sessions), "product_id", "purchases", "views") == {
        "p1": (4, 3), "p2": (3, 1), "p3": (2, 1), "p99": (1, 0), "p4": (0, 3)}
    assert _map(behavior.conversion_funnel(sessions, tx), "stage", "event_count") == {
        "Product Views": 8, "Cart Additions": 5, "Purchases": 5}
    corr = behavior.engagement_conversion(sessions).first()
    assert round(corr.duration_corr, 6) == 0.882528 and round(corr.views_corr, 6) == 0.952579


def test_pairs_stock_and_keys(shop):
    tx, products, sessions = shop["tx"], shop["products"], shop["sessions"]
    pairs = _map(baskets.co_purchase_pairs(tx).select(F.concat_ws("-", "product_A", "product_B").alias("k"),
                                                       "pair_count"), "k", "pair_count")
    assert pairs == {"p1-p2": 3, "p2-p1": 3, "p1-p3": 2, "p3-p1": 2, "p2-p3": 1, "p3-p2": 1}
    assert sorted(r.product_id for r in relations.sellable_products(
        products.withColumn("name", F.lit(None).cast("string"))).collect()) == ["p1", "p2", "p3"]
    allocation = inventory.allocate_stock(tx, products)
    p1 = [r.accepted for r in allocation.where(F.col("product_id") == "p1").orderBy("transaction_id").collect()]
    assert p1 == [True, True, False, True]
    assert allocation.where(F.col("product_id") == "p99").first().accepted is False
    closing = _map(inventory.stock_after_orders(allocation, products), "product_id", "closing_stock")
    assert (closing["p1"], closing["p2"], closing["p3"]) == (0, 6, 6)
    epoch_keys = keyed_sessions.session_activity_rows(sessions).select("row_key").distinct().count()
    text_keys = keyed_sessions.session_profile_rows(sessions).select("row_key").distinct().count()
    assert (text_keys, epoch_keys) == (5, 4)
