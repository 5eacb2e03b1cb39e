"""Scores, retention, margins, page funnel and forecast, compared with DuckDB or on held-out days."""

import bisect
import datetime as dt

import pytest

from helpers import duck_rows
from shoplytics.operators import forecast
from shoplytics.plans import reports


def test_forecast_follows_weekdays_and_recent_sales(spark):
    first = dt.date(2026, 1, 5)
    pattern = [1, 1, 1, 2, 3, 6, 0]
    units = lambda k: pattern[k % 7] * (10 if k < 50 else 20)
    orders = [(dt.datetime.combine(first + dt.timedelta(k), dt.time(12)), [("p", units(k)), ("q", 3), ("x", 1)]) for k in range(98)]
    tx = spark.createDataFrame([("t", "u", t, None, [(p, n, None, None) for p, n in i]) for t, i in orders],
                               "transaction_id string, user_id string, timestamp timestamp_ntz, total decimal(18,2), items "
                               "array<struct<product_id:string,quantity:bigint,unit_price:decimal(18,2),subtotal:decimal(18,2)>>")
    products = spark.createDataFrame([("p", "a"), ("q", "b"), ("x", None)], "product_id string, category_id string")
    got = {(r.category_id, r.day): r.units for r in forecast.category_demand_forecast(tx, products).collect()}
    assert len(got) == 2 * 28
    errors = [abs(got["a", first + dt.timedelta(k)] - units(k)) for k in range(98, 126)]
    flat = [abs(sum(map(units, range(98))) / 98 - units(k)) for k in range(98, 126)]
    assert sum(errors) < sum(flat) / 4
    assert all(abs(v - 3) < 1e-9 for (c, _), v in got.items() if c == "b")


def test_forecast_of_held_out_weeks(spark, tiny_dir):
    tx, products = (spark.read.parquet(f"{tiny_dir}/{t}.parquet") for t in ("shop_transactions", "shop_products"))
    cut = dt.date(2026, 5, 4)
    expected = forecast.category_demand_forecast(tx.where(tx.timestamp < dt.datetime.combine(cut, dt.time())), products, 27).collect()
    sold = {}
    for r in tx.where("timestamp < '2026-05-31'").select("timestamp", "items.quantity", "items.product_id").collect():
        if r.timestamp and r.timestamp.date() >= cut:
            for p, q in zip(r.product_id or [], r.quantity or []):
                sold[p] = sold.get(p, 0) + (q or 0)
    category = {r.product_id: r.category_id for r in products.collect()}
    total = sum(n for p, n in sold.items() if category.get(p))
    assert abs(sum(r.units for r in expected) - total) < 0.2 * total


def test_spend_percentiles_are_within_the_promised_rank(spark, tables_dir):
    spends = sorted(float(x) for x, in duck_rows(
        tables_dir, "SELECT SUM(total) FROM shop_transactions WHERE user_id IS NOT NULL GROUP BY user_id HAVING SUM(total) IS NOT NULL")[1])
    row = reports.spend_percentiles(spark, tables_dir).first()
    for value, share in zip(row, (0.5, 0.9, 0.99)):
        # The rank that the value has among all users, against the one asked for.
        low, high = (side(spends, float(value)) for side in (bisect.bisect_left, bisect.bisect_right))
        assert low - 1 <= share * len(spends) <= high + 1 and low < high
