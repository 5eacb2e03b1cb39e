"""Orders tied to visits and prices, compared with DuckDB and on hand-made rows."""

import datetime as dt
import random

import pytest

from helpers import assert_same
from shoplytics.operators import asof, attribution, pricing
from shoplytics.plans import attribution as jobs


@pytest.mark.parametrize("job, sql", [
    (jobs.attribute_orders_to_sessions, attribution.ATTRIBUTE_ORDERS_TO_SESSIONS_SQL),
    (jobs.session_cart_to_order, attribution.SESSION_CART_TO_ORDER_SQL),
    (jobs.price_period_sales, pricing.PRICE_PERIOD_SALES_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_jobs_match_sql(spark, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_latest_state_across_slots(spark):
    draw, start = random.Random(2), dt.datetime(2026, 3, 1)
    moment = lambda: start + dt.timedelta(minutes=draw.randint(0, 3000))
    keys = ["a", "a", "a", "b", None]
    states = [(draw.choice(keys), moment(), draw.randint(0, 9)) for _ in range(120)]
    events = [(k, draw.choice(keys), moment()) for k in range(300)] + [(300, "a", None), (301, "c", start)]
    within = dt.timedelta(hours=5)
    found = asof.with_latest(spark.createDataFrame(events, "n int, k string, t timestamp_ntz"),
                             spark.createDataFrame(states, "k string, since timestamp_ntz, v int"),
                             "k", "t", "since", within, slot=dt.timedelta(minutes=20))
    got = {r.n: r.latest and tuple(r.latest) for r in found.collect()}
    assert got == {n: max(((s, v) for key, s, v in states if key == k is not None and t and t - within <= s <= t),
                          default=None) for n, k, t in events}
    assert any(got.values())


def test_a_cart_needs_one_order_that_holds_it_whole(spark):
    day = dt.datetime(2026, 3, 1, 12)
    carts = [("u1", day, {"a": "1", "b": "1"}), ("u2", day, {"a": "1", "b": "1"}), ("u3", day, {"a": None}),
             (None, day, {"a": "1"}), ("u1", day, {}), ("u1", day, None)]
    sessions = spark.createDataFrame([(u, t, c, (" Mobile",)) for u, t, c in carts],
                                     "user_id string, start_time timestamp_ntz, cart_contents map<string,string>, "
                                     "device_profile struct<type:string>")
    orders = [("u1", day, ["a"]), ("u1", day + dt.timedelta(hours=1), ["b", None]),
              ("u2", day + dt.timedelta(days=1), ["c", "b", "a"]), ("u3", day + dt.timedelta(days=1, seconds=1), ["a"]),
              (None, day, ["a"])]
    tx = spark.createDataFrame([(u, t, [(p,) for p in ps]) for u, t, ps in orders],
                               "user_id string, timestamp timestamp_ntz, items array<struct<product_id:string>>")
    assert [tuple(r) for r in attribution.session_cart_to_order(sessions, tx).collect()] == [("mobile", 4, 2, 1, 0.5)]
