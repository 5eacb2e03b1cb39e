"""The sales mart and product rules, compared with DuckDB and with a count of every subset."""

import collections
import datetime as dt
import decimal
import itertools

from helpers import assert_same, duck
from shoplytics.operators import mart as facts
from shoplytics.operators import rules
from shoplytics.plans import mart


def test_mart_matches_sql_and_is_replaced(spark, tables_dir):
    first = mart.build_sales_mart(spark, tables_dir)
    assert_same(first, tables_dir, facts.BUILD_SALES_MART_SQL)
    rows = first.count()
    mart.build_sales_mart(spark, tables_dir)
    # The first run's table can still be read, and the view shows the second one alone.
    assert first.count() == spark.table("sales_mart").count() == rows
    assert "PartitionFilters: [isnotnull(order_day" in spark.table("sales_mart").where("order_day = '2026-03-05'") \
        ._jdf.queryExecution().executedPlan().toString()


ORDER = ("transaction_id string, user_id string, timestamp timestamp_ntz, status string, discount decimal(18,2), "
         "items array<struct<product_id:string,quantity:bigint,subtotal:decimal(18,2)>>")


def test_conflicting_orders_and_discounts_to_the_cent(spark):
    cents, day = (lambda x: decimal.Decimal(x).scaleb(-2)), dt.datetime(2026, 3, 1)
    line = lambda *amounts: [("p", 1, None if a is None else cents(a)) for a in amounts]
    rows = [("a", "u", day, "shipped", cents(100), line(333, 333, 334)), ("a", "u", day, "shipped", cents(100), line(333, 333, 334)),
            ("a", "u", day, "processing", None, line(1)), ("b", "u", day, "shipped", cents(1), line(5)),
            ("b", "u", None, "shipped", cents(1), line(5)), ("b", "u", day, None, cents(1), line(5)),
            ("c", None, None, None, cents(10), line(1, None, 1, 1)), ("d", "u", day, "x", cents(5), line(0, None)),
            ("e", "u", day, "x", cents(-7), line(10**15, 10**15, -1)), ("f", "u", day, "x", cents(1), None)]
    tx = spark.createDataFrame(rows, ORDER)
    settled = facts.settled_orders(tx)
    assert [r.transaction_id for r in facts.conflicting_copies(tx, settled).collect()] == ["b"] * 3
    products = spark.createDataFrame([("p", "k")], "product_id string, category_id string")
    users = spark.createDataFrame([("u", ("NL",))], "user_id string, geo_data struct<country:string>")
    got = collections.defaultdict(list)
    for r in facts.sales_facts(settled, products, users).orderBy("transaction_id", "pos").collect():
        got[r.transaction_id].append(int(r.discount * 100))
        assert r.net == r.gross - r.discount and r.category_id == "k" and r.country == (r.user_id and "NL")
    assert got == {"a": [33, 34, 33], "c": [3, 0, 4, 3], "d": [0, 0], "e": [-4, -3, 0]}


def test_rules_match_a_count_of_every_subset(spark, tables_dir):
    baskets = [{p for p in b if p is not None} for b, in duck(tables_dir).sql(
        "SELECT [i.product_id for i in items] FROM shop_transactions WHERE items IS NOT NULL").fetchall()]
    baskets = [b for b in baskets if b]
    count = collections.Counter(s for b in baskets for k in range(1, len(b) + 1) for s in itertools.combinations(sorted(b), k))
    expected = {}
    for s, n in count.items():
        if len(s) > 1 and n >= 3 and n >= len(baskets) / 5000:
            for c in s:
                rest = tuple(x for x in s if x != c)
                if n / count[rest] >= 0.1:
                    expected[",".join(rest), c] = (n, round(n / count[rest], 9), round(n / count[rest] * len(baskets) / count[c,], 6))
    got = {(r.antecedent, r.consequent): (r.support, round(r.confidence, 9), round(r.lift, 6))
           for r in mart.basket_association_rules(spark, tables_dir).collect()}
    assert got == expected and got


def test_rules_of_large_sets_and_of_no_baskets(spark):
    orders = [[(f"p{k}",) for k in range(9)]] * 3 + [[("p0",), (None,), ("p0",)], [], None]
    tx = spark.createDataFrame([(o,) for o in orders], "items array<struct<product_id:string>>")
    got = rules.basket_association_rules(tx).collect()
    assert len(got) == 9 * (2 ** 8 - 1)
    assert {r.confidence for r in got if r.antecedent == "p0"} == {0.75}
    assert rules.basket_association_rules(tx.limit(0)).count() == 0
