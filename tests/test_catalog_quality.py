"""Joins, pricing, stock allocation and quality checks against SQL or brute force."""

import datetime
import re

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, duck
from shoplytics.operators import baskets, dedup, inventory, quality, relations
from shoplytics.plans import catalog
from shoplytics.plans import quality as quality_jobs

CASES = [
    ("sellable_products", catalog.sellable_products, relations.SELLABLE_PRODUCTS_SQL),
    ("products_with_category", catalog.products_with_category, relations.PRODUCTS_WITH_CATEGORY_SQL),
    ("order_lines_with_products", catalog.order_lines_with_products, relations.ORDER_LINES_WITH_PRODUCTS_SQL),
    ("orders_with_users", catalog.orders_with_users, relations.ORDERS_WITH_USERS_SQL),
    ("co_purchase_pairs", catalog.co_purchase_pairs, baskets.CO_PURCHASE_PAIRS_SQL),
    ("dataset_summary", catalog.dataset_summary, inventory.DATASET_SUMMARY_SQL),
    ("price_orders", catalog.price_orders, inventory.PRICE_ORDERS_SQL),
    ("validate_transactions", quality_jobs.validate_transactions, quality.VALIDATE_TRANSACTIONS_SQL),
    ("validate_sessions", quality_jobs.validate_sessions, quality.VALIDATE_SESSIONS_SQL),
    ("orphan_references", quality_jobs.orphan_references, quality.ORPHAN_REFERENCES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables_dir, name, job, sql):
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_checking_sessions_never_shuffles_whole_rows(spark, tiny_dir):
    t, threshold = (lambda name: spark.read.parquet(f"{tiny_dir}/shop_{name}.parquet")), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, -1)
    try:
        flagged = quality.validate_sessions(t("sessions"), t("products"), t("users"))
        plan = flagged._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.set(threshold, before)
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert moved and not [columns for columns in moved if "page_views" in columns]


def test_users_with_orders_embeds_every_order(spark, tables_dir):
    got = {r.user_id: sorted((o.transaction_id, str(o.timestamp), str(o.total), str(o.status)) for o in r.orders)
           for r in catalog.users_with_orders(spark, tables_dir).collect()}
    con = duck(tables_dir)
    users = [r[0] for r in con.sql("SELECT user_id FROM shop_users").fetchall()]
    assert sorted(got) == sorted(users)
    rows = con.sql("""SELECT t.user_id, t.transaction_id, t."timestamp", t.total, t.status
                      FROM shop_transactions t JOIN shop_users u USING (user_id)""").fetchall()
    expected = {u: [] for u in users}
    for u, tid, ts, total, status in rows:
        expected[u].append((tid, str(ts), str(total), str(status)))
    assert got == {u: sorted(v) for u, v in expected.items()}


def brute_force_allocation(lines, stock):
    """Sequential brute force: lines are (ts, txn, pos, product, qty)."""
    remaining = dict(stock)
    out = []
    for ts, txn, pos, product, qty in sorted(
            lines, key=lambda r: (r[0] is None, r[0] or datetime.datetime.min, r[1], r[2])):
        if product is None or product not in remaining:
            out.append((txn, pos, product, qty, False, None))
            continue
        ok = qty is not None and 0 <= qty <= remaining[product]
        if ok:
            remaining[product] -= qty
        out.append((txn, pos, product, qty, ok, remaining[product]))
    return out


def test_allocation_refuses_then_accepts_smaller(spark):
    # Made-up orders: stock 5 with requests 2, 2, 3, 1 accepts all but the third.
    items = "array<struct<product_id:string,quantity:bigint,unit_price:decimal(18,2),subtotal:decimal(18,2)>>"
    tx = spark.createDataFrame([
        ("t1", datetime.datetime(2025, 6, 1), [("p1", 2, None, None)]),
        ("t2", datetime.datetime(2025, 6, 2), [("p1", 2, None, None), ("p9", 1, None, None)]),
        ("t3", datetime.datetime(2025, 6, 3), [("p1", 3, None, None), (None, 1, None, None)]),
        ("t4", None, [("p1", 1, None, None)]),
        ("t5", datetime.datetime(2025, 6, 4), []),
    ], f"transaction_id string, timestamp timestamp_ntz, items {items}").withColumn("user_id", F.lit(None).cast("string")) \
        .withColumn("total", F.lit(None).cast("decimal(18,2)"))
    products = spark.createDataFrame([("p1", 5), ("p2", None)], "product_id string, current_stock bigint")
    got = sorted(tuple(r) for r in inventory.allocate_stock(tx, products).collect())
    assert got == sorted([("t1", 0, "p1", 2, True, 3), ("t2", 0, "p1", 2, True, 1),
                          ("t2", 1, "p9", 1, False, None), ("t3", 0, "p1", 3, False, 1),
                          ("t3", 1, None, 1, False, None), ("t4", 0, "p1", 1, True, 0)], key=str)


def test_allocation_matches_brute_force(spark, tables_dir):
    con = duck(tables_dir)
    lines = con.sql("""SELECT "timestamp", transaction_id, CAST(pos AS INTEGER), it.product_id, it.quantity
                       FROM (SELECT "timestamp", transaction_id, unnest(items) AS it,
                                    generate_subscripts(items, 1) - 1 AS pos FROM shop_transactions)""").fetchall()
    stock = {p: (s or 0) for p, s in con.sql("SELECT product_id, current_stock FROM shop_products").fetchall()}
    expected = brute_force_allocation(lines, stock)
    got = [tuple(r) for r in catalog.allocate_stock(spark, tables_dir).collect()]
    key = lambda r: tuple(str(x) for x in r)
    # Rows of identical repeated requests may swap, so compare as multisets.
    assert sorted(got, key=key) == sorted(expected, key=key)
    assert all(r[5] is None or r[5] >= 0 for r in got)


def test_allocation_splits_a_hot_product_exactly(spark):
    # Made-up orders: one product holds most requests and spans many partitions.
    import random
    rng = random.Random(7)
    items = "array<struct<product_id:string,quantity:bigint,unit_price:decimal(18,2),subtotal:decimal(18,2)>>"
    base = datetime.datetime(2026, 3, 3)
    rows, lines = [], []
    for i in range(3000):
        ts = None if i % 97 == 0 else base + datetime.timedelta(minutes=rng.randrange(20000))
        basket = []
        for pos in range(rng.randint(1, 3)):
            product = "hot" if rng.random() < 0.7 else rng.choice(["a", "b", "c", "zz", None])
            qty = None if rng.random() < 0.01 else rng.randint(0, 6)
            basket.append((product, qty, None, None))
            lines.append((ts, f"t{i:05d}", pos, product, qty))
        rows.append((f"t{i:05d}", ts, basket))
    tx = spark.createDataFrame(rows, f"transaction_id string, timestamp timestamp_ntz, items {items}") \
        .withColumn("user_id", F.lit(None).cast("string")).withColumn("total", F.lit(None).cast("decimal(18,2)"))
    products = spark.createDataFrame([("hot", 900), ("a", 40), ("b", None), ("c", 5)],
                                     "product_id string, current_stock bigint")
    stock = {"hot": 900, "a": 40, "b": 0, "c": 5}
    expected = []
    for r in brute_force_allocation(lines, stock):
        expected.append(r if r[3] is not None or r[4] is False else r)
    key = lambda r: tuple(str(x) for x in r)
    for parts in (1, 5, 23):
        got = [tuple(r) for r in inventory.allocate_stock(tx, products, partitions=parts).collect()]
        assert sorted(got, key=key) == sorted(expected, key=key), parts


def test_transfer_table_matches_direct_simulation():
    import numpy as np
    rng = np.random.default_rng(3)
    for opening in (0, 3, 50, 400):
        qs = rng.integers(0, 9, size=300)
        table, consumed = inventory.transfer_table(opening, qs)
        for start in range(opening + 1):
            r = start
            for q in qs:
                if r >= q:
                    r -= q
            assert inventory._apply(list(table), consumed, start) == r


def test_stock_after_orders_balances(spark, tiny_dir):
    rows = catalog.stock_after_orders(spark, tiny_dir).collect()
    assert all(r.closing_stock >= 0 for r in rows)
    assert all(r.opening_stock == r.accepted_units + r.closing_stock for r in rows)


def test_co_purchase_pairs_are_symmetric(spark, tiny_dir):
    pairs = {(r[0], r[1]): r[2] for r in catalog.co_purchase_pairs(spark, tiny_dir).collect()}
    assert all(pairs[(b, a)] == n for (a, b), n in pairs.items())


def test_current_transactions_keeps_most_advanced_status(spark, tables_dir):
    got = {r.transaction_id: r for r in quality_jobs.current_transactions(spark, tables_dir).collect()}
    con = duck(tables_dir)
    rows = con.sql("""SELECT transaction_id, COUNT(*), MAX(CASE status WHEN 'delivered' THEN 3 WHEN 'shipped' THEN 2
                      WHEN 'processing' THEN 1 WHEN NULL THEN -1 ELSE CASE WHEN status IS NULL THEN -1 ELSE 0 END END)
                      FROM shop_transactions GROUP BY 1""").fetchall()
    rank = {"delivered": 3, "shipped": 2, "processing": 1}
    assert len(got) == len(rows)
    for tid, copies, best in rows:
        r = got[tid]
        assert r.copies == copies
        assert (rank.get(r.status, 0) if r.status is not None else -1) == best


def test_current_sessions_keeps_latest_copy(spark, tables_dir):
    got = {r.session_id: r for r in quality_jobs.current_sessions(spark, tables_dir).collect()}
    con = duck(tables_dir)
    rows = con.sql("""SELECT session_id, COUNT(*),
                        arg_max(struct_pack(f := source_file, e := end_time, d := duration_seconds),
                                struct_pack(c := CAST(regexp_extract(source_file, '(\\d+)\\.json$', 1) AS INTEGER),
                                            en := end_time IS NOT NULL, e := end_time,
                                            dn := duration_seconds IS NOT NULL, d := duration_seconds))
                      FROM shop_sessions GROUP BY 1""").fetchall()
    assert len(got) == len(rows)
    for sid, copies, best in rows:
        r = got[sid]
        assert r.copies == copies
        assert (r.source_file, r.end_time, r.duration_seconds) == (best["f"], best["e"], best["d"])


def test_only_repeated_records_are_reduced(spark):
    """Records sent once pass by; a null id counts like any other."""
    ids = [f"s{k}" for k in range(1000)] + ["s7", "s7", "s999", None, None]
    rows = dedup.mark_repeated(spark.createDataFrame([(i,) for i in ids], "id string"), "id", "again")
    assert sorted((r.id or "" for r in rows.where("again").collect())) == ["", "", "s7", "s7", "s7", "s999", "s999"]
