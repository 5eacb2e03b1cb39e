"""Data-quality checks: per-row validation flags and referential integrity.

Array references (order lines, viewed products) are checked with a join to
the catalog ids, never with a driver-side list.  Each row is tagged with an
id on the scan itself, before any redistribution, so every branch of the plan
sees the same id for the same row.  The unnested references are joined to the
catalog, and the ids of rows with an unknown reference become bitmaps, one bit
a row, which are small enough to reach every task.  Whole rows are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.bitmaps import bitmaps, mark
from shoplytics.functions.dates import floor_seconds_between
from shoplytics.functions.money import MONEY_SUM

VALID_STATUSES = ("converted", "abandoned", "browsed")
ROW_TAG = "_row"


def tag_rows(df: DataFrame) -> DataFrame:
    """Give each row an id, taken where the rows are read."""
    return df.withColumn(ROW_TAG, F.monotonically_increasing_id())


def flag_unknown_refs(tagged: DataFrame, refs: Column, known_ids: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: some element of ``refs`` is null or not among ``known_ids.id``.

    Only references and tags are shuffled, not the rows.
    """
    known = known_ids.select(F.col("id").alias("_ref"), F.lit(True).alias("_known"))
    bad = (tagged.select(ROW_TAG, F.explode(refs).alias("_ref"))
           .join(known, "_ref", "left").where(F.col("_known").isNull()))
    return mark(tagged, F.col(ROW_TAG), bitmaps(bad, F.col(ROW_TAG)), flag)


def _known(df: DataFrame, column: str) -> DataFrame:
    return df.select(F.col(column).alias("id")).where(F.col("id").isNotNull()).distinct()


def validate_transactions(tx: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Every order row (repeats included) with seven problem flags and ``valid``.

    A comparison with a null operand counts as a mismatch; money compares
    exactly as decimals.
    """
    line_sum = F.aggregate("items", F.lit(0).cast(MONEY_SUM),
                           lambda acc, it: (acc + it["subtotal"]).cast(MONEY_SUM))
    bad_line = F.exists("items", lambda it: F.coalesce(
        it["subtotal"] != it["quantity"] * it["unit_price"], F.lit(True)))
    with_lines = flag_unknown_refs(tag_rows(tx), F.transform("items", lambda it: it["product_id"]),
                                   _known(products, "product_id"), "unknown_product")
    known_users = _known(users, "user_id").select(F.col("id").alias("user_id"), F.lit(True).alias("_user_known"))
    flagged = with_lines.join(known_users, "user_id", "left").select(
        *tx.columns,
        (F.col("items").isNull() | (F.size("items") == 0)).alias("empty_items"),
        "unknown_product",
        F.coalesce(bad_line, F.lit(False)).alias("line_mismatch"),
        F.coalesce(F.col("subtotal") != F.when(F.col("items").isNull(), F.lit(0).cast(MONEY_SUM))
                   .otherwise(line_sum), F.lit(True)).alias("subtotal_mismatch"),
        F.coalesce(F.col("total") != F.col("subtotal") - F.col("discount"), F.lit(True)).alias("total_mismatch"),
        F.col("_user_known").isNull().alias("unknown_user"),
        F.col("timestamp").isNull().alias("missing_timestamp"))
    return flagged.withColumn("valid", ~F.greatest(*[F.col(f) for f in TRANSACTION_FLAGS]))


TRANSACTION_FLAGS = ("empty_items", "unknown_product", "line_mismatch", "subtotal_mismatch",
                     "total_mismatch", "unknown_user", "missing_timestamp")
SESSION_FLAGS = ("unknown_user", "ends_before_start", "duration_mismatch", "missing_end",
                 "unknown_view", "bad_status")


def validate_sessions(sessions: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Every session row (repeats included) with six problem flags and ``valid``."""
    with_views = flag_unknown_refs(tag_rows(sessions), F.col("viewed_products"), _known(products, "product_id"),
                                   "unknown_view")
    with_users = flag_unknown_refs(with_views, F.array("user_id"), _known(users, "user_id"), "unknown_user")
    end, start, dur = F.col("end_time"), F.col("start_time"), F.col("duration_seconds")
    flagged = with_users.select(
        *sessions.columns,
        "unknown_user",
        F.coalesce(end < start, F.lit(False)).alias("ends_before_start"),
        (end.isNotNull() & dur.isNotNull() & (dur != floor_seconds_between(start, end))).alias("duration_mismatch"),
        (end.isNull() | dur.isNull()).alias("missing_end"),
        "unknown_view",
        (~F.coalesce(F.col("conversion_status").isin(*VALID_STATUSES), F.lit(False))).alias("bad_status"))
    return flagged.withColumn("valid", ~F.greatest(*[F.col(f) for f in SESSION_FLAGS]))


def _reference_counts(refs: DataFrame, target_ids: DataFrame, relation: str) -> DataFrame:
    """references / orphans / nulls for one relation; references are pre-counted per value."""
    per_value = refs.groupBy("ref").agg(F.count(F.lit(1)).alias("n"))
    targets = target_ids.select(F.col("id").alias("ref"), F.lit(True).alias("_hit"))
    joined = per_value.join(targets, "ref", "left")
    return joined.agg(
        F.coalesce(F.sum(F.when(F.col("ref").isNotNull(), F.col("n"))), F.lit(0)).cast("long").alias("references"),
        F.coalesce(F.sum(F.when(F.col("ref").isNotNull() & F.col("_hit").isNull(), F.col("n"))), F.lit(0))
        .cast("long").alias("orphans"),
        F.coalesce(F.sum(F.when(F.col("ref").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("nulls"),
    ).select(F.lit(relation).alias("relation"), "references", "orphans", "nulls")


def orphan_references(tx: DataFrame, sessions: DataFrame, products: DataFrame, users: DataFrame,
                      categories: DataFrame) -> DataFrame:
    """How many references between the shop tables point at nothing, per relation."""
    user_ids, product_ids = _known(users, "user_id"), _known(products, "product_id")
    category_ids = _known(categories, "category_id")
    parts = [
        (tx.select(F.col("user_id").alias("ref")), user_ids, "transactions.user_id"),
        (tx.select(F.explode("items").alias("it")).select(F.col("it.product_id").alias("ref")),
         product_ids, "transactions.items.product_id"),
        (sessions.select(F.col("user_id").alias("ref")), user_ids, "sessions.user_id"),
        (sessions.select(F.explode("viewed_products").alias("ref")), product_ids, "sessions.viewed_products"),
        (sessions.select(F.explode(F.map_keys("cart_contents")).alias("ref")), product_ids,
         "sessions.cart_contents"),
        (products.select(F.col("category_id").alias("ref")), category_ids, "products.category_id"),
    ]
    result = None
    for refs, target, name in parts:
        part = _reference_counts(refs, target, name)
        result = part if result is None else result.unionByName(part)
    return result


VALIDATE_TRANSACTIONS_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, * FROM shop_transactions),
l AS (SELECT rid, unnest(items) AS it FROM r),
lf AS (SELECT l.rid, bool_or(l.it.product_id IS NULL OR p.product_id IS NULL) AS unknown_product,
              bool_or(COALESCE(l.it.subtotal <> l.it.quantity * l.it.unit_price, TRUE)) AS line_mismatch,
              SUM(l.it.subtotal) AS line_sum, bool_or(l.it.subtotal IS NULL) AS any_null_sub
       FROM l LEFT JOIN shop_products p ON l.it.product_id = p.product_id GROUP BY l.rid),
f AS (SELECT r.transaction_id, r.status,
             (r.items IS NULL OR len(r.items) = 0) AS empty_items,
             COALESCE(lf.unknown_product, FALSE) AS unknown_product,
             COALESCE(lf.line_mismatch, FALSE) AS line_mismatch,
             COALESCE(r.subtotal <> CASE WHEN lf.any_null_sub THEN NULL ELSE COALESCE(lf.line_sum, 0) END, TRUE)
               AS subtotal_mismatch,
             COALESCE(r.total <> r.subtotal - r.discount, TRUE) AS total_mismatch,
             (u.user_id IS NULL) AS unknown_user,
             (r."timestamp" IS NULL) AS missing_timestamp
      FROM r LEFT JOIN lf ON lf.rid = r.rid LEFT JOIN shop_users u ON u.user_id = r.user_id)
SELECT *, NOT (empty_items OR unknown_product OR line_mismatch OR subtotal_mismatch OR total_mismatch
               OR unknown_user OR missing_timestamp) AS valid
FROM f
"""

VALIDATE_SESSIONS_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, * FROM shop_sessions),
v AS (SELECT rid, unnest(viewed_products) AS pid FROM r),
vf AS (SELECT v.rid, bool_or(v.pid IS NULL OR p.product_id IS NULL) AS unknown_view
       FROM v LEFT JOIN shop_products p ON v.pid = p.product_id GROUP BY v.rid),
f AS (SELECT r.session_id, r.source_file,
             (u.user_id IS NULL) AS unknown_user,
             COALESCE(r.end_time < r.start_time, FALSE) AS ends_before_start,
             (r.end_time IS NOT NULL AND r.duration_seconds IS NOT NULL AND
              r.duration_seconds <> CAST(floor(date_diff('microsecond', r.start_time, r.end_time) / 1000000.0)
                                         AS BIGINT)) AS duration_mismatch,
             (r.end_time IS NULL OR r.duration_seconds IS NULL) AS missing_end,
             COALESCE(vf.unknown_view, FALSE) AS unknown_view,
             (r.conversion_status IS NULL OR r.conversion_status NOT IN ('converted', 'abandoned', 'browsed'))
               AS bad_status
      FROM r LEFT JOIN vf ON vf.rid = r.rid LEFT JOIN shop_users u ON u.user_id = r.user_id)
SELECT *, NOT (unknown_user OR ends_before_start OR duration_mismatch OR missing_end OR unknown_view
               OR bad_status) AS valid
FROM f
"""

ORPHAN_REFERENCES_SQL = """
WITH refs AS (
  SELECT 'transactions.user_id' AS relation, user_id AS ref, 'u' AS tgt FROM shop_transactions
  UNION ALL SELECT 'transactions.items.product_id', it.product_id, 'p'
            FROM (SELECT unnest(items) AS it FROM shop_transactions)
  UNION ALL SELECT 'sessions.user_id', user_id, 'u' FROM shop_sessions
  UNION ALL SELECT 'sessions.viewed_products', v, 'p' FROM (SELECT unnest(viewed_products) AS v FROM shop_sessions)
  UNION ALL SELECT 'sessions.cart_contents', k, 'p' FROM (SELECT unnest(map_keys(cart_contents)) AS k FROM shop_sessions)
  UNION ALL SELECT 'products.category_id', category_id, 'c' FROM shop_products),
ids AS (SELECT DISTINCT user_id AS id, 'u' AS tgt FROM shop_users
        UNION ALL SELECT DISTINCT product_id, 'p' FROM shop_products
        UNION ALL SELECT DISTINCT category_id, 'c' FROM shop_categories)
SELECT relation, CAST(COUNT(ref) AS BIGINT) AS "references",
       CAST(COUNT(*) FILTER (WHERE ref IS NOT NULL AND ids.id IS NULL) AS BIGINT) AS orphans,
       CAST(COUNT(*) FILTER (WHERE ref IS NULL) AS BIGINT) AS nulls
FROM refs LEFT JOIN ids ON refs.ref = ids.id AND refs.tgt = ids.tgt
GROUP BY relation
"""
