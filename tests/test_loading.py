"""JSON loading round trips, generic lookups and schema standardisation."""

import json
import os
import tempfile
from pyspark.sql.types import LongType, StringType, StructField, StructType

from helpers import norm
from shoplytics.operators import relations, standardize


def _rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=str)


def _iso(v):
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, dict):
        return {k: _iso(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_iso(x) for x in v]
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(v)
    return v


def test_lookup_embeds_matches_or_unwinds(spark):
    # Made-up users and orders, with a null key on each side and an orphan order.
    left = spark.createDataFrame([("u1",), ("u2",), (None,)], "user_id string")
    right = spark.createDataFrame([("t1", "u1"), ("t2", "u1"), ("t3", None), ("t4", "u9")],
                                  "transaction_id string, user_id string")
    got = {r.user_id: sorted(x.transaction_id for x in r.orders)
           for r in relations.lookup(left, right, "user_id", "user_id", "orders").collect()}
    assert got == {"u1": ["t1", "t2"], "u2": [], None: []}
    unwound = relations.lookup(left, right, "user_id", "user_id", "order", unwind=True)
    assert sorted(r.order.transaction_id for r in unwound.collect()) == ["t1", "t2"]


def test_standardize_casts_fills_and_flattens(spark):
    # Made-up rows with a bad number and a missing column.
    df = spark.createDataFrame([("1", "x"), ("oops", None)], "n string, name string")
    schema = StructType([StructField("n", LongType()), StructField("name", StringType()),
                         StructField("geo", StructType([StructField("city", StringType())]))])
    got = standardize.standardize(df, schema, {"name": "unknown"}, flatten=True)
    assert got.columns == ["n", "name", "geo_city"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(1, "x", None), (None, "unknown", None)], key=str)
    times = spark.createDataFrame([("2026-03-03 10:00:00.25",), ("03/03/2026",)], "t string")
    parsed = [r.t for r in standardize.normalize_timestamps(times, ["t"]).collect()]
    assert parsed[0].microsecond == 250000 and parsed[1] is None
