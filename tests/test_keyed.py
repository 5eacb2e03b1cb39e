"""Keyed session tables: key rules, collisions, idempotent upserts, prefix scans, resumable loads."""

import json
import tempfile


from helpers import assert_same, duck
from shoplytics.operators import keyed_sessions as ks
from shoplytics.plans import keyed as jobs
from shoplytics.sources import keyed


def _fresh(prefix="keyed-"):
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def _expected_activity(tables_dir):
    con = duck(tables_dir)
    rows = con.sql("""
        SELECT COALESCE(user_id, 'unknown') || '_' ||
                 CAST(CAST(floor(epoch_us(start_time) / 1000000.0) AS BIGINT) AS VARCHAR) AS row_key,
               user_id, session_id, start_time, end_time, duration_seconds, viewed_products, cart_contents,
               CAST(regexp_extract(source_file, '(\\d+)\\.json$', 1) AS INTEGER) AS chunk
        FROM shop_sessions""").fetchall()
    best = {}
    for r in rows:
        rank = (r[8] if r[8] is not None else -1, r[3], r[2])
        if r[0] not in best or rank > best[r[0]][0]:
            best[r[0]] = (rank, [r])
        elif rank == best[r[0]][0]:
            best[r[0]][1].append(r)
    return {k: v[1] for k, v in best.items()}


def _iso(ts):
    if ts is None:
        return None
    return ts.strftime("%Y-%m-%dT%H:%M:%S") + (f".{ts.microsecond:06d}" if ts.microsecond else "")


def test_activity_table_matches_key_rule(spark, tables_dir):
    got = {r.row_key: r for r in jobs.load_session_activity(spark, tables_dir, _fresh() + "/t").collect()}
    expected = _expected_activity(tables_dir)
    assert set(got) == set(expected)
    for key, candidates in expected.items():
        g = got[key]
        views = None if g.viewed_products is None else json.loads(g.viewed_products)
        cart = None if g.cart_contents is None else json.loads(g.cart_contents)
        shown = (g.user_id, g.session_id, g.start_time, g.end_time, g.duration, views, cart)
        # Copies tied on the whole ranking may differ; any one of them is right.
        assert any(shown == (e[1], e[2], _iso(e[3]), _iso(e[4]), None if e[5] is None else str(e[5]), e[6],
                             None if e[7] is None else dict(e[7])) for e in candidates), key


def test_reloading_changes_nothing(spark, tiny_dir):
    path = _fresh() + "/t"
    sessions = spark.read.parquet(f"{tiny_dir}/shop_sessions.parquet")
    jobs.load_activity(spark, sessions, path)
    first = sorted(tuple(r) for r in ks.flat_activity(keyed.read_keyed_table(spark, path)).collect())
    jobs.load_activity(spark, sessions, path)
    second = sorted(tuple(r) for r in ks.flat_activity(keyed.read_keyed_table(spark, path)).collect())
    assert first == second
    assert keyed.current_version(spark, path) == 2


def test_profiles_defaults_and_collisions(spark, tables_dir):
    got = {r.row_key: tuple(r)[1:] for r in jobs.load_session_profiles(spark, tables_dir, _fresh() + "/p").collect()}
    rows = duck(tables_dir).sql("""
        SELECT COALESCE(user_id, 'unknown') || '_' || strftime(start_time, '%Y-%m-%dT%H:%M:%S') ||
                 CASE WHEN microsecond(start_time) % 1000000 <> 0
                      THEN '.' || lpad(CAST(microsecond(start_time) % 1000000 AS VARCHAR), 6, '0') ELSE '' END,
               CAST(regexp_extract(source_file, '(\\d+)\\.json$', 1) AS INTEGER), session_id,
               COALESCE(CAST(duration_seconds AS VARCHAR), '0'), COALESCE(conversion_status, 'none'),
               COALESCE(device_profile.type, 'unknown'), COALESCE(device_profile.os, 'unknown'),
               COALESCE(device_profile.browser, 'unknown'), COALESCE(geo_data.country, 'unknown'),
               COALESCE(geo_data.state, 'unknown'), COALESCE(geo_data.city, 'unknown'),
               COALESCE(geo_data.ip_address, '')
        FROM shop_sessions""").fetchall()
    best = {}
    for r in rows:
        rank = (r[1] if r[1] is not None else -1, r[2])
        if r[0] not in best or rank > best[r[0]][0]:
            best[r[0]] = (rank, [r[2:]])
        elif rank == best[r[0]][0]:
            best[r[0]][1].append(r[2:])
    assert set(got) == set(best)
    # Copies tied on the whole ranking may differ; any one of them is right.
    assert all(got[k] in cands for k, (_, cands) in best.items())


def test_prefix_scan_is_pushed_down_and_ordered(spark, tiny_dir):
    path = _fresh() + "/t"
    jobs.load_activity(spark, spark.read.parquet(f"{tiny_dir}/shop_sessions.parquet"), path)
    scan = jobs.scan_user_sessions(spark, tiny_dir, "user_00000007", table_path=path)
    keys = [r.row_key for r in scan.collect()]
    assert keys == sorted(keys) and keys and all(k.startswith("user_00000007") for k in keys)
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(row_key,user_00000007)" in plan


def test_incremental_load_resumes_without_loss(spark, tables_dir):
    sessions = spark.read.parquet(f"{tables_dir}/shop_sessions.parquet")
    whole = _fresh() + "/whole"
    jobs.load_activity(spark, sessions, whole)
    expected = sorted(map(tuple, ks.flat_activity(keyed.read_keyed_table(spark, whole)).collect()), key=str)

    path = _fresh() + "/inc"
    assert jobs.apply_session_chunks(spark, sessions, path, chunks_per_batch=7, max_batches=2) == 2
    # A version written without its commit (an interrupted batch) must be ignored and redone.
    partial = keyed.version_path(path, keyed.current_version(spark, path) + 1)
    sessions.limit(3).write.parquet(partial + "_junk")
    jobs.apply_session_chunks(spark, sessions, path, chunks_per_batch=5)
    got = sorted(map(tuple, ks.flat_activity(keyed.read_keyed_table(spark, path)).collect()), key=str)
    assert got == expected
    # Re-applying committed chunks changes nothing.
    assert jobs.apply_session_chunks(spark, sessions, path) == 0


def test_top_customer_sessions(spark, tables_dir):
    assert_same(jobs.top_customer_sessions(spark, tables_dir), tables_dir, ks.TOP_CUSTOMER_SESSIONS_SQL,
                ordered=True)


def test_prefix_filter_reaches_every_version_with_deltas(spark, tiny_dir):
    path = _fresh() + "/t"
    sessions = spark.read.parquet(f"{tiny_dir}/shop_sessions.parquet")
    jobs.load_activity(spark, sessions, path)
    jobs.load_activity(spark, sessions, path)
    assert [k for _, k in keyed._versions(spark, path)] == ["base", "base", "delta"]
    scan = jobs.scan_user_sessions(spark, tiny_dir, "user_00000007", table_path=path)
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert plan.count("StringStartsWith(row_key,user_00000007)") >= 2
    once = _fresh() + "/once"
    jobs.load_activity(spark, sessions, once)
    single = jobs.scan_user_sessions(spark, tiny_dir, "user_00000007", table_path=once)
    assert [tuple(r) for r in scan.collect()] == [tuple(r) for r in single.collect()]
    version = keyed.compact(spark, path)
    assert keyed.read_keyed_table(spark, path, version).count() == keyed.read_keyed_table(spark, once).count()
