"""Behaviour reports compared with DuckDB running the reference SQL."""

import pytest

from helpers import assert_same, duck_rows
from shoplytics.operators import behavior
from shoplytics.plans import activity

CASES = [
    ("top_viewed_products", activity.top_viewed_products, behavior.TOP_VIEWED_PRODUCTS_SQL, True),
    ("product_performance", activity.product_performance, behavior.PRODUCT_PERFORMANCE_SQL, True),
    ("conversion_funnel", activity.conversion_funnel, behavior.CONVERSION_FUNNEL_SQL, False),
    ("engagement_conversion", activity.engagement_conversion, behavior.ENGAGEMENT_CONVERSION_SQL, False),
    ("conversion_by_device", activity.conversion_by_device, behavior.CONVERSION_BY_DEVICE_SQL, True),
    ("abandoned_cart_products", activity.abandoned_cart_products, behavior.ABANDONED_CART_PRODUCTS_SQL, False),
    ("daily_kpis", activity.daily_kpis, behavior.DAILY_KPIS_SQL, True),
    ("page_transitions", activity.page_transitions, behavior.PAGE_TRANSITIONS_SQL, False),
    ("product_daily_metrics", activity.product_daily_metrics, behavior.PRODUCT_DAILY_METRICS_SQL, False),
    ("user_activity_range", activity.user_activity_range, behavior.USER_ACTIVITY_RANGE_SQL, True),
]


def test_activity_range_filters_reach_the_scan(spark, tiny_dir):
    plan = activity.user_activity_range(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(user_id,user_00000007)" in plan


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_activity_matches_sql(spark, tables_dir, name, job, sql, ordered):
    assert_same(job(spark, tables_dir), tables_dir, sql, ordered=ordered)


def _within(estimate: int, exact: int) -> bool:
    if exact <= 10:
        return estimate == exact
    return abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("job,sql", [
    (activity.approx_distinct_viewers, behavior.EXACT_DISTINCT_VIEWERS_SQL),
    (activity.approx_daily_active_users, behavior.EXACT_DAILY_ACTIVE_USERS_SQL),
])
def test_approximate_counts_within_bounds(spark, tables_dir, job, sql):
    got = {r[0]: r[1] for r in job(spark, tables_dir).collect()}
    _, rows = duck_rows(tables_dir, sql)
    exact = {r[0]: r[1] for r in rows}
    assert set(got) == set(exact)
    bad = [(k, got[k], exact[k]) for k in exact if not _within(got[k], exact[k])]
    assert not bad, bad[:5]


def test_page_probabilities_sum_to_one(spark, tiny_dir):
    rows = activity.page_transitions(spark, tiny_dir).groupBy("from_page").sum("probability").collect()
    assert all(abs(r[1] - 1) < 1e-9 for r in rows)
