"""Browsing-behaviour reports over sessions: views, funnel, devices, carts,
daily figures, page transitions and approximate distinct counts.

Session arrays are unnested with generators (``explode``/``inline``) and
aggregated with map-side partial aggregation, so a heavy automated account
with hundreds of views per session only adds rows, never a hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.money import MONEY_SUM, money_sum
from shoplytics.functions.text import count_entries, normalized_device, strip_space
from shoplytics.operators.flatten import line_items

CONVERTED = "converted"


def top_viewed_products(sessions: DataFrame, k: int | None = None) -> DataFrame:
    """View entries per product (a product seen three times in a session counts 3).

    Null entries form one null group; most viewed first, ties by product id
    with null last.  ``k=None`` returns every product.
    """
    ranked = (sessions.select(F.explode("viewed_products").alias("product_id"))
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("views"))
              .orderBy(F.desc("views"), F.asc_nulls_last("product_id")))
    return ranked.limit(k) if k is not None else ranked


def product_performance(tx: DataFrame, sessions: DataFrame, k: int = 10) -> DataFrame:
    """Order lines against view entries per product, top ``k`` by purchases."""
    purchases = (line_items(tx).where(F.col("product_id").isNotNull())
                 .groupBy("product_id").agg(F.count(F.lit(1)).alias("purchases")))
    views = (sessions.select(F.explode("viewed_products").alias("product_id"))
             .where(F.col("product_id").isNotNull())
             .groupBy("product_id").agg(F.count(F.lit(1)).alias("views")))
    return (purchases.join(views, "product_id", "full")
            .select("product_id", F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
                    F.coalesce("views", F.lit(0)).cast("long").alias("views"))
            .orderBy(F.desc("purchases"), F.asc("product_id")).limit(k))


def conversion_funnel(sessions: DataFrame, tx: DataFrame) -> DataFrame:
    """Three independent totals: view entries, cart keys and order rows.

    The stages are in different units and need not decrease.  Each side is
    one global aggregate with partial sums per task.
    """
    s = sessions.agg(F.sum(count_entries("viewed_products")).cast("long").alias("views"),
                     F.sum(count_entries("cart_contents")).cast("long").alias("carts"))
    session_stages = s.select(F.expr(
        "stack(2, 'Product Views', coalesce(views, 0L), 'Cart Additions', coalesce(carts, 0L))"
        " AS (stage, event_count)"))
    purchases = tx.agg(F.count(F.lit(1)).cast("long").alias("event_count")) \
        .select(F.lit("Purchases").alias("stage"), "event_count")
    return session_stages.unionByName(purchases)


def engagement_conversion(sessions: DataFrame) -> DataFrame:
    """Population Pearson correlation of duration and of view count with conversion.

    Computed from covariance and standard deviations in one pass; a
    correlation is null when either variable is constant or there are no rows.
    """
    flag = F.when(F.col("conversion_status") == CONVERTED, 1.0).otherwise(0.0)
    views = count_entries("viewed_products").cast("double")
    duration = F.col("duration_seconds").cast("double")
    flag_with_duration = F.when(duration.isNotNull(), flag)
    stats = sessions.agg(
        F.covar_pop(duration, flag_with_duration).alias("cov_d"),
        F.stddev_pop(duration).alias("sd_d"), F.stddev_pop(flag_with_duration).alias("sd_fd"),
        F.covar_pop(views, flag).alias("cov_v"),
        F.stddev_pop(views).alias("sd_v"), F.stddev_pop(flag).alias("sd_f"))

    def corr(cov, sd_x, sd_y):
        denom = F.col(sd_x) * F.col(sd_y)
        return F.when(denom > 0, F.col(cov) / denom)

    return stats.select(corr("cov_d", "sd_d", "sd_fd").alias("duration_corr"),
                        corr("cov_v", "sd_v", "sd_f").alias("views_corr"))


def conversion_by_device(sessions: DataFrame) -> DataFrame:
    """Sessions, conversions and mean view entries per normalised device type."""
    return (sessions.groupBy(normalized_device(F.col("device_profile.type")).alias("device"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count(F.when(F.col("conversion_status") == CONVERTED, 1)).alias("converted"),
                 F.avg(count_entries("viewed_products")).alias("avg_views"))
            .select("device", "sessions", "converted",
                    (F.col("converted") / F.col("sessions")).alias("conversion_rate"), "avg_views")
            .orderBy("device"))


def abandoned_cart_products(sessions: DataFrame) -> DataFrame:
    """Per product: abandoned carts holding it and units in them.

    Units count only values that are plain integer text; other values (JSON
    objects, words) are ignored.
    """
    entries = (sessions.where((F.col("conversion_status") == "abandoned") & F.col("cart_contents").isNotNull())
               .select(F.explode("cart_contents").alias("product_id", "qty")))
    qty = strip_space("qty")
    units = F.when(qty.rlike(r"^[0-9]+$"), qty.try_cast("long"))
    return (entries.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("abandoned_carts"),
                 F.coalesce(F.sum(units), F.lit(0)).cast("long").alias("units"))
            .orderBy(F.desc("abandoned_carts"), "product_id"))


def daily_kpis(sessions: DataFrame, tx: DataFrame) -> DataFrame:
    """Daily sessions, conversion rate, orders, revenue, order value and active users.

    Each side is aggregated per day before the joins; active users are
    distinct (day, user) pairs over sessions and orders together, deduplicated
    map-side.  Every day between the first and last active day appears.
    """
    s_day = sessions.select(F.to_date("start_time").alias("day"), "user_id", "conversion_status")
    o_day = (tx.where(F.col("timestamp").isNotNull())
             .select(F.to_date("timestamp").alias("day"), "user_id", "total"))
    s_agg = s_day.groupBy("day").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("conversion_status") == CONVERTED, 1)).alias("converted"))
    o_agg = o_day.groupBy("day").agg(F.count(F.lit(1)).alias("orders"),
                                     money_sum("total").alias("revenue"),
                                     F.count("total").alias("_priced"))
    active = (s_day.select("day", "user_id").unionByName(o_day.select("day", "user_id"))
              .where(F.col("user_id").isNotNull()).distinct()
              .groupBy("day").agg(F.count(F.lit(1)).alias("active_users")))
    days = s_day.select("day").unionByName(o_day.select("day")).where(F.col("day").isNotNull())
    calendar = (days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
                .where(F.col("lo").isNotNull())
                .select(F.explode(F.sequence("lo", "hi")).alias("day")))
    joined = (calendar.join(s_agg, "day", "left").join(o_agg, "day", "left")
              .join(active, "day", "left"))
    sessions_n = F.coalesce("sessions", F.lit(0)).cast("long")
    revenue = F.coalesce("revenue", F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM)
    return joined.select(
        "day", sessions_n.alias("sessions"),
        F.coalesce("converted", F.lit(0)).cast("long").alias("converted"),
        F.when(sessions_n > 0, F.col("converted") / sessions_n).alias("conversion_rate"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        revenue.alias("revenue"),
        F.when(F.col("_priced") > 0, revenue.cast("double") / F.col("_priced")).alias("avg_order_value"),
        F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"),
    ).orderBy("day")


def page_steps(sessions: DataFrame) -> DataFrame:
    """One row per page view: the previous page type (null for the entry page) and this one."""
    steps = F.transform(
        "page_views",
        lambda pv, i: F.struct(
            F.when(i > 0, F.element_at(F.col("page_views"), i)["page_type"]).alias("from_page"),
            pv["page_type"].alias("to_page")))
    return sessions.where(F.col("page_views").isNotNull()).select(F.inline(steps))


def page_transitions(sessions: DataFrame) -> DataFrame:
    """Measured first-order page transition counts and probabilities.

    The null ``from_page`` group holds entry pages.  Probabilities are counts
    over the total leaving the same page, a window over the aggregated rows
    only (page types squared).
    """
    counts = page_steps(sessions).groupBy("from_page", "to_page").agg(
        F.count(F.lit(1)).alias("transitions"))
    leaving = F.sum("transitions").over(Window.partitionBy("from_page"))
    return (counts.withColumn("probability", F.col("transitions") / leaving)
            .orderBy(F.asc_nulls_first("from_page"), F.asc_nulls_last("to_page")))


def product_daily_metrics(sessions: DataFrame, tx: DataFrame) -> DataFrame:
    """Views, cart additions, units and revenue per product and day, keyed ``product_id#date``.

    The three fact streams are unioned and aggregated once; sessions count on
    their start date and orders on their timestamp's date.
    """
    zero_money = F.lit(0).cast(MONEY_SUM)
    # Views and cart keys come from one pass over sessions: both arrays become
    # (product, view, cart) entries of one generated array.
    entry = "array<struct<product_id:string,views:int,cart_adds:int>>"
    viewed = F.transform(F.filter("viewed_products", lambda p: p.isNotNull()),
                         lambda p: F.struct(p.alias("product_id"), F.lit(1).alias("views"),
                                            F.lit(0).alias("cart_adds")))
    carted = F.transform(F.map_keys("cart_contents"),
                         lambda p: F.struct(p.alias("product_id"), F.lit(0).alias("views"),
                                            F.lit(1).alias("cart_adds")))
    empty = F.array().cast(entry)
    session_facts = (sessions.select(F.to_date("start_time").alias("day"),
                                     F.inline(F.concat(F.coalesce(viewed, empty), F.coalesce(carted, empty))))
                     .select("product_id", "day", "views", "cart_adds",
                             F.lit(0).cast("long").alias("units"), zero_money.alias("revenue")))
    lines = (line_items(tx).where(F.col("product_id").isNotNull() & F.col("timestamp").isNotNull())
             .select("product_id", F.to_date("timestamp").alias("day"), F.lit(0).alias("views"),
                     F.lit(0).alias("cart_adds"), F.coalesce("quantity", F.lit(0)).cast("long").alias("units"),
                     F.coalesce("subtotal", zero_money).cast(MONEY_SUM).alias("revenue")))
    facts = session_facts.unionByName(lines)
    return (facts.groupBy("product_id", "day")
            .agg(F.sum("views").cast("long").alias("views"), F.sum("cart_adds").cast("long").alias("cart_adds"),
                 F.sum("units").cast("long").alias("units"), money_sum("revenue").alias("revenue"))
            .select(F.concat_ws("#", "product_id", F.col("day").cast("string")).alias("row_key"),
                    "product_id", "day", "views", "cart_adds", "units", "revenue"))


def approx_distinct(c: str, lg_k: int = 14):
    """Approximate distinct count with a DataSketches HLL sketch.

    The sketch keeps exact coupon lists for small groups, so small counts come
    out exact, and switches to a fixed-size HLL array (2^lg_k registers,
    about 0.8% standard error at lg_k=14) for large ones.  Sketches merge
    map-side, so repeated values cost nothing extra.
    """
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k))).cast("long")


def approx_distinct_viewers(sessions: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct users per viewed product."""
    return (sessions.where(F.col("user_id").isNotNull())
            .select("user_id", F.explode("viewed_products").alias("product_id"))
            .where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(approx_distinct("user_id", lg_k).alias("viewers")))


def approx_daily_active_users(sessions: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct users starting a session on each day."""
    return (sessions.where(F.col("user_id").isNotNull())
            .groupBy(F.to_date("start_time").alias("day"))
            .agg(approx_distinct("user_id", lg_k).alias("active_users"))
            .orderBy("day"))


def user_activity_range(sessions: DataFrame, user_id: str, start, end) -> DataFrame:
    """One user's session rows starting in ``[start, end)``, in time order.

    The user and time predicates reach the Parquet scan as pushed filters.
    """
    lo = F.lit(str(start)).cast("timestamp_ntz")
    hi = F.lit(str(end)).cast("timestamp_ntz")
    return (sessions.where((F.col("user_id") == F.lit(user_id)) & (F.col("start_time") >= lo)
                           & (F.col("start_time") < hi))
            .select("session_id", "start_time", "end_time", "duration_seconds", "conversion_status", "source_file")
            .orderBy("start_time", "session_id", "source_file"))


FUNNEL_PAGES = ("visit", "product_detail", "cart", "checkout", "confirmation")


def ordered_page_funnel(sessions: DataFrame, pages: tuple[str, ...] = FUNNEL_PAGES) -> DataFrame:
    """Per device, the sessions that reach each of ``pages`` in this order, other pages allowed in between.

    Every session with a page journey reaches the first step.  Each journey is read once, looking out for one
    page at a time: the earliest match always leaves the most pages for the steps after it.
    """
    names = F.array(*map(F.lit, pages))
    reached = F.aggregate("page_views", F.lit(1), lambda step, page: F.when(page["page_type"] == F.get(names, step), step + 1)
                          .otherwise(step))
    counts = (sessions.where(F.size("page_views") > 0)
              .select(normalized_device("device_profile.type").alias("device"), reached.alias("reached"))
              .groupBy("device").agg(F.array(*(F.count_if(F.col("reached") >= k) for k in range(1, len(pages) + 1))).alias("n")))
    before = F.when(F.get("n", F.col("at") - 1) > 0, F.get("n", F.col("at") - 1))
    return (counts.select("device", "n", F.posexplode("n").alias("at", "sessions"))
            .select("device", (F.col("at") + 1).alias("step"), F.get(names, F.col("at")).alias("page_type"), "sessions",
                    (F.col("sessions") / before).alias("step_rate")).orderBy("device", "step"))


ORDERED_PAGE_FUNNEL_SQL = """
WITH s AS (
  SELECT COALESCE(NULLIF(lower(regexp_replace(device_profile.type, '^\\s+|\\s+$', '', 'g')), ''), 'unknown') AS device,
         [p.page_type for p in page_views] AS j FROM shop_sessions WHERE len(page_views) > 0),
a AS (SELECT device, j, COALESCE(list_position(j, 'product_detail'), 0) AS a FROM s),
b AS (SELECT device, a, j[a + 1:] AS j, CASE WHEN a > 0 THEN COALESCE(list_position(j[a + 1:], 'cart'), 0) ELSE 0 END AS b FROM a),
c AS (SELECT device, a, b, j[b + 1:] AS j, CASE WHEN b > 0 THEN COALESCE(list_position(j[b + 1:], 'checkout'), 0) ELSE 0 END AS c FROM b),
d AS (SELECT device, a, b, c, CASE WHEN c > 0 THEN COALESCE(list_position(j[c + 1:], 'confirmation'), 0) ELSE 0 END AS d FROM c),
g AS (SELECT device, [COUNT(*), COUNT_IF(a > 0), COUNT_IF(b > 0), COUNT_IF(c > 0), COUNT_IF(d > 0)] AS n FROM d GROUP BY device),
n AS (SELECT device, unnest(n) AS sessions, unnest([1, 2, 3, 4, 5]) AS step FROM g)
SELECT device, CAST(step AS INT) AS step, ['visit', 'product_detail', 'cart', 'checkout', 'confirmation'][step] AS page_type,
       CAST(sessions AS BIGINT) AS sessions,
       sessions / NULLIF(lag(sessions) OVER (PARTITION BY device ORDER BY step), 0) AS step_rate
FROM n ORDER BY device, step
"""

TOP_VIEWED_PRODUCTS_SQL = """
SELECT product_id, CAST(COUNT(*) AS BIGINT) AS views
FROM (SELECT unnest(viewed_products) AS product_id FROM shop_sessions)
GROUP BY product_id ORDER BY views DESC, product_id ASC NULLS LAST
"""

PRODUCT_PERFORMANCE_SQL = """
WITH p AS (SELECT it.product_id AS product_id, COUNT(*) AS purchases
           FROM (SELECT unnest(items) AS it FROM shop_transactions)
           WHERE it.product_id IS NOT NULL GROUP BY 1),
v AS (SELECT product_id, COUNT(*) AS views
      FROM (SELECT unnest(viewed_products) AS product_id FROM shop_sessions)
      WHERE product_id IS NOT NULL GROUP BY 1)
SELECT COALESCE(p.product_id, v.product_id) AS product_id,
       CAST(COALESCE(purchases, 0) AS BIGINT) AS purchases, CAST(COALESCE(views, 0) AS BIGINT) AS views
FROM p FULL OUTER JOIN v ON p.product_id = v.product_id
ORDER BY purchases DESC, product_id ASC LIMIT 10
"""

CONVERSION_FUNNEL_SQL = """
SELECT 'Product Views' AS stage,
       CAST(COALESCE(SUM(COALESCE(len(viewed_products), 0)), 0) AS BIGINT) AS event_count FROM shop_sessions
UNION ALL
SELECT 'Cart Additions', CAST(COALESCE(SUM(COALESCE(cardinality(cart_contents), 0)), 0) AS BIGINT)
FROM shop_sessions
UNION ALL
SELECT 'Purchases', CAST(COUNT(*) AS BIGINT) FROM shop_transactions
"""

ENGAGEMENT_CONVERSION_SQL = """
WITH s AS (SELECT CAST(duration_seconds AS DOUBLE) AS d,
                  CASE WHEN conversion_status = 'converted' THEN 1.0 ELSE 0.0 END AS f,
                  CAST(COALESCE(len(viewed_products), 0) AS DOUBLE) AS v FROM shop_sessions),
a AS (SELECT covar_pop(d, f) FILTER (WHERE d IS NOT NULL) AS cov_d,
             stddev_pop(d) AS sd_d, stddev_pop(f) FILTER (WHERE d IS NOT NULL) AS sd_fd,
             covar_pop(v, f) AS cov_v, stddev_pop(v) AS sd_v, stddev_pop(f) AS sd_f FROM s)
SELECT CASE WHEN sd_d * sd_fd > 0 THEN cov_d / (sd_d * sd_fd) END AS duration_corr,
       CASE WHEN sd_v * sd_f > 0 THEN cov_v / (sd_v * sd_f) END AS views_corr
FROM a
"""

CONVERSION_BY_DEVICE_SQL = """
WITH s AS (SELECT lower(regexp_replace(device_profile.type, '^\\s+|\\s+$', '', 'g')) AS t,
                  conversion_status, COALESCE(len(viewed_products), 0) AS v FROM shop_sessions),
d AS (SELECT CASE WHEN t IS NULL OR t = '' THEN 'unknown' ELSE t END AS device, conversion_status, v FROM s)
SELECT device, CAST(COUNT(*) AS BIGINT) AS sessions,
       CAST(COUNT(*) FILTER (WHERE conversion_status = 'converted') AS BIGINT) AS converted,
       COUNT(*) FILTER (WHERE conversion_status = 'converted') / COUNT(*) AS conversion_rate,
       AVG(v) AS avg_views
FROM d GROUP BY device ORDER BY device
"""

ABANDONED_CART_PRODUCTS_SQL = """
WITH e AS (SELECT unnest(map_keys(cart_contents)) AS product_id, unnest(map_values(cart_contents)) AS qty
           FROM shop_sessions WHERE conversion_status = 'abandoned' AND cart_contents IS NOT NULL),
c AS (SELECT product_id, regexp_replace(qty, '^\\s+|\\s+$', '', 'g') AS q FROM e)
SELECT product_id, CAST(COUNT(*) AS BIGINT) AS abandoned_carts,
       CAST(COALESCE(SUM(CASE WHEN regexp_full_match(q, '[0-9]+') THEN TRY_CAST(q AS BIGINT) END), 0) AS BIGINT)
         AS units
FROM c GROUP BY product_id
"""

DAILY_KPIS_SQL = """
WITH s AS (SELECT CAST(start_time AS DATE) AS day, user_id, conversion_status FROM shop_sessions),
o AS (SELECT CAST("timestamp" AS DATE) AS day, user_id, total FROM shop_transactions WHERE "timestamp" IS NOT NULL),
sa AS (SELECT day, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE conversion_status = 'converted') AS converted
       FROM s GROUP BY day),
oa AS (SELECT day, COUNT(*) AS orders, COALESCE(SUM(total), 0) AS revenue, COUNT(total) AS priced
       FROM o GROUP BY day),
au AS (SELECT day, COUNT(DISTINCT user_id) AS active_users
       FROM (SELECT day, user_id FROM s UNION ALL SELECT day, user_id FROM o) WHERE user_id IS NOT NULL GROUP BY day),
cal AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day
        FROM (SELECT day FROM s UNION ALL SELECT day FROM o) HAVING MIN(day) IS NOT NULL)
SELECT cal.day, CAST(COALESCE(sessions, 0) AS BIGINT) AS sessions,
       CAST(COALESCE(converted, 0) AS BIGINT) AS converted,
       CASE WHEN COALESCE(sessions, 0) > 0 THEN converted / sessions END AS conversion_rate,
       CAST(COALESCE(orders, 0) AS BIGINT) AS orders,
       CAST(COALESCE(revenue, 0) AS DECIMAL(28,2)) AS revenue,
       CASE WHEN priced > 0 THEN CAST(revenue AS DOUBLE) / priced END AS avg_order_value,
       CAST(COALESCE(active_users, 0) AS BIGINT) AS active_users
FROM cal LEFT JOIN sa USING (day) LEFT JOIN oa USING (day) LEFT JOIN au USING (day)
ORDER BY cal.day
"""

PAGE_TRANSITIONS_SQL = """
WITH steps AS (
  SELECT CASE WHEN i > 1 THEN page_views[i - 1].page_type END AS from_page, page_views[i].page_type AS to_page
  FROM (SELECT page_views, generate_subscripts(page_views, 1) AS i FROM shop_sessions WHERE page_views IS NOT NULL)),
c AS (SELECT from_page, to_page, CAST(COUNT(*) AS BIGINT) AS transitions FROM steps GROUP BY ALL)
SELECT from_page, to_page, transitions,
       transitions / SUM(transitions) OVER (PARTITION BY from_page) AS probability
FROM c
"""

PRODUCT_DAILY_METRICS_SQL = """
WITH f AS (
  SELECT product_id, CAST(start_time AS DATE) AS day, 1 AS views, 0 AS cart_adds, 0 AS units, 0 AS revenue
  FROM (SELECT start_time, unnest(viewed_products) AS product_id FROM shop_sessions) WHERE product_id IS NOT NULL
  UNION ALL
  SELECT unnest(map_keys(cart_contents)), CAST(start_time AS DATE), 0, 1, 0, 0 FROM shop_sessions
  UNION ALL
  SELECT it.product_id, CAST("timestamp" AS DATE), 0, 0, COALESCE(it.quantity, 0), COALESCE(it.subtotal, 0)
  FROM (SELECT "timestamp", unnest(items) AS it FROM shop_transactions WHERE "timestamp" IS NOT NULL)
  WHERE it.product_id IS NOT NULL)
SELECT product_id || '#' || strftime(day, '%Y-%m-%d') AS row_key, product_id, day,
       CAST(SUM(views) AS BIGINT) AS views, CAST(SUM(cart_adds) AS BIGINT) AS cart_adds,
       CAST(SUM(units) AS BIGINT) AS units, CAST(SUM(revenue) AS DECIMAL(28,2)) AS revenue
FROM f GROUP BY product_id, day ORDER BY row_key
"""

EXACT_DISTINCT_VIEWERS_SQL = """
SELECT product_id, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS viewers
FROM (SELECT user_id, unnest(viewed_products) AS product_id FROM shop_sessions WHERE user_id IS NOT NULL)
WHERE product_id IS NOT NULL GROUP BY product_id
"""

EXACT_DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(start_time AS DATE) AS day, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS active_users
FROM shop_sessions WHERE user_id IS NOT NULL GROUP BY 1 ORDER BY 1
"""

USER_ACTIVITY_RANGE_SQL = """
SELECT session_id, start_time, end_time, duration_seconds, conversion_status, source_file
FROM shop_sessions
WHERE user_id = 'user_00000007' AND start_time >= TIMESTAMP '2026-04-01 00:00:00'
  AND start_time < TIMESTAMP '2026-04-08 00:00:00'
ORDER BY start_time, session_id, source_file
"""
