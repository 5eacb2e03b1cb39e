"""Visits over time: sessions built from single events, and how many are open at once."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.dates import epoch_seconds
from shoplytics.session import written


def sessions_from_events(events: DataFrame, gap: datetime.timedelta = datetime.timedelta(hours=12)) -> DataFrame:
    """One row per session: a user's events with at most ``gap`` from each to the next.

    Time is cut into slots no longer than ``gap``, so a user's events in one slot are always one session.  Only the
    first and last time of each slot are put in order per user; a user with a large share of
    all events has no more slots than anyone else.  Events without a user or time drop out, repeated ones count once.
    """
    if gap < datetime.timedelta(seconds=1):
        raise ValueError("gap must be at least one second")
    slot = F.floor(epoch_seconds("ts") / F.lit(int(gap.total_seconds())))
    placed = (events.where("user_id IS NOT NULL AND ts IS NOT NULL")
              .groupBy("user_id", slot.alias("slot"), "event_id")
              .agg(F.min("ts").alias("first"), F.max("ts").alias("last"),
                   *(F.max(F.coalesce(F.col("event_type") == kind, F.lit(False))).alias(kind) for kind in ("view", "purchase"))))
    so_far = Window.partitionBy("user_id").orderBy("slot")
    starts = (placed.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
              .withColumn("before", F.lag("last").over(so_far))
              .withColumn("start_time", F.max(F.when(F.col("before").isNull() | (F.col("first") - F.col("before") > F.lit(gap)),
                                                     F.col("first"))).over(so_far))
              .select("user_id", "slot", "start_time"))
    # An event that was sent with two times may stand in two slots of its session.
    return (placed.join(starts, ["user_id", "slot"]).groupBy("user_id", "start_time", "event_id")
            .agg(F.max("last").alias("last"), F.max("view").alias("view"), F.max("purchase").alias("purchase"))
            .groupBy("user_id", "start_time")
            .agg(F.max("last").alias("end_time"), F.count("event_id").alias("events"),
                 F.count_if(F.col("view") & F.col("event_id").isNotNull()).alias("views"), F.max("purchase").alias("purchase"))
            .select("user_id", "start_time", "end_time",
                    F.expr("(end_time - start_time) DIV INTERVAL '1' SECOND").alias("duration_seconds"), "events", "views",
                    F.when(F.col("purchase"), F.lit("converted")).otherwise(F.lit("none")).alias("conversion_status")))


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Per day with an open session: the most sessions open at once, and the first moment with that many.

    Copies of a session are one, open from its first start until before its last end.  Starts and ends are first
    summed per moment.  Each hour is then counted through by itself, from the number of sessions open when it began.
    """
    spans = (sessions.groupBy("session_id").agg(F.min("start_time").alias("start"), F.max("end_time").alias("end"))
             .where("start < end"))
    changes = written(
        spans.select(F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                                      F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))))
        .groupBy("at").agg(F.sum("change").alias("change")), "session-changes")
    # Every day begins with a moment of its own, also one on which no session starts or ends.
    midnights = (changes.agg(F.to_date(F.min("at")).alias("first"), F.to_date(F.max("at")).alias("last"))
                 .select(F.explode(F.sequence("first", "last")).alias("day"))
                 .select(F.col("day").cast("timestamp_ntz").alias("at"), F.lit(0).alias("change")))
    moments = (changes.union(midnights).groupBy("at").agg(F.sum("change").alias("change"))
               .withColumns({"day": F.to_date("at"), "hour": F.hour("at")}))
    earlier = Window.orderBy("day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    opening = (moments.groupBy("day", "hour").agg(F.sum("change").alias("change"))
               .select("day", "hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("open")))
    so_far = Window.partitionBy("day", "hour").orderBy("at")
    return (moments.withColumn("more", F.sum("change").over(so_far)).join(opening, ["day", "hour"])
            .withColumn("open", F.col("open") + F.col("more")).groupBy("day")
            .agg(F.max("open").alias("peak_sessions"), F.min_by("at", F.struct(-F.col("open"), "at")).alias("peak_at"))
            .where("peak_sessions > 0"))


SESSIONS_FROM_EVENTS_SQL = """
WITH timed AS (SELECT DISTINCT user_id, ts, event_id, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN ts - LAG(ts) OVER w <= INTERVAL 12 HOUR THEN 0 ELSE 1 END AS fresh
  FROM timed WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT *, SUM(fresh) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS n FROM marked)
SELECT user_id, MIN(ts) AS start_time, MAX(ts) AS end_time,
       CAST((epoch_us(MAX(ts)) - epoch_us(MIN(ts))) // 1000000 AS BIGINT) AS duration_seconds,
       COUNT(DISTINCT event_id) AS events, COUNT(DISTINCT event_id) FILTER (event_type = 'view') AS views,
       CASE WHEN bool_or(event_type = 'purchase') THEN 'converted' ELSE 'none' END AS conversion_status
FROM numbered GROUP BY user_id, n
"""

PEAK_CONCURRENT_SESSIONS_SQL = """
WITH spans AS (
  SELECT MIN(start_time) AS s, MAX(end_time) AS e FROM shop_sessions GROUP BY session_id HAVING MIN(start_time) < MAX(end_time)),
moments AS (
  SELECT s AS t FROM spans UNION
  SELECT unnest(generate_series(date_trunc('day', s), e, INTERVAL 1 DAY)) FROM spans),
loads AS (SELECT t, COUNT(*) AS n FROM moments JOIN spans ON s <= t AND t < e GROUP BY t)
SELECT CAST(t AS DATE) AS day, MAX(n) AS peak_sessions, arg_min(t, (-n, t)) AS peak_at FROM loads GROUP BY 1
"""
