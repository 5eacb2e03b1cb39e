"""Session rows shaped for the keyed profile and activity tables.

Both layouts key a session by its user and start time and store text cells
in column families, with the loader's defaults for missing values:

* profiles  - key ``user_id`` + ``_`` + start time as ISO text; families
  meta{session_id}, stats{duration, conversion}, device{type, os, browser},
  geo{country, state, city, ip}.  Later chunks win a collision, then the
  greater session id.
* activity  - key ``user_id`` + ``_`` + start second since 1970; families
  info{start_time, end_time, duration}, events{viewed_products, cart_contents}
  with JSON text.  Later chunks win, then the later start, then the greater
  session id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

from shoplytics.functions.dates import epoch_seconds, iso_text
from shoplytics.functions.text import UNKNOWN, chunk_number, row_key, with_default
from shoplytics.sources.keyed import RANK, ROW_KEY

PROFILE_FAMILIES = {"meta": ["session_id"], "stats": ["duration", "conversion"],
                    "device": ["type", "os", "browser"], "geo": ["country", "state", "city", "ip"]}
PROFILE_KEYS = [StructField("user_id", StringType())]
PROFILE_RANK = StructType([StructField("chunk", IntegerType()), StructField("session_id", StringType())])

ACTIVITY_FAMILIES = {"info": ["start_time", "end_time", "duration"],
                     "events": ["viewed_products", "cart_contents"]}
ACTIVITY_KEYS = [StructField("user_id", StringType()), StructField("session_id", StringType())]
ACTIVITY_RANK = StructType([StructField("chunk", IntegerType()), StructField("start_time", TimestampNTZType()),
                            StructField("session_id", StringType())])

ACTIVITY_COLUMNS = ["row_key", "user_id", "session_id", "start_time", "end_time", "duration",
                    "viewed_products", "cart_contents"]
PROFILE_COLUMNS = ["row_key", "session_id", "duration", "conversion", "device_type", "device_os",
                   "device_browser", "geo_country", "geo_state", "geo_city", "geo_ip"]


def _chunk() -> Column:
    return F.coalesce(chunk_number("source_file"), F.lit(-1))


def session_profile_rows(sessions: DataFrame) -> DataFrame:
    """Profile-table rows: text cells with the loader's defaults."""
    key = row_key(with_default("user_id", UNKNOWN), iso_text("start_time"))
    return sessions.select(
        key.alias(ROW_KEY), F.col("user_id"),
        F.struct(F.col("session_id").alias("session_id")).alias("meta"),
        F.struct(with_default(F.col("duration_seconds").cast("string"), "0").alias("duration"),
                 with_default("conversion_status", "none").alias("conversion")).alias("stats"),
        F.struct(*[with_default(F.col(f"device_profile.{f}"), UNKNOWN).alias(f)
                   for f in ("type", "os", "browser")]).alias("device"),
        F.struct(*[with_default(F.col(f"geo_data.{f}"), UNKNOWN).alias(f) for f in ("country", "state", "city")],
                 with_default(F.col("geo_data.ip_address"), "").alias("ip")).alias("geo"),
        F.struct(_chunk().alias("chunk"), F.col("session_id")).alias(RANK))


def session_activity_rows(sessions: DataFrame) -> DataFrame:
    """Activity-table rows: ISO times, duration digits, views and cart as JSON text."""
    key = row_key(with_default("user_id", UNKNOWN), epoch_seconds("start_time"))
    return sessions.select(
        key.alias(ROW_KEY), "user_id", "session_id",
        F.struct(iso_text("start_time").alias("start_time"), iso_text("end_time").alias("end_time"),
                 F.col("duration_seconds").cast("string").alias("duration")).alias("info"),
        F.struct(F.to_json("viewed_products").alias("viewed_products"),
                 F.to_json("cart_contents").alias("cart_contents")).alias("events"),
        F.struct(_chunk().alias("chunk"), F.col("start_time"), F.col("session_id")).alias(RANK))


def flat_activity(table: DataFrame) -> DataFrame:
    """Activity table with families flattened to the report columns."""
    return table.select(ROW_KEY, "user_id", "session_id", "info.start_time", "info.end_time", "info.duration",
                        "events.viewed_products", "events.cart_contents")


def flat_profiles(table: DataFrame) -> DataFrame:
    """Profile table with families flattened to the report columns."""
    return table.select(ROW_KEY, F.col("meta.session_id").alias("session_id"),
                        F.col("stats.duration").alias("duration"), F.col("stats.conversion").alias("conversion"),
                        *[F.col(f"device.{f}").alias(f"device_{f}") for f in ("type", "os", "browser")],
                        *[F.col(f"geo.{f}").alias(f"geo_{f}") for f in ("country", "state", "city", "ip")])


def top_customer_sessions(tx: DataFrame, sessions: DataFrame, k: int = 5) -> DataFrame:
    """The current sessions of the ``k`` biggest spenders.

    The top-k list is bounded by ``k``, so it is broadcast and used as a
    semi-join filter on sessions before any shuffle; only the surviving
    sessions are de-duplicated (latest chunk, then latest end time).
    """
    from shoplytics.operators.customers import top_customers
    from pyspark.sql import Window

    top = top_customers(tx, k)
    ranked = top.withColumn("spend_rank", F.row_number().over(
        Window.orderBy(F.desc("total_spent"), F.asc("user_id"))).cast("int"))
    theirs = sessions.join(F.broadcast(ranked.select("user_id")), "user_id", "left_semi")
    recency = F.struct(_chunk(), F.col("end_time").isNotNull(), F.col("end_time"))
    cols = ["user_id", "session_id", "start_time", "end_time", "duration_seconds", "conversion_status"]
    latest = (theirs.groupBy("session_id")
              .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), recency).alias("_s")).select("_s.*"))
    return (latest.join(F.broadcast(ranked), "user_id")
            .select("user_id", "spend_rank", "total_spent", "session_id", "start_time", "end_time",
                    "duration_seconds", "conversion_status")
            .orderBy("spend_rank", "start_time", "session_id"))


TOP_CUSTOMER_SESSIONS_SQL = """
WITH spend AS (SELECT user_id, SUM(total) AS total_spent FROM shop_transactions
               WHERE user_id IS NOT NULL GROUP BY user_id HAVING SUM(total) IS NOT NULL),
top AS (SELECT user_id, CAST(total_spent AS DECIMAL(28,2)) AS total_spent,
               CAST(row_number() OVER (ORDER BY total_spent DESC, user_id) AS INTEGER) AS spend_rank
        FROM spend ORDER BY total_spent DESC, user_id LIMIT 5),
s AS (SELECT s.*, CAST(regexp_extract(source_file, '(\\d+)\\.json$', 1) AS INTEGER) AS chunk
      FROM shop_sessions s JOIN top USING (user_id)),
cur AS (SELECT arg_max(struct_pack(user_id := user_id, session_id := session_id, start_time := start_time,
                                   end_time := end_time, duration_seconds := duration_seconds,
                                   conversion_status := conversion_status),
                       struct_pack(c := chunk, en := end_time IS NOT NULL, e := end_time)) AS r
        FROM s GROUP BY session_id)
SELECT top.user_id, top.spend_rank, top.total_spent, r.session_id, r.start_time, r.end_time,
       r.duration_seconds, r.conversion_status
FROM cur JOIN top ON r.user_id = top.user_id
ORDER BY 2, 5, 4
"""
