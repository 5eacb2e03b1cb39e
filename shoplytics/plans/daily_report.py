"""The nightly run: load new feed files and bring the daily report up to date.

Nothing is ever changed in place.  Each run adds one part to every table of the report's folder, and lists its feed files
in ``files`` last.  Only parts listed there count, so a run that was stopped leaves no trace in the
report, and the next run loads its files again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.money import money_sum
from shoplytics.session import new_run_dir
from shoplytics.sources import feed
from shoplytics.sources.tables import ShopTables

FILES = "feed_file string, part string"
# Each record's id, day and figures; ``version`` orders the copies of one session or order.
RECORDS = ("entity string, id string, version struct<received_at:timestamp_ntz,record_id:bigint>, day date, "
           "converted boolean, total decimal(18,2), part string")
REPORT = "day date, sessions bigint, converted bigint, orders bigint, revenue decimal(28,2), part string"
FIGURES = ["sessions", "converted", "orders", "revenue"]


def _stored(spark: SparkSession, folder: str, table: str, schema: str, parts: list[str]) -> DataFrame:
    """The rows of ``table`` that the given runs added."""
    paths = [f"{folder}/{table}/part={p}" for p in parts]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{folder}/{table}").parquet(*paths)


def _finished_parts(spark: SparkSession, folder: str) -> list[str]:
    """The finished runs, oldest first; a run's list of files is complete when Spark has marked it so."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/files/part=*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(f.getPath().getParent().getName().removeprefix("part=") for f in found)


def narrow_records(judged: DataFrame) -> DataFrame:
    """Loaded feed records, each with its day and what it adds to the report."""
    version = F.struct("received_at", "record_id").alias("version")
    loaded = judged.where("outcome = 'loaded'")
    is_session = F.col("entity") == "session"
    pick = lambda session, order: F.when(is_session, F.col(f"_s.{session}")).otherwise(F.col(f"_o.{order}"))
    return loaded.select(
        "entity", pick("session_id", "transaction_id").alias("id"), version,
        F.to_date(feed.parse_iso_timestamp(pick("start_time", "timestamp"))).alias("day"),
        (is_session & F.coalesce(F.col("_s.conversion_status") == "converted", F.lit(False))).alias("converted"),
        F.col("_o.total").alias("total"))


def day_figures(records: DataFrame) -> DataFrame:
    """Sessions, conversions, orders and revenue per day, of the latest copy of each record."""
    latest = (records.groupBy("entity", "id").agg(F.max_by(F.struct("day", "converted", "total"), "version").alias("r"))
              .select("entity", "r.*"))
    return latest.groupBy("day").agg(
        F.count_if(F.col("entity") == "session").alias("sessions"), F.count_if("converted").alias("converted"),
        F.count_if(F.col("entity") == "transaction").alias("orders"), money_sum("total").alias("revenue"))


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report as of the last finished run: each day's newest row, without days that have lost their last record."""
    newest = (_stored(spark, folder, "report", REPORT, _finished_parts(spark, folder)).groupBy("day")
              .agg(F.max_by(F.struct(*FIGURES), "part").alias("r")))
    return newest.select("day", "r.*").where("sessions + orders > 0")


def refresh(raw: DataFrame, folder: str) -> DataFrame:
    """Load the feed files of ``raw`` that no finished run has loaded, and return the updated report.

    ``folder`` keeps the loaded records, the records set aside (``quarantine``, with their reason) and the report.
    A session or order that arrives again is taken out of the day it counted in and added to its new one,
    so only days that new records touch are written, and earlier records are read only to find the same ids.
    """
    spark, folder = raw.sparkSession, folder.rstrip("/")
    finished = _finished_parts(spark, folder)
    loaded = _stored(spark, folder, "files", FILES, finished)
    files = raw.select("feed_file").distinct().join(loaded, "feed_file", "left_anti")
    part = f"{len(finished):08d}-{uuid.uuid4().hex[:12]}"
    path = lambda table: f"{folder}/{table}/part={part}"
    if files.isEmpty():
        return read_report(spark, folder)

    judged = feed.judge_feed_records(raw.join(files, "feed_file", "left_semi"))
    narrow_records(judged).write.parquet(path("records"))
    feed.quarantined(judged).write.parquet(path("quarantine"))

    new = _stored(spark, folder, "records", RECORDS, [part])
    again = _stored(spark, folder, "records", RECORDS, finished).join(
        new.select("entity", "id").distinct(), ["entity", "id"], "left_semi")
    change = day_figures(again.union(new.select(again.columns))).unionByName(
        day_figures(again).select("day", *((-F.col(c)).alias(c) for c in FIGURES)))
    before = read_report(spark, folder).join(change.select("day").distinct(), "day", "left_semi")
    (change.unionByName(before).groupBy("day").agg(*(F.sum(c).cast("bigint").alias(c) for c in FIGURES[:3]),
                                                   money_sum("revenue").alias("revenue"))
     .coalesce(1).write.parquet(path("report")))
    files.write.parquet(path("files"))
    return read_report(spark, folder)


def refresh_daily_report(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Daily sessions and sales from the raw feed; give the same ``folder`` every night to load only new files."""
    return refresh(ShopTables(spark, tables_dir).raw_feed, folder or new_run_dir(spark, "daily-report"))


REFRESH_DAILY_REPORT_SQL = f"""
WITH judged AS ({feed.INGEST_RAW_FEED_SQL}),
loaded AS (
  SELECT j.entity, r.received_at, r.record_id, r.payload AS p,
         json_extract_string(r.payload, CASE j.entity WHEN 'session' THEN '$.session_id' ELSE '$.transaction_id' END) AS id,
         CAST(json_extract_string(r.payload, CASE j.entity WHEN 'session' THEN '$.start_time' ELSE '$.timestamp' END)
              AS TIMESTAMP)::DATE AS day
  FROM judged j JOIN raw_feed r USING (record_id) WHERE outcome = 'loaded'),
latest AS (
  SELECT * FROM loaded QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY received_at DESC, record_id DESC) = 1)
SELECT day, COUNT(*) FILTER (entity = 'session') AS sessions,
       COUNT(*) FILTER (entity = 'session' AND json_extract_string(p, '$.conversion_status') = 'converted') AS converted,
       COUNT(*) FILTER (entity = 'transaction') AS orders,
       CAST(COALESCE(SUM(CAST(json_extract_string(p, '$.total') AS DECIMAL(18,2))) FILTER (entity = 'transaction'), 0)
            AS DECIMAL(28,2)) AS revenue
FROM latest GROUP BY day
"""
