"""Daily operations, compared with DuckDB, over several runs and on rows that the tests make up."""

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from helpers import assert_same
from shoplytics.operators import churn, mart, reminders, replenishment, visits
from shoplytics.plans import daily_report, operations
from shoplytics.plans.mart import sales_cube
from shoplytics.session import new_run_dir
from shoplytics.sources.tables import ShopTables

DAY = dt.datetime(2026, 3, 1)


@pytest.mark.parametrize("job, sql", [
    (operations.stock_cover, replenishment.STOCK_COVER_SQL),
    (operations.abandoned_cart_reminders, reminders.ABANDONED_CART_REMINDERS_SQL),
    (operations.sessions_from_events, visits.SESSIONS_FROM_EVENTS_SQL),
    (operations.peak_concurrent_sessions, visits.PEAK_CONCURRENT_SESSIONS_SQL),
    (sales_cube, mart.SALES_CUBE_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_jobs_match_sql(spark, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_sessions_at_the_edge_of_the_gap(spark):
    hours = lambda h, us=0: DAY + dt.timedelta(hours=h, microseconds=us)
    rows = [(1, 7, hours(0), "view"), (2, 7, hours(12), "view"), (2, 7, hours(13), None), (3, 7, hours(25, 1), "purchase"),
            (3, 7, hours(25, 1), "purchase"), (4, None, hours(1), "view"), (5, 8, None, "view")]
    got = visits.sessions_from_events(spark.createDataFrame(rows, "event_id bigint, user_id bigint, ts timestamp_ntz, event_type string"))
    assert sorted(map(tuple, got.collect())) == [(7, hours(0), hours(13), 13 * 3600, 2, 2, "none"),
                                                 (7, hours(25, 1), hours(25, 1), 0, 1, 0, "converted")]


def test_peaks_on_quiet_days_and_at_changeovers(spark):
    at = lambda d, h: DAY + dt.timedelta(days=d, hours=h)
    rows = [("a", at(0, 5), at(3, 0)), ("b", at(0, 6), at(0, 7)), ("c", at(0, 7), at(0, 8)), ("c", at(0, 9), None),
            ("d", at(5, 1), at(5, 1)), ("e", at(5, 1), None), ("f", at(6, 2), at(6, 3))]
    sessions = spark.createDataFrame(rows, "session_id string, start_time timestamp_ntz, end_time timestamp_ntz")
    got = sorted((r.peak_at, r.peak_sessions) for r in visits.peak_concurrent_sessions(sessions).collect())
    assert got == [(at(0, 6), 2), (at(1, 0), 1), (at(2, 0), 1), (at(6, 2), 1)]
    assert visits.peak_concurrent_sessions(sessions.limit(0)).count() == 0


def test_daily_report_over_several_runs(spark, tables_dir):
    raw = ShopTables(spark, tables_dir).raw_feed
    folder = new_run_dir(spark, "report-test")
    for night in range(3):
        arrived = raw.where(F.pmod(F.xxhash64("feed_file"), F.lit(3)) <= night)
        got = daily_report.refresh(arrived, folder)
        if night == 1:
            # A run that was stopped before it listed its files.
            spark.range(1).selectExpr("'session' AS entity", "'x' AS id").write.parquet(f"{folder}/records/part=00000002-stopped")
    assert_same(got, tables_dir, daily_report.REFRESH_DAILY_REPORT_SQL)
    parts = daily_report._finished_parts(spark, folder)
    daily_report.refresh(raw, folder)
    assert daily_report._finished_parts(spark, folder) == parts
    set_aside = spark.read.parquet(f"{folder}/quarantine")
    assert set_aside.where("reason IS NULL").count() == 0


def test_a_day_that_loses_its_last_record_leaves_the_report(spark):
    def record(n, day):  # made up for the test
        return (n, f"sessions_{n}.json", 1, DAY + dt.timedelta(hours=n),
                f'{{"session_id": "s", "user_id": "u", "start_time": "2026-03-0{day}T10:00:00"}}')
    schema = "record_id bigint, feed_file string, line_no bigint, received_at timestamp_ntz, payload string"
    folder = new_run_dir(spark, "report-test")
    days = lambda *rows: [r.day.day for r in daily_report.refresh(spark.createDataFrame(rows, schema), folder).collect()]
    assert days(record(2, 2)) == [2]
    assert days(record(1, 1)) == [2]
    assert days(record(3, 3)) == [3]


def test_churn_chances(spark, tmp_path):
    """Made-up users who come back ever less: the chance must rank them, and must not look ahead."""
    cutoff = dt.datetime(2026, 5, 2)
    users = spark.range(600).select(F.format_string("u%03d", "id").alias("user_id"), F.lit(DAY).alias("registration_date"),
                                    F.struct(F.lit("NL").alias("country")).alias("geo_data"))
    # User n comes every 1 + n / 20 days.
    visits_ = (spark.range(600).withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(90))))
               .select(F.format_string("u%03d", "id").alias("user_id"),
                       (F.lit(DAY) + F.expr("make_dt_interval(0, 0, 0, (k + abs(xxhash64(id)) % 100 / 100) * 86400 * (1 + id / 12))"))
                       .alias("start_time")).where("start_time < '2026-06-10'"))
    tx = spark.createDataFrame([], "user_id string, timestamp timestamp_ntz")
    got = churn.churn_risk(users, visits_, tx, cutoff)
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_chance").evaluate(got.withColumn("label", F.col("churned").cast("double")))
    assert auc > 0.8
    blind = churn.churn_risk(users, visits_.where(F.col("start_time") < F.lit(cutoff)), tx, cutoff)
    apart = got.join(blind.select("user_id", F.col("churn_chance").alias("other")), "user_id").agg(
        F.count("*"), F.max(F.abs(F.col("churn_chance") - F.col("other")))).first()
    assert apart[0] == got.count() and apart[1] < 0.001
    assert churn.churn_risk(users, visits_.limit(0), tx, cutoff).count() == 0
