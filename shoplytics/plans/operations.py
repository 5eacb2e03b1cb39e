"""Jobs for daily operations: reordering, reminders, visits and users at risk."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import churn, reminders, replenishment, visits
from shoplytics.sources.tables import ShopTables, read_table


def stock_cover(spark: SparkSession, tables_dir: str, lead_days: float = 14) -> DataFrame:
    """How many days each product's stock lasts, and whether to reorder it."""
    t = ShopTables(spark, tables_dir)
    return replenishment.stock_cover(t.products, t.transactions, lead_days=lead_days)


def abandoned_cart_reminders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products to remind registered users of."""
    t = ShopTables(spark, tables_dir)
    return reminders.abandoned_cart_reminders(t.sessions, t.transactions, t.products, t.users)


def sessions_from_events(spark: SparkSession, tables_dir: str,
                         gap: datetime.timedelta = datetime.timedelta(hours=12)) -> DataFrame:
    """User sessions built from the ``events`` table."""
    return visits.sessions_from_events(read_table(spark, tables_dir, "events"), gap)


def peak_concurrent_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most sessions open at once on each day."""
    return visits.peak_concurrent_sessions(ShopTables(spark, tables_dir).sessions)


def churn_risk_model(spark: SparkSession, tables_dir: str,
                     cutoff: datetime.datetime = datetime.datetime(2026, 5, 2)) -> DataFrame:
    """Per user active before ``cutoff``: the chance to stay away for 30 days, and whether they did."""
    t = ShopTables(spark, tables_dir)
    return churn.churn_risk(t.users, t.sessions, t.transactions, cutoff)
