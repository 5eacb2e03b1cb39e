"""Jobs that check and reconcile delivered records, writing clean and current tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.operators import dedup, quality
from shoplytics.session import new_run_dir
from shoplytics.sources.tables import ShopTables


def _write_split(flagged: DataFrame, out: str) -> None:
    """One pass writes both outputs: ``valid=true`` is the clean table, ``valid=false`` the quarantine."""
    flagged.write.mode("overwrite").partitionBy("valid").parquet(out)


def validate_transactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flags per order row; valid orders go to the clean table, the rest with flags to quarantine."""
    t = ShopTables(spark, tables_dir)
    out = out_dir or f"{new_run_dir(spark, 'validate_transactions')}/orders"
    _write_split(quality.validate_transactions(t.transactions, t.products, t.users), out)
    return spark.read.parquet(out).select("transaction_id", "status", *quality.TRANSACTION_FLAGS,
                                          F.col("valid").cast("boolean"))


def validate_sessions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flags per session row; valid sessions go to the clean table, the rest with flags to quarantine."""
    t = ShopTables(spark, tables_dir)
    out = out_dir or f"{new_run_dir(spark, 'validate_sessions')}/sessions"
    _write_split(quality.validate_sessions(t.sessions, t.products, t.users), out)
    return spark.read.parquet(out).select("session_id", "source_file", *quality.SESSION_FLAGS,
                                          F.col("valid").cast("boolean"))


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References between tables that point at nothing."""
    t = ShopTables(spark, tables_dir)
    return quality.orphan_references(t.transactions, t.sessions, t.products, t.users, t.categories)


def current_transactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current row per order id, written as a new Parquet table."""
    out = out_dir or f"{new_run_dir(spark, 'current_transactions')}/transactions"
    dedup.current_transactions(ShopTables(spark, tables_dir).transactions).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def current_sessions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current row per session id, written as a new Parquet table."""
    out = out_dir or f"{new_run_dir(spark, 'current_sessions')}/sessions"
    dedup.current_sessions(ShopTables(spark, tables_dir).sessions).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
