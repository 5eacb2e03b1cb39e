"""The shop's cleaned tables.

A tables folder holds one Parquet table per entity, named ``<name>.parquet``.
Parquet carries its schema, so scans need no inference, and Catalyst pushes
filters and column selections into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATEGORIES = "shop_categories"
PRODUCTS = "shop_products"
USERS = "shop_users"
SESSIONS = "shop_sessions"
TRANSACTIONS = "shop_transactions"
RAW_FEED = "raw_feed"

# Schemas of the tables that also arrive as streams of files.
SESSIONS_SCHEMA = (
    "session_id string, user_id string, start_time timestamp_ntz, end_time timestamp_ntz, "
    "duration_seconds bigint, conversion_status string, "
    "device_profile struct<type:string,os:string,browser:string>, "
    "geo_data struct<country:string,state:string,city:string,ip_address:string>, "
    "viewed_products array<string>, cart_contents map<string,string>, "
    "page_views array<struct<page_type:string>>, source_file string")
TRANSACTIONS_SCHEMA = (
    "transaction_id string, session_id string, user_id string, timestamp timestamp_ntz, "
    "items array<struct<product_id:string,quantity:bigint,unit_price:decimal(18,2),subtotal:decimal(18,2)>>, "
    "subtotal decimal(18,2), discount decimal(18,2), total decimal(18,2), payment_method string, status string")
RAW_FEED_SCHEMA = "record_id bigint, feed_file string, line_no bigint, received_at timestamp_ntz, payload string"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one cleaned table."""
    return spark.read.parquet(table_path(tables_dir, name))


class ShopTables:
    """The cleaned tables of one tables folder, read lazily by name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def categories(self) -> DataFrame:
        return self.read(CATEGORIES)

    @property
    def products(self) -> DataFrame:
        return self.read(PRODUCTS)

    @property
    def users(self) -> DataFrame:
        return self.read(USERS)

    @property
    def sessions(self) -> DataFrame:
        return self.read(SESSIONS)

    @property
    def transactions(self) -> DataFrame:
        return self.read(TRANSACTIONS)

    @property
    def raw_feed(self) -> DataFrame:
        return self.read(RAW_FEED)
