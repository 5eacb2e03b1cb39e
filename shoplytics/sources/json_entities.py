"""Loading the shop's raw JSON entity files into typed tables.

Entity files hold one top-level JSON array each (users, categories,
products, transactions); sessions arrive as many chunk files
(``sessions_NNNN.json``).  Every record is parsed by itself with a declared
schema - never inferred, so a dynamic-key cart stays a map and one odd record
cannot change a column's type - and the ISO time columns are parsed afterwards.
A record that is no JSON object or has no id is rejected alone; a file that is no valid JSON
is rejected whole.  Arrays cannot be split, so very large inputs
should arrive as JSON Lines (``multi_line=False``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.dates import parse_iso_timestamp
from shoplytics.operators.standardize import normalize_timestamps
from shoplytics.sources.feed import is_object

_TEXT_TIME = "string"

USERS_JSON = ("user_id string, geo_data struct<city:string,state:string,country:string>, "
              f"registration_date {_TEXT_TIME}, last_active {_TEXT_TIME}")
CATEGORIES_JSON = ("category_id string, name string, "
                   "subcategories array<struct<subcategory_id:string,name:string,profit_margin:decimal(4,2)>>")
PRODUCTS_JSON = ("product_id string, name string, category_id string, base_price decimal(18,2), "
                 "current_stock bigint, is_active boolean, "
                 f"price_history array<struct<price:decimal(18,2),date:{_TEXT_TIME}>>, creation_date {_TEXT_TIME}")
TRANSACTIONS_JSON = ("transaction_id string, session_id string, user_id string, timestamp string, "
                     "items array<struct<product_id:string,quantity:bigint,unit_price:decimal(18,2),"
                     "subtotal:decimal(18,2)>>, subtotal decimal(18,2), discount decimal(18,2), "
                     "total decimal(18,2), payment_method string, status string")
SESSIONS_JSON = ("session_id string, user_id string, start_time string, end_time string, "
                 "duration_seconds bigint, conversion_status string, "
                 "device_profile struct<type:string,os:string,browser:string>, "
                 "geo_data struct<country:string,state:string,city:string,ip_address:string>, "
                 "viewed_products array<string>, cart_contents map<string,string>, "
                 "page_views array<struct<page_type:string>>")

TIME_COLUMNS = {"users": ["registration_date", "last_active"], "products": ["creation_date"],
                "transactions": ["timestamp"], "sessions": ["start_time", "end_time"], "categories": []}
SCHEMAS = {"users": USERS_JSON, "categories": CATEGORIES_JSON, "products": PRODUCTS_JSON,
           "transactions": TRANSACTIONS_JSON, "sessions": SESSIONS_JSON}


def _records(spark: SparkSession, path: str, entity: str, multi_line: bool) -> DataFrame:
    """Every record's text (``record``), its file, and its ``parsed`` fields: null where it cannot be loaded."""
    texts = (spark.read.text(path, wholetext=multi_line).where("trim(value) != ''")
             .select(F.col("_metadata.file_name").alias("source_file"), "value"))
    if multi_line:
        # A file may also hold a single object; one that is not valid JSON stays one record.
        texts = texts.select("source_file", F.explode(F.coalesce(
            F.when(F.col("value").rlike(r"^\s*\["), F.from_json("value", "array<string>")), F.array("value")))
            .alias("value"))
    key = SCHEMAS[entity].split()[0]
    parsed = F.from_json("value", SCHEMAS[entity])
    return texts.select("source_file", F.col("value").alias("record"),
                        F.when(is_object(F.col("value")) & parsed[key].isNotNull(), parsed).alias("parsed"))


def read_entity(spark: SparkSession, path: str, entity: str, multi_line: bool = True) -> DataFrame:
    """Read one entity's JSON (a file, folder or glob) into its typed table, without the rejected records."""
    df = _records(spark, path, entity, multi_line).where("parsed IS NOT NULL")
    df = df.select("parsed.*", "source_file") if entity == "sessions" else df.select("parsed.*")
    if entity == "products":
        df = df.withColumn("price_history", F.transform(
            "price_history", lambda h: F.struct(h["price"].alias("price"),
                                                parse_iso_timestamp(h["date"]).alias("date"))))
    return normalize_timestamps(df, TIME_COLUMNS[entity])


def rejected_records(spark: SparkSession, path: str, entity: str, multi_line: bool = True) -> DataFrame:
    """``entity``, ``source_file`` and ``record`` (its text) of everything that :func:`read_entity` leaves out."""
    return (_records(spark, path, entity, multi_line).where("parsed IS NULL")
            .select(F.lit(entity).alias("entity"), "source_file", "record"))
