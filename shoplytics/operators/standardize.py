"""Standardising nested session rows into one flat typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplytics.functions.text import UNKNOWN, count_entries, normalized_device, with_default


def flatten_sessions(sessions: DataFrame) -> DataFrame:
    """One flat row per session row with the loader's defaults.

    Missing user -> 'unknown', duration -> 0, status -> 'none', device and geo
    text -> 'unknown', IP -> ''; device type is trimmed and lower-cased; the
    view, cart and page counts are 0 for missing arrays and maps.
    """
    return sessions.select(
        "session_id", with_default("user_id", UNKNOWN).alias("user_id"), "start_time", "end_time",
        with_default("duration_seconds", 0).cast("long").alias("duration_seconds"),
        with_default("conversion_status", "none").alias("conversion_status"),
        normalized_device(F.col("device_profile.type")).alias("device_type"),
        with_default(F.col("device_profile.os"), UNKNOWN).alias("device_os"),
        with_default(F.col("device_profile.browser"), UNKNOWN).alias("device_browser"),
        with_default(F.col("geo_data.country"), UNKNOWN).alias("geo_country"),
        with_default(F.col("geo_data.state"), UNKNOWN).alias("geo_state"),
        with_default(F.col("geo_data.city"), UNKNOWN).alias("geo_city"),
        with_default(F.col("geo_data.ip_address"), "").alias("ip_address"),
        count_entries("viewed_products").cast("int").alias("view_count"),
        count_entries("cart_contents").cast("int").alias("cart_size"),
        count_entries("page_views").cast("int").alias("page_count"),
        "source_file")


FLATTEN_SESSIONS_SQL = """
SELECT session_id, COALESCE(user_id, 'unknown') AS user_id, start_time, end_time,
       CAST(COALESCE(duration_seconds, 0) AS BIGINT) AS duration_seconds,
       COALESCE(conversion_status, 'none') AS conversion_status,
       CASE WHEN lower(regexp_replace(device_profile.type, '^\\s+|\\s+$', '', 'g')) IS NULL
              OR lower(regexp_replace(device_profile.type, '^\\s+|\\s+$', '', 'g')) = '' THEN 'unknown'
            ELSE lower(regexp_replace(device_profile.type, '^\\s+|\\s+$', '', 'g')) END AS device_type,
       COALESCE(device_profile.os, 'unknown') AS device_os,
       COALESCE(device_profile.browser, 'unknown') AS device_browser,
       COALESCE(geo_data.country, 'unknown') AS geo_country, COALESCE(geo_data.state, 'unknown') AS geo_state,
       COALESCE(geo_data.city, 'unknown') AS geo_city, COALESCE(geo_data.ip_address, '') AS ip_address,
       CAST(COALESCE(len(viewed_products), 0) AS INTEGER) AS view_count,
       CAST(COALESCE(cardinality(cart_contents), 0) AS INTEGER) AS cart_size,
       CAST(COALESCE(len(page_views), 0) AS INTEGER) AS page_count,
       source_file
FROM shop_sessions
"""


def normalize_timestamps(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace ISO date-time text columns with TIMESTAMP_NTZ values (null when not valid)."""
    from shoplytics.functions.dates import parse_iso_timestamp
    return df.withColumns({c: parse_iso_timestamp(F.col(c).cast("string")) for c in columns})


def standardize(df: DataFrame, schema: StructType, defaults: dict | None = None,
                flatten: bool = False) -> DataFrame:
    """Bring rows to a declared schema.

    Columns are cast with ``try_cast`` (a value that does not fit becomes
    null), columns missing from the input are added as null, ``defaults``
    fill nulls per column, and with ``flatten`` every struct column is
    replaced by its fields named ``<column>_<field>``.
    """
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        value = F.col(field.name).try_cast(field.dataType) if field.name in present \
            else F.lit(None).cast(field.dataType)
        if field.name in defaults:
            value = F.coalesce(value, F.lit(defaults[field.name]).cast(field.dataType))
        cols.append(value.alias(field.name))
    out = df.select(*cols)
    if flatten:
        flat = []
        for field in schema.fields:
            if isinstance(field.dataType, StructType):
                flat += [F.col(f"{field.name}.{sub.name}").alias(f"{field.name}_{sub.name}")
                         for sub in field.dataType.fields]
            else:
                flat.append(F.col(field.name))
        out = out.select(*flat)
    return out
