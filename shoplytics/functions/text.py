"""Text, id and default-value expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplytics.functions.dates import col_of

UNKNOWN = "unknown"


def strip_space(c: str | Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def normalized_device(device_type: str | Column) -> Column:
    """Device type trimmed and lower-cased; 'unknown' when missing or blank."""
    cleaned = F.lower(strip_space(device_type))
    return F.when(cleaned.isNull() | (cleaned == ""), F.lit(UNKNOWN)).otherwise(cleaned)


def with_default(c: str | Column, default) -> Column:
    """The value, or ``default`` when it is null (a missing nested field reads as null)."""
    return F.coalesce(col_of(c), F.lit(default))


def row_key(*parts: str | Column, sep: str = "_") -> Column:
    """Composite row key of text parts."""
    return F.concat_ws(sep, *[col_of(p).cast("string") for p in parts])


def chunk_number(source_file: str | Column) -> Column:
    """The chunk number in a file name such as ``sessions_0042.json``."""
    return F.regexp_extract(col_of(source_file), r"(\d+)(?:_\d+)?\.json$", 1).try_cast("int")


def count_entries(array_or_map: str | Column) -> Column:
    """Number of array entries or map keys; 0 when the value is null."""
    c = col_of(array_or_map)
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))
