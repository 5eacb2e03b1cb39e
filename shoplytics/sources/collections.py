"""Named collections: whole tables copied with their nesting, replaced on each publish.

A collection is a table under a collections root, written with any Spark
data source (Parquet by default; a document-store connector is just another
format with its own options).  Publishing replaces the earlier copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def collection_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def save_collection(df: DataFrame, root: str, name: str, fmt: str = "parquet", **options) -> None:
    """Replace collection ``name`` with ``df``; nested structs, arrays and maps keep their types."""
    df.write.format(fmt).options(**options).mode("overwrite").save(collection_path(root, name))


def load_collection(spark: SparkSession, root: str, name: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read collection ``name``."""
    return spark.read.format(fmt).options(**options).load(collection_path(root, name))


def same_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """One-row frame: true when ``a`` and ``b`` hold the same multiset of rows.

    Both differences are computed with ``exceptAll`` (a distributed
    shuffle), so no table is brought to the driver.
    """
    diff = a.exceptAll(b).unionByName(b.exceptAll(a))
    return diff.agg((F.count(F.lit(1)) == 0).alias("matches"))
