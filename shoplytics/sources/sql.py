"""Running SQL text over DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_query(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Run SQL whose ``{name}`` placeholders refer to the given DataFrames.

    Spark registers each DataFrame as a temporary view for this statement only,
    so concurrent queries cannot clash on view names.
    """
    return spark.sql(text, **tables)
