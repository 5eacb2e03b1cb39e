"""Tables that are replaced as a whole while others read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplytics.session import new_run_dir


def publish(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as a table of its own, then let the view ``name`` show it; returns the new table.

    The view changes in one step after the table is complete.  A run that fails leaves the
    earlier table in place, and a repeated run replaces it, never adds to it.  Earlier tables keep their files, so
    queries that still read them end well; drop them (``SHOW TABLES LIKE '<name>_run_*'``) when you like.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    table = f"{name}_run_{path.rpartition('-')[2]}"
    df.write.partitionBy(*partition_by).option("path", path).format("parquet").saveAsTable(table)
    columns = ", ".join(f"`{c}`" for c in df.columns)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM {table}")
    return spark.table(table).select(df.columns)
