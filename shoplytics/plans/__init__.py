"""Ready-made jobs: ``job(spark, tables_dir, **params) -> DataFrame``.

Each job reads the shop tables from ``tables_dir`` (one ``<name>.parquet`` per
table), runs one operator and returns the result lazily; jobs whose purpose is
to produce tables also write them under the session's shared work folder.
"""
