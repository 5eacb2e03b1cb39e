"""Spark-native analytics for online-shop data.

The package turns catalog, shopper, session, order and raw-feed tables into
business reports, keyed lookup tables, data-quality checks, graph and model
outputs, and streaming aggregates.  Every operator is a function from
DataFrames to a DataFrame built from Spark's own relational operators, so
Catalyst plans it and the work is spread over the cluster.

Layout:

* ``sources``   - reading the shop tables, raw JSON feeds, named collections
                  and keyed (row-key) tables.
* ``functions`` - column expressions shared by operators (dates, text, money,
                  ranking).
* ``operators`` - the reports and transformations themselves.
* ``plans``     - ready-made jobs ``job(spark, tables_dir, **params)`` that load
                  the tables and run one operator, writing outputs where the
                  job calls for it.
* ``streaming`` - Structured Streaming versions of the feed ingest and the
                  running aggregates.
"""

__version__ = "0.1.0"
