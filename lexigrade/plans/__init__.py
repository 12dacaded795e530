"""Named queries over a data directory.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. ``data_dir`` holds the Parquet
tables of :data:`lexigrade.sources.tables.SCHEMAS`. Intermediate output is written to a new scratch directory on
shared storage; to choose the output path, call the underlying job or operator directly.

Where a query can be expressed in SQL, the sibling module ``<name>_sql`` provides a DuckDB reference query, and the
tests compare the two results.
"""
