"""End-to-end jobs and reports, composed from sources and operators.

Functions that take ``(spark, data_dir)`` read their tables from ``<data_dir>/<table>.parquet``. The
``*_sql`` modules provide equivalent DuckDB SQL queries, and the tests check that the results match.
"""
