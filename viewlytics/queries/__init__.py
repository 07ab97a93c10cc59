"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The data directory holds the Parquet tables described in :mod:`viewlytics.sources.tables`. Queries
that write tables use a scratch directory; to persist them, call the underlying job with a target.

Queries that can be expressed in SQL have a DuckDB reference implementation named ``<QUERY>_SQL``.
It shares no logic with the Spark code, and the tests compare the two results.
"""
