"""Sinks for Parquet tables, relational databases and temporary views."""
