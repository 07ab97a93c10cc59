"""Readers for Parquet tables and CSV exports."""
