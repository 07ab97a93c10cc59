"""Exposing frames to SQL."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Give a frame a name that SQL can use until the session ends. No row is copied."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def query_temp_view(
    df: DataFrame,
    name: str,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Stage a frame under ``name``, and run a SQL ``statement`` with named ``parameters`` on it."""
    register_temp_view(df, name)
    return df.sparkSession.sql(statement, args=dict(parameters or {}))
