"""Select rows by value or by position."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number

from viewlytics.functions.text import named, matching_names
from viewlytics.operators.numbering import surrogate_key

# Positions below this threshold use a top-k query; others require numbering the whole table.
TOP_K_POSITIONS = 10_000


def _any_null(columns: Sequence[str]):
    return reduce(operator.or_, [named(name).isNull() for name in columns], lit(False))


def drop_null_rows(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any column of ``subset``."""
    return df.filter(~_any_null(subset))


def rows_with_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return rows with a null in any of ``columns`` (all columns by default)."""
    return df.filter(_any_null(df.columns if columns is None else columns))


def incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply :func:`rows_with_nulls` and list each row's null columns in ``missing_columns``."""
    missing_columns = matching_names({name: named(name).isNull() for name in columns})
    return rows_with_nulls(df, columns).withColumn("missing_columns", missing_columns)


def rows_containing(df: DataFrame, column: str, substring: str) -> DataFrame:
    """Return rows where ``column`` contains the literal ``substring``. Nulls never match."""
    return df.filter(named(column).contains(substring))


def head_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by`` ascending, with nulls last."""
    return df.orderBy(*[named(name).asc_nulls_last() for name in order_by]).limit(n)


def rows_at(
    df: DataFrame, order_by: Sequence[str], positions: Sequence[int]
) -> DataFrame:
    """Return the rows at the zero-based ``positions`` when sorted by ``order_by``.

    Adds a ``row_position`` column. Positions beyond the last row are ignored.
    """
    if not positions or min(positions) < 0:
        raise ValueError("give at least one position, and no negative one")
    if max(positions) < TOP_K_POSITIONS:
        window = Window.orderBy(*[named(name).asc_nulls_last() for name in order_by])
        position = row_number().over(window).cast("long") - 1
        top_k_df = head_rows(df, order_by, max(positions) + 1)
        numbered_df = top_k_df.select(position.alias("row_position"), "*")
    else:
        numbered_df = surrogate_key(df, order_by, name="row_position", first=0)
    return numbered_df.filter(col("row_position").isin(*positions))


def row_at(df: DataFrame, order_by: Sequence[str], position: int) -> DataFrame:
    """Return the row at the zero-based ``position`` when sorted by ``order_by``."""
    return rows_at(df, order_by, [position]).drop("row_position")
