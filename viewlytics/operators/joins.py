"""Null-safe joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from viewlytics.functions.text import named
from viewlytics.operators.columns import rename_columns


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join on shared ``keys`` using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [named(key).eqNullSafe(named(alias)) for key, alias in aliases.items()]
    return left.join(rename_columns(right, aliases), conditions, how).drop(
        *aliases.values()
    )
