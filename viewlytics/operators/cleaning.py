"""Operators for filling, parsing, coercing and clipping values.

Each operator is one projection, so any chain of them runs in a single pass without a shuffle.
Columns missing from the input are skipped; load jobs validate their required columns separately.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnan, lit, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from viewlytics.functions.numbers import clip, to_integer
from viewlytics.functions.text import format_location, named, titled
from viewlytics.functions.times import EXPORT_FORMATS, MINUTES_FORMAT, parse_time
from viewlytics.schema import UNKNOWN

EPOCH_DAY = "1970-01-01"

# Default fill value for nulls, by column type.
TYPE_DEFAULTS: Mapping[type[DataType], object] = {
    StringType: UNKNOWN,
    NumericType: 0,
    TimestampNTZType: EPOCH_DAY,
    TimestampType: EPOCH_DAY,
    DateType: EPOCH_DAY,
}


def _transform_columns(
    df: DataFrame, columns: Iterable[str], transform: Callable[[Column], Column]
) -> DataFrame:
    existing = set(df.columns)
    return df.withColumns(
        {name: transform(named(name)) for name in columns if name in existing}
    )


def fill_by_type(
    df: DataFrame,
    defaults: Mapping[type[DataType], object] = TYPE_DEFAULTS,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Fill nulls with the default for each column's type. Types without one keep their nulls."""
    filled = {
        field.name: coalesce(named(field.name), lit(default).cast(field.dataType))
        for field in df.schema
        for data_type, default in defaults.items()
        if isinstance(field.dataType, data_type)
        and (columns is None or field.name in columns)
    }
    return df.withColumns(filled)


def fill_constant(
    df: DataFrame, value: int = 0, columns: Sequence[str] | None = None
) -> DataFrame:
    """Fill nulls in numeric and string columns with ``value``, cast to the column's type."""
    return fill_by_type(df, {StringType: value, NumericType: value}, columns)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, as databases expect."""
    float_columns = [
        f.name for f in df.schema if isinstance(f.dataType, FloatType | DoubleType)
    ]
    return _transform_columns(
        df, float_columns, lambda value: when(~isnan(value), value)
    )


def cast_to_string(df: DataFrame, column: str, fill_value: str = "nan") -> DataFrame:
    """Cast a column to string, replacing nulls with ``fill_value``."""
    return _transform_columns(
        df, [column], lambda value: coalesce(value.cast("string"), lit(fill_value))
    )


def parse_timestamp(
    df: DataFrame, column: str, formats: Sequence[str] = EXPORT_FORMATS
) -> DataFrame:
    """Parse strings in any of ``formats`` as timezone-naive timestamps; others become null."""
    return _transform_columns(df, [column], lambda text: parse_time(text, formats))


def parse_timestamp_or_default(
    df: DataFrame, column: str, fmt: str = MINUTES_FORMAT, default: str = EPOCH_DAY
) -> DataFrame:
    """Parse a string column with a single timestamp format, falling back to ``default``."""
    fallback = lit(default).cast("timestamp_ntz")
    return _transform_columns(
        df, [column], lambda text: coalesce(parse_time(text, [fmt]), fallback)
    )


def coerce_integer(
    df: DataFrame, columns: Iterable[str], default: int = 0, overflow: int | None = None
) -> DataFrame:
    """Coerce columns to 64-bit integers, truncating toward zero. Non-numbers become ``default``.

    A number outside the 64-bit range becomes ``overflow`` if given, otherwise ``default``.
    """
    overflow = default if overflow is None else overflow
    return _transform_columns(
        df, columns, lambda value: to_integer(value.cast("string"), default, overflow)
    )


def clip_range(
    df: DataFrame, column: str, low: int | None, high: int | None
) -> DataFrame:
    """Clip values to the inclusive range from ``low`` to ``high``. No rows are dropped."""
    return _transform_columns(df, [column], lambda value: clip(value, low, high))


def clip_non_negative(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Clip negative values to 0."""
    return _transform_columns(df, columns, lambda value: clip(value, low=0))


def title_case(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Title-case each run of letters to normalize values that differ only in case."""
    return _transform_columns(df, columns, titled)


def derive_location(
    df: DataFrame, province_col: str = "province", city_col: str = "city"
) -> DataFrame:
    """Title-case province and city and concatenate them as ``location``, null if either is null."""
    if not {province_col, city_col} <= set(df.columns):
        return df
    normalized = title_case(df, [province_col, city_col])
    return normalized.withColumn(
        "location", format_location(named(province_col), named(city_col))
    )
