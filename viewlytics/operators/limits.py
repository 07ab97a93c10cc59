"""Column limits of a typed target table: 32-bit integers and strings of at most 255 characters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    octet_length,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from viewlytics.functions.text import named
from viewlytics.operators.columns import require_columns
from viewlytics.schema import INT_MAX, INT_MIN, MAX_TEXT_LENGTH


def target_schema(df: DataFrame, columns: Sequence[str] | None = None) -> StructType:
    """Return the target table schema for ``columns`` of ``df``, narrowing longs to 32 bits."""
    fields = (
        df.schema.fields if columns is None else [df.schema[name] for name in columns]
    )
    return StructType(
        [
            StructField(
                f.name, IntegerType() if f.dataType == LongType() else f.dataType
            )
            for f in fields
        ]
    )


def limit_violation_conditions(schema: StructType) -> dict[str, Column]:
    """Map each constrained column of ``schema`` to a predicate for values exceeding its limit."""
    conditions = {}
    for field in schema:
        value = named(field.name)
        if field.dataType == IntegerType():
            conditions[field.name] = ~value.between(INT_MIN, INT_MAX)
        elif field.dataType == StringType():
            # Check the byte length first: it is cheap and short-circuits for nearly every value.
            exceeds_byte_length = octet_length(value) > MAX_TEXT_LENGTH
            conditions[field.name] = exceeds_byte_length & (
                length(value) > MAX_TEXT_LENGTH
            )
    return conditions


def is_within_limits(schema: StructType) -> Column:
    """Return whether a row satisfies every limit of ``schema``. Nulls always pass."""
    checks = [
        when(condition, False)
        for condition in limit_violation_conditions(schema).values()
    ]
    return coalesce(*checks, lit(True))


def conform_schema(
    df: DataFrame, schema: StructType, unchecked: Sequence[str] = ()
) -> DataFrame:
    """Select and cast to ``schema``. A value over a limit fails the job; it is never truncated.

    The ``unchecked`` columns are appended unchanged.
    """
    require_columns(df, schema.names)
    conditions = limit_violation_conditions(schema)
    columns = []
    for field in schema:
        value = named(field.name).cast(field.dataType)
        if field.name in conditions:
            error = raise_error(
                f"a value of {field.name} does not fit the target table"
            )
            value = when(conditions[field.name], error).otherwise(value)
        columns.append(value.alias(field.name))
    return df.select(*columns, *map(named, unchecked))


def limit_violations(df: DataFrame, schema: StructType) -> DataFrame:
    """Return each distinct value that ``schema`` would reject, with its column and row count."""
    violation_structs = [
        struct(
            lit(name).alias("column_name"),
            when(condition, named(name).cast("string")).alias("bad_value"),
        )
        for name, condition in limit_violation_conditions(schema).items()
    ]
    return (
        df.filter(~is_within_limits(schema))
        .select(inline(array(*violation_structs)))
        .filter(col("bad_value").isNotNull())
        .groupBy("column_name", "bad_value")
        .agg(count("*").alias("row_count"))
    )
