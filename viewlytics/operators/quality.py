"""Data quality checks and profiles. Each runs one aggregation and returns a small DataFrame."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    struct,
    when,
)

from viewlytics.functions.numbers import (
    is_integer_string,
    is_numeric_string,
    is_whole_number,
    total,
)
from viewlytics.functions.text import named
from viewlytics.functions.times import (
    EXPORT_FORMATS,
    MINUTES_FORMAT,
    SECONDS_FORMAT,
    matches_format,
    parse_time,
)
from viewlytics.operators.columns import with_column_no_inline
from viewlytics.operators.dedup import count_duplicates
from viewlytics.schema import MAX_USER_ID


class EmptyInputError(ValueError):
    """Raised when the input has no rows, which usually indicates a failed export."""

    def __init__(self, input_name: str = "the input"):
        super().__init__(f"{input_name} is empty: there is no row to check or load")


def require_non_empty(df: DataFrame) -> DataFrame:
    """Return ``df``, or raise :class:`EmptyInputError` if it is empty. Reads at most one row."""
    if df.isEmpty():
        raise EmptyInputError
    return df


def count_null_cells(columns: Sequence[str]) -> Column:
    """Count the nulls across ``columns`` in each row."""
    return sum((named(name).isNull().cast("long") for name in columns), lit(0))


def _aggregate_per_column(
    df: DataFrame, metrics: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute the metrics for all columns in one pass and return one row per column."""
    entries = [
        struct(
            lit(column).alias("column_name"),
            *[m.alias(n) for n, m in aggregates.items()],
        )
        for column, aggregates in metrics.items()
    ]
    return df.agg(array(*entries).alias("entries")).select(inline("entries"))


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(count("*").alias("row_count"))


def duplicate_count(df: DataFrame) -> DataFrame:
    """Count the rows that exact deduplication would remove. Nulls compare as equal."""
    return count_duplicates(df).agg(total(col("copies") - 1).alias("duplicate_count"))


def missing_cell_count(df: DataFrame) -> DataFrame:
    """Return the total null count across all columns as a single-row DataFrame."""
    return df.agg(total(count_null_cells(df.columns)).alias("missing_cell_count"))


def invalid_timestamp_count(
    df: DataFrame, column: str, formats: Sequence[str] = EXPORT_FORMATS
) -> DataFrame:
    """Count the values in a string column that are null or cannot be parsed as timestamps."""
    is_invalid = parse_time(named(column), formats).isNull()
    return df.agg(count_if(is_invalid).alias("invalid_timestamp_count"))


def null_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count and the total row count."""
    metrics = {
        name: {"null_count": count_if(named(name).isNull()), "row_count": count("*")}
        for name in df.columns
    }
    return _aggregate_per_column(df, metrics)


def range_report(df: DataFrame, ranges: Mapping[str, tuple[int, int]]) -> DataFrame:
    """Return per-column counts of nulls and of values below and above an inclusive range.

    Nulls do not fail the check, because loads fill them before clipping.
    """
    metrics = {
        name: {
            "null_count": count_if(named(name).isNull()),
            "below_count": count_if(named(name) < low),
            "above_count": count_if(named(name) > high),
            "min_value": F.min(named(name)),
            "max_value": F.max(named(name)),
        }
        for name, (low, high) in ranges.items()
    }
    passed = col("below_count") + col("above_count") == 0
    return _aggregate_per_column(df, metrics).withColumn("passed", passed)


def range_check(df: DataFrame, column: str, low: int, high: int) -> DataFrame:
    """Check whether all values are within the inclusive range. Nulls count as out of range."""
    invalid_count = count("*") - count_if(named(column).between(low, high))
    return df.agg(
        (invalid_count == 0).alias("all_in_range"),
        invalid_count.alias("out_of_range_count"),
    )


def type_counts(text: Column) -> dict[str, Column]:
    """Build the aggregates that :func:`inferred_type` needs for a string column."""
    return {
        "filled_count": count(text),
        "integer_count": count_if(is_integer_string(text)),
        "number_count": count_if(is_numeric_string(text)),
    }


def inferred_type(
    filled_count: Column, integer_count: Column, number_count: Column
) -> Column:
    """Infer ``empty``, ``integer`` or ``number``, or ``text`` if any value is non-numeric."""
    return (
        when(filled_count == 0, "empty")
        .when(integer_count == filled_count, "integer")
        .when(number_count == filled_count, "number")
        .otherwise("text")
    )


def type_width(text: Column) -> Column:
    """Rank a value's type: 0 for null, 1 for integers, 2 for other numbers and 3 for other text."""
    numeric_width = when(is_integer_string(text), 1).when(is_numeric_string(text), 2)
    return numeric_width.when(text.isNotNull(), 3).otherwise(0)


def narrowest_type(width: Column) -> Column:
    """Compute :func:`inferred_type` as a single aggregate over each value's :func:`type_width`."""
    type_names = lit(["empty", "integer", "number", "text"])
    return get(type_names, coalesce(F.max(width), lit(0)))


def type_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its narrowest compatible type and the supporting counts."""
    metrics = {}
    for name in df.columns:
        counts = type_counts(named(name).cast("string"))
        metrics[name] = counts | {"inferred_type": inferred_type(**counts)}
    return _aggregate_per_column(df, metrics)


def time_format_profile(df: DataFrame, column: str) -> DataFrame:
    """Return the row count and time range for each timestamp format found in ``column``."""
    text = named(column)
    time_format = (
        when(text.isNull(), "missing")
        .when(col("_time").isNull(), "invalid")
        .when(matches_format(text, [MINUTES_FORMAT]), "minutes")
        .when(matches_format(text, [SECONDS_FORMAT]), "seconds")
        .otherwise("iso")
    )
    return (
        with_column_no_inline(df, "_time", parse_time(text))
        .groupBy(time_format.alias("time_form"))
        .agg(
            count("*").alias("row_count"),
            F.min("_time").alias("earliest_time"),
            F.max("_time").alias("latest_time"),
        )
    )


def coercion_audit(
    df: DataFrame, numeric_columns: Sequence[str], time_columns: Sequence[str]
) -> DataFrame:
    """Count, per string column, the values a permissive load would keep, truncate or replace."""
    outcomes = {}
    for name in numeric_columns:
        numeric_outcome = when(is_whole_number(named(name)), "kept").otherwise(
            "truncated"
        )
        outcomes[name] = when(is_integer_string(named(name)), "kept").when(
            is_numeric_string(named(name)), numeric_outcome
        )
    for name in time_columns:
        outcomes[name] = when(
            parse_time(named(name), [MINUTES_FORMAT]).isNotNull(), "kept"
        )
    classified_df = df.select(
        *[
            outcome.when(named(name).isNull(), "missing")
            .otherwise("invalid")
            .alias(name)
            for name, outcome in outcomes.items()
        ]
    )
    return (
        classified_df.unpivot([], None, "column_name", "outcome")
        .groupBy("column_name", "outcome")
        .agg(count("*").alias("row_count"))
    )


def quality_gate(events: DataFrame) -> DataFrame:
    """Run the five pre-load checks and return their metrics in a single row.

    Raises on empty input. Exact duplicates are counted and then excluded. Nulls and invalid
    timestamps are counted on the distinct rows; IDs are checked on those with a valid timestamp.
    """
    distinct_df = count_duplicates(require_non_empty(events))
    flagged_df = with_column_no_inline(
        distinct_df, "_timed", parse_time(col("start_watching")).isNotNull()
    )
    metrics = quality_gate_metrics(
        col("copies"), count_null_cells(events.columns), col("_timed")
    )
    return flagged_df.agg(
        *[F.sum(metric).alias(name) for name, metric in metrics.items()]
    )


def quality_gate_metrics(
    occurrences: Column, null_count: Column, has_timestamp: Column
) -> dict[str, Column]:
    """Return each distinct row's contribution to the :func:`quality_gate` metrics."""
    is_out_of_range = col("user_id").between(0, MAX_USER_ID).eqNullSafe(False)
    return {
        "rows_in": occurrences,
        "duplicate_rows": occurrences - 1,
        "missing_cells": null_count,
        "invalid_times": (~has_timestamp).cast("long"),
        "ids_out_of_range": (has_timestamp & is_out_of_range).cast("long"),
        "rows_out": has_timestamp.cast("long"),
    }
