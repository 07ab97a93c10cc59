"""Skew-aware window operations over each key's rows in time order.

A window partitioned by user puts the guest account's entire history into a single task, so these
operators have two equivalent modes. Without ``split`` they use plain windows. With it, each key's
history is split into hourly chunks that are processed in parallel, and only one summary row per
hour is combined across chunks.
:func:`~viewlytics.operators.skew.apply_per_key` selects the appropriate mode for each key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_first,
    desc_nulls_last,
    isnull,
    lag,
    lit,
    make_interval,
    session_window,
    struct,
)

from viewlytics.functions.times import hour_start, seconds


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    aggregate: Callable[[Column], Column],
    value: Column,
    *,
    split: bool,
    include_current: bool = True,
    newest_first: bool = False,
    chunk: Column | None = None,
) -> DataFrame:
    """Add a column ``name`` with the running ``aggregate`` of ``value`` for each key.

    ``order_by`` must be unique within a key and start with a timestamp; nulls sort as the newest.
    For any other ordering, pass a ``chunk`` expression that is non-decreasing in that order, to
    split by instead of the hour. ``aggregate`` must be able to merge its own partial results, as
    sum, min and max can.
    """
    direction = desc_nulls_first if newest_first else asc_nulls_last
    running_frame = Window.rowsBetween(
        Window.unboundedPreceding, 0 if include_current else -1
    )
    if not split:
        key_window = running_frame.partitionBy(*keys).orderBy(*map(direction, order_by))
        return df.withColumn(name, aggregate(value).over(key_window))

    chunk = hour_start(order_by[0]) if chunk is None else chunk
    chunked_df = df.withColumns({"_chunk": chunk, "_value": value})
    agg_expr = aggregate(col("_value"))
    prior_chunks_window = (
        Window.partitionBy(*keys)
        .orderBy(direction("_chunk"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Prepend a carry-over row to each chunk, holding the aggregate of all preceding chunks.
    carryover_df = (
        chunked_df.groupBy(*keys, "_chunk")
        .agg(agg_expr.alias("_value"))
        .withColumns(
            {"_value": agg_expr.over(prior_chunks_window), "_carried": lit(True)}
        )
    )
    chunk_window = running_frame.partitionBy(*keys, "_chunk").orderBy(
        desc_nulls_last("_carried"), *map(direction, order_by)
    )
    return (
        chunked_df.unionByName(carryover_df, allowMissingColumns=True)
        .withColumn(name, agg_expr.over(chunk_window))
        .filter(col("_carried").isNull())
        .drop("_chunk", "_value", "_carried")
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    column: str,
    name: str,
    *,
    split: bool,
) -> DataFrame:
    """Add a column ``name`` with the previous value of ``column``, null for a key's first row."""
    if not split:
        key_window = Window.partitionBy(*keys).orderBy(*map(asc_nulls_last, order_by))
        return df.withColumn(name, lag(column).over(key_window))
    sort_fields = [field for key in order_by for field in (isnull(key), col(key))]
    row = struct(*sort_fields, col(column).alias("_wanted"))
    lagged_df = with_running_aggregate(
        df, keys, order_by, name, F.max, row, split=True, include_current=False
    )
    return lagged_df.withColumn(name, col(name)["_wanted"])


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap_seconds: int,
    totals: Sequence[str] = (),
    *,
    split: bool,
) -> DataFrame:
    """Merge each key's intervals that are at most ``gap_seconds`` apart, summing ``totals``.

    With ``split``, intervals are first merged within each hour, which leaves about one interval
    per ``gap_seconds`` of history for the final merge.
    """
    if gap_seconds <= 0:
        raise ValueError("gap_seconds must be positive")
    agg_exprs = [F.max(end).alias(end), *[F.sum(name).alias(name) for name in totals]]
    if split:
        grouped_df = (
            df.groupBy(*keys, start)
            .agg(*agg_exprs)
            .withColumn("_hour", hour_start(start))
        )
        hourly_keys = [*keys, "_hour"]
        df = merge_intervals(
            grouped_df, hourly_keys, start, end, gap_seconds, totals, split=False
        )
    session_gap = (col(end) - col(start) + seconds(gap_seconds)).cast("decimal(18, 6)")
    return (
        df.groupBy(*keys, session_window(start, make_interval(secs=session_gap)))
        .agg(F.min(start).alias(start), *agg_exprs)
        .drop("session_window")
    )
