"""Handle data skew from hot keys and duplicate groups that are too large for one task."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, expr, least, lit, sequence

from viewlytics.functions.text import named, quote_identifier
from viewlytics.session import get_shuffle_partitions

SAMPLE_FRACTION = 0.01
LEAST_BUSY_KEY_ROWS = 2_000
COPIES_PER_CHUNK = 50_000
# Aggregations and windows that share a shuffle run in the same task, and each buffers its rows.
ROWS_PER_TASK = 250_000


def split_busy_keys(
    df: DataFrame, keys: Sequence[str], *, partition: bool = True
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular-key rows and hot-key rows (``None`` if there are no hot keys).

    A key is hot if it would fill half a shuffle partition on its own, or has ``ROWS_PER_TASK``
    rows. Detection uses a sample of the key columns and only selects between two equivalent
    plans: every row is in exactly one of the two DataFrames. With ``partition``, the regular rows
    are repartitioned by ``keys``, with a partition count based on their estimated row count.
    """
    key_hash = f"xxhash64({', '.join(quote_identifier(key) for key in keys)})"
    hot_hashes, regular_count = _detect_hot_keys(df, key_hash)
    regular_df, hot_df = df, None
    if hot_hashes:
        is_hot = expr(
            f"{key_hash} IN ({', '.join(f'{value}L' for value in hot_hashes)})"
        )
        regular_df = df.filter(~is_hot)
        hot_df = df.filter(is_hot)
    return (
        _partition_by_size(regular_df, keys, regular_count) if partition else regular_df
    ), hot_df


def _detect_hot_keys(df: DataFrame, key_hash: str) -> tuple[list[int], float]:
    """Return the hot-key hashes and the estimated total row count of all other keys."""
    top_k = 2 * get_shuffle_partitions(df.sparkSession)
    sample_df = df.sample(SAMPLE_FRACTION, seed=0).select(
        expr(key_hash).alias("key_hash")
    )
    # The rollup adds a grand total row with a null key, which gives the sample size.
    counts_df = sample_df.rollup("key_hash").count()
    top_counts = dict(counts_df.orderBy(desc("count")).take(top_k + 1))
    sample_size = top_counts.pop(None, 0)
    skew_limit = min(sample_size / top_k, ROWS_PER_TASK * SAMPLE_FRACTION)
    threshold = max(skew_limit, LEAST_BUSY_KEY_ROWS * SAMPLE_FRACTION)
    hot_counts = {
        value: rows for value, rows in top_counts.items() if rows >= threshold
    }
    if len(hot_counts) == top_k:
        # All of the top-k keys are hot, so there may be more.
        hot_counts = dict(
            counts_df.dropna().filter(col("count") >= threshold).collect()
        )
    return list(hot_counts), (sample_size - sum(hot_counts.values())) / SAMPLE_FRACTION


def _partition_by_size(df: DataFrame, keys: Sequence[str], rows: float) -> DataFrame:
    spark = df.sparkSession
    num_partitions = math.ceil(rows / ROWS_PER_TASK)
    # Adaptive query execution coalesces partitions down to one per core, but never adds any here.
    if num_partitions <= min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return df.repartition(*map(named, keys))
    return df.repartition(
        max(num_partitions, get_shuffle_partitions(spark)), *map(named, keys)
    )


def apply_per_key(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    """Apply ``transform(rows, split)`` to regular and hot keys separately and union the results.

    ``transform`` must process each key independently. Regular rows are partitioned by ``keys``
    once, and all its aggregations and windows reuse that partitioning. Hot-key rows are passed
    without repartitioning and with ``split`` set: ``transform`` must then group by additional
    columns to distribute them across tasks.
    """
    regular_df, hot_df = split_busy_keys(df, keys)
    result_df = transform(regular_df, False)
    return (
        result_df if hot_df is None else result_df.unionByName(transform(hot_df, True))
    )


def aggregate_per_key(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run :func:`apply_per_key` for chained aggregations that need no special hot-key handling."""
    return apply_per_key(df, keys, lambda rows, _split: aggregate(rows))


def repeat_rows(df: DataFrame, count_column: str, index_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times, numbering the copies from 0 in ``index_column``.

    The copies are first split into chunks and distributed across the cluster, so that no single
    task has to generate a very large group.
    """
    last_index = col(count_column).cast("long") - 1
    chunk_start = explode(sequence(lit(0), last_index, lit(COPIES_PER_CHUNK)))
    chunks_df = df.filter(last_index >= 0).withColumn("_from", chunk_start)
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(df.sparkSession), *map(named, chunks_df.columns)
    )
    indices = sequence(
        col("_from"), least(col("_from") + COPIES_PER_CHUNK - 1, last_index)
    )
    return repartitioned_df.withColumn(index_column, explode(indices)).drop(
        "_from", count_column
    )
