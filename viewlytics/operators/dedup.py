"""Operators for deduplicating rows and for selecting or ranking each key's rows by time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_first,
    row_number,
    spark_partition_id,
    struct,
)

from viewlytics.functions.text import named
from viewlytics.functions.times import epoch
from viewlytics.operators.skew import apply_per_key, repeat_rows
from viewlytics.operators.timeline import with_running_aggregate
from viewlytics.scratch import checkpoint
from viewlytics.session import get_shuffle_partitions


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows. Nulls compare as equal."""
    return df.distinct()


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count in ``copies``."""
    return df.groupBy(*map(named, df.columns)).agg(count("*").alias("copies"))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Return the rows that occur more than once, with their occurrence count in ``copies``."""
    return count_duplicates(df).filter(col("copies") > 1)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with a 1-based rank in ``rank_col``.

    Spark applies the limit on both sides of the shuffle, so even the hottest key sends only
    ``n`` rows from each input partition.
    """
    row_num = row_number().over(
        Window.partitionBy(*map(named, keys)).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_num).filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key by ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def earliest_first(time: str, tiebreakers: Sequence[str]) -> list[Column]:
    """Return an ascending sort order on ``time`` and then ``tiebreakers``, with nulls last."""
    return [named(name).asc_nulls_last() for name in (time, *tiebreakers)]


def latest_first(
    time: str, tiebreakers: Sequence[str], nulls_first: bool = True
) -> list[Column]:
    """Return a sort order on ``time`` descending and then ``tiebreakers`` ascending."""
    time_desc = (
        named(time).desc_nulls_first() if nulls_first else named(time).desc_nulls_last()
    )
    return [time_desc, *[named(name).asc_nulls_last() for name in tiebreakers]]


def earliest_row(time: str, tiebreakers: Sequence[str]) -> Column:
    """Aggregate to the first struct of ``time`` and ``tiebreakers`` by :func:`earliest_first`."""
    return _min_struct(named(time).isNull(), [time, *tiebreakers])


def latest_row(time: str, tiebreakers: Sequence[str]) -> Column:
    """Aggregate to the first struct of ``time`` and ``tiebreakers`` by :func:`latest_first`.

    Unlike a window function, this can be combined with other aggregates and used in streaming.
    Fill nulls in ``tiebreakers`` beforehand, since they would sort first.
    """
    return _min_struct(epoch() - named(time), [time, *tiebreakers])


def _min_struct(sort_key: Column, columns: Sequence[str]) -> Column:
    """Return the minimum struct of ``columns``, by ``sort_key`` and then by field, nulls first."""
    min_row = F.min(struct(sort_key, *map(named, columns)))
    return struct(*[min_row[name].alias(name) for name in columns])


def _tiebreaker_columns(df: DataFrame, keys: Sequence[str], time: str) -> list[str]:
    return [name for name in df.columns if name != time and name not in keys]


def keep_earliest(df: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Keep the earliest row per key. Other columns break ties, ascending from left to right."""
    return first_per_key(
        df, keys, earliest_first(time, _tiebreaker_columns(df, keys, time))
    )


def keep_latest(
    df: DataFrame, keys: Sequence[str], time: str, nulls_first: bool = True
) -> DataFrame:
    """Keep the latest row per key. Other columns break ties, ascending from left to right.

    A null time counts as the latest, as with SQL's ``DESC NULLS FIRST``; ``nulls_first=False``
    prefers rows with a non-null time.
    """
    return first_per_key(
        df, keys, latest_first(time, _tiebreaker_columns(df, keys, time), nulls_first)
    )


def rank_events(df: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Add a ``row_num`` that numbers each key's rows from newest to oldest, keeping every row.

    Null times sort first; ties are broken by the other columns, descending. Rows of hot keys are
    collapsed to distinct rows with a count, range-partitioned evenly on the full sort order, ranked
    and then expanded back into their duplicates.
    """
    sort_columns = [time, *_tiebreaker_columns(df, keys, time)]

    def add_row_numbers(rows: DataFrame, is_hot_key: bool) -> DataFrame:
        if not is_hot_key:
            window = Window.partitionBy(*keys).orderBy(
                *map(desc_nulls_first, sort_columns)
            )
            return rows.withColumn("row_num", row_number().over(window).cast("long"))
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        partitioned = count_duplicates(rows).repartitionByRange(
            num_partitions, *keys, *map(asc_nulls_last, sort_columns)
        )
        # Range boundaries are sampled, so checkpoint to keep them stable across multiple reads.
        distinct = checkpoint(partitioned.withColumn("_range", spark_partition_id()))
        range_options = {"split": True, "newest_first": True, "chunk": col("_range")}
        running_counts = with_running_aggregate(
            distinct, keys, sort_columns, "_end", F.sum, col("copies"), **range_options
        )
        row_num = (col("_end") - col("_copy")).alias("row_num")
        return repeat_rows(running_counts, "copies", "_copy").select(
            *df.columns, row_num
        )

    return apply_per_key(df, keys, add_row_numbers)
