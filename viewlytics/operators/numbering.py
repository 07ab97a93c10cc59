"""Gapless row ids without a global window.

Each task numbers its own rows, and a per-partition offset converts those numbers to global ids.
Where a retried task might receive different rows, the numbers are materialized to a table first.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    raise_error,
    shiftright,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from viewlytics.functions.text import named
from viewlytics.operators.dedup import count_duplicates
from viewlytics.operators.joins import join_null_safe
from viewlytics.operators.skew import repeat_rows, split_busy_keys
from viewlytics.scratch import FIELD_OVERHEAD_BYTES, broadcast_if_small, materialize


def assign_ids_by_partition(
    df: DataFrame, partition_sizes: Sequence[int], name: str = "id"
) -> DataFrame:
    """Prepend a 1-based id column, given per-partition row counts that are stable across retries.

    A partition with more rows than expected fails the job, so ids are never duplicated.
    """
    offsets = from_json(
        lit(json.dumps([*accumulate(partition_sizes, initial=0)])), "array<long>"
    )
    # ``_serial`` holds the partition id in its upper bits and the row index in its lower 33 bits.
    partition_id = shiftright("_serial", 33).cast("int")
    row_index = col("_serial") % 2**33
    row_id = get(offsets, partition_id) + row_index + 1
    error = raise_error("the rows changed after they were counted")
    validated_id = when(row_id <= get(offsets, partition_id + 1), row_id).otherwise(
        error
    )
    numbered = df.withColumn("_serial", monotonically_increasing_id())
    return numbered.select(validated_id.alias(name), *map(named, df.columns))


def assign_ids(
    df: DataFrame, name: str = "id", first: int = 1, batch: Sequence[str] = ()
) -> DataFrame:
    """Prepend a column of consecutive ids, in no particular order and without a shuffle.

    ``batch`` names low-cardinality columns, such as a delivery date: rows in an earlier batch
    get smaller ids than those in a later one.
    """
    sorted_df = df.sortWithinPartitions(*batch) if batch else df
    local_id_columns = {
        "_task": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    materialized = materialize(sorted_df.withColumns(local_id_columns))
    keys = [*batch, "_task"]
    return join_null_safe(
        materialized, _compute_id_offsets(materialized, keys, first), keys, "inner"
    ).select((col("_serial") + col("_shift")).alias(name), *map(named, df.columns))


def _compute_id_offsets(
    materialized: DataFrame, keys: list[str], first: int
) -> DataFrame:
    """Build a lookup table of the offset from ``_serial`` to the final id, per task and batch.

    Only one count per task and batch is collected to the driver, regardless of input size.
    """
    counts = materialized.groupBy(*keys).agg(
        count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    sorted_counts = counts.toArrow().sort_by([(column, "ascending") for column in keys])
    last_ids = first - 1 + sorted_counts["_rows"].to_numpy().cumsum()
    offsets = sorted_counts.select(keys).append_column(
        "_shift", [last_ids - sorted_counts["_last"].to_numpy()]
    )
    schema = StructType([counts.schema[column] for column in keys]).add(
        "_shift", "long"
    )
    size_bytes = (
        offsets.nbytes + FIELD_OVERHEAD_BYTES * offsets.num_rows * offsets.num_columns
    )
    return broadcast_if_small(
        materialized.sparkSession.createDataFrame(offsets, schema), size_bytes
    )


def surrogate_key(
    df: DataFrame, order_by: Sequence[str], name: str = "id", first: int = 1
) -> DataFrame:
    """Prepend consecutive ids, sorted by ``order_by`` and then the other columns, nulls last.

    The ids are deterministic, at the cost of a sort and sampling passes over ``df``; use
    :func:`assign_ids` when the order does not matter.
    """
    rows, skewed_rows = split_busy_keys(df, df.columns, partition=False)
    rows = rows.withColumn("_copy", lit(0))
    if skewed_rows is not None:
        # Salt heavily duplicated rows with a copy index, or they would all sort into one partition.
        rows = rows.unionByName(
            repeat_rows(count_duplicates(skewed_rows), "copies", "_copy")
        )
    sort_columns = [
        *order_by,
        *[column for column in rows.columns if column not in order_by],
    ]
    sorted_df = rows.orderBy(
        *[named(column).asc_nulls_last() for column in sort_columns]
    )
    return assign_ids(sorted_df.drop("_copy"), name, first)
