"""Apply vectorized functions to a text column in size-limited slices."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, struct

from viewlytics.functions.text import named
from viewlytics.session import get_unset_defaults

# Kernels use tens of bytes of memory per input byte and run fastest when that fits in cache.
SLICE_BYTES = 2**20
# Each task holds several off-heap copies of a batch, so Spark's 64 MiB default is too large.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def sanitize_text(column: str | Column) -> Column:
    """Convert a column to the non-null, valid UTF-8 strings that kernels expect."""
    text = named(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices of total size at most ``limit``. An oversized row gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        cutoff = int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right"))
        stop = max(start + 1, cutoff)
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices containing at most ``limit`` bytes of text, or a single oversized text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def use_small_batches(spark: SparkSession) -> None:
    """Reduce the session's Arrow batch size unless it was explicitly configured."""
    for key, value in get_unset_defaults(spark, _SMALL_BATCH_CONF).items():
        spark.conf.set(key, value)


def map_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, using small batches."""
    use_small_batches(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    kernel: Callable[..., pa.Array],
    result_type: str,
    text: str | Column,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Compute a column with ``kernel(texts, *extra_cols)``, which takes and returns Arrow arrays.

    Only the given columns are serialized to Python; the rest of each row stays in the JVM.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in slice_texts(columns[0], slice_bytes):
                yield kernel(*(column[row_slice] for column in columns))

    use_small_batches(SparkSession.active())
    inputs = [
        column.alias(f"_{i}")
        for i, column in enumerate([sanitize_text(text), *extra_cols])
    ]
    return arrow_udf(run, result_type)(struct(*inputs))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their start offsets plus the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def code_points(utf8: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(utf8.tobytes().decode().encode("utf-32-le"), np.int32)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(
    values: np.ndarray | pa.Array, row_ids: np.ndarray, row_count: int
) -> pa.ListArray:
    """Group ``values`` into one list per row by ``row_ids``, which must be in ascending order."""
    offsets = np.searchsorted(row_ids, np.arange(row_count + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
