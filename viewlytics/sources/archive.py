"""Load and restore exports archived as a table with one row per line of each file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    concat_ws,
    floor,
    lit,
    substring_index,
    when,
)

from viewlytics.scratch import lookup_side, create_scratch_dir
from viewlytics.session import get_shuffle_partitions
from viewlytics.sources.exports import Export

# Bounds on the default number of lines per chunk of a restored file.
SMALLEST_PIECE, LARGEST_PIECE = 10_000, 1_000_000
BYTE_ORDER_MARK = "\ufeff"


def load_archived_export(lines_df: DataFrame) -> Export:
    """Load an export from a table with ``file_id``, ``line_no`` and ``line`` columns."""
    headers_df = lines_df.filter(col("line_no") == 1).select(
        "file_id", col("line").alias("header")
    )
    return Export(lines_df, lookup_side(headers_df))


def restore_files(
    lines_df: DataFrame,
    output_dir: str | None = None,
    lines_per_piece: int | None = None,
) -> str:
    """Restore an archived export to CSV files and return the new output directory.

    ``output_dir`` defaults to a scratch directory. Large files are written in parallel as chunks
    that each repeat the header; :func:`restored_file_id` identifies a chunk's source file.
    """
    spark = lines_df.sparkSession
    output_dir = output_dir or f"{create_scratch_dir(spark, 'export')}/files"
    if lines_per_piece is None:
        lines_per_task = lines_df.count() // (4 * spark.sparkContext.defaultParallelism)
        lines_per_piece = min(max(lines_per_task, SMALLEST_PIECE), LARGEST_PIECE)
    chunked_df = lines_df.withColumn(
        "piece", floor((col("line_no") - 1) / lines_per_piece)
    )
    headers_df = (
        chunked_df.select("file_id", "piece")
        .distinct()
        .join(lines_df.filter(col("line_no") == 1), "file_id", "left")
        .select("file_id", "piece", coalesce("line", lit("")).alias("line"))
    )
    # Readers strip one trailing carriage return per line and one leading byte-order mark per
    # file, so add an extra one wherever it is part of the data.
    raw_line = col("line")
    bom = when(
        col("line_no").isNull() & raw_line.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    )
    line = concat_ws("", bom, raw_line, when(raw_line.endswith("\r"), "\r"))
    (
        chunked_df.filter(col("line_no") != 1)
        .unionByName(headers_df, allowMissingColumns=True)
        .repartition(get_shuffle_partitions(spark), "file_id", "piece")
        .select(
            concat_ws("_", "file_id", "piece").alias("file"),
            "line_no",
            line.alias("line"),
        )
        .sortWithinPartitions("file", asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy("file")
        .text(output_dir, lineSep="\n")
    )
    return output_dir


def restored_file_id(path: Column) -> Column:
    """Extract the archive's ``file_id`` from the path of a chunk written by :func:`restore_files`."""
    return substring_index(substring_index(path, "/file=", -1), "_", 1).cast("long")
