"""Validate and profile export files before loading them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    count_if,
    lit,
    posexplode,
)

from viewlytics.functions.csv_fields import split_values
from viewlytics.functions.numbers import total
from viewlytics.functions.times import parse_time
from viewlytics.operators.columns import with_column_no_inline
from viewlytics.operators.dedup import count_duplicates
from viewlytics.operators.quality import (
    quality_gate_metrics,
    inferred_type,
    count_null_cells,
    type_counts,
)
from viewlytics.schema import HEADER_MAPPING, VIEW_COLUMNS
from viewlytics.sources.exports import Export
from viewlytics.sources.records import (
    parse_header_names,
    is_record,
    count_missing_other_fields,
    parse_records_by_header,
    filter_valid_records,
    with_header_layout,
)


def check_headers(
    export: Export, expected_headers: Sequence[str] = tuple(HEADER_MAPPING)
) -> DataFrame:
    """Compare each file's headers with the expected headers, matching names exactly.

    Returns one row per file: ``file_id``, ``missing_headers`` in expected order, ``extra_headers``
    in file order, ``usual_layout`` (whether names and order match) and ``record_count``.
    """
    expected_names = lit(list(expected_headers))
    names = coalesce("names", array())
    return (
        export.lines.groupBy("file_id")
        .agg(count_if(is_record()).alias("record_count"))
        .join(parse_header_names(export), "file_id", "left")
        .select(
            "file_id",
            array_except(expected_names, names).alias("missing_headers"),
            F.filter(names, lambda name: ~array_contains(expected_names, name)).alias(
                "extra_headers"
            ),
            (names == expected_names).alias("usual_layout"),
            "record_count",
        )
    )


def profile_column_types(export: Export) -> DataFrame:
    """Infer column types from well-formed records, returning one row per file and header.

    The counts of non-null, integer and numeric values alongside ``inferred_type`` show when just a
    few invalid values cause a numeric column to be inferred as text.
    """
    records = with_header_layout(export.lines.filter(is_record()), export, [])
    count_exprs = type_counts(col("value"))
    counts_df = (
        with_column_no_inline(records, "_fields", split_values(col("line")))
        .filter(array_size("_fields") <= col("_width"))
        .select("file_id", posexplode("_fields").alias("position", "value"))
        .groupBy("file_id", "position")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    return (
        parse_header_names(export)
        .select("*", posexplode("names").alias("position", "header"))
        .filter(array_position("names", col("header")) == col("position") + 1)
        .unionByName(counts_df, allowMissingColumns=True)
        .groupBy("file_id", "position")
        .agg(
            F.max("header").alias("header"),
            *[F.sum(name).alias(name) for name in count_exprs]
        )
        .filter(col("header").isNotNull())
        .fillna(0, list(count_exprs))
        .withColumn("inferred_type", inferred_type(*map(col, count_exprs)))
        .drop("position")
    )


def check_files(export: Export) -> DataFrame:
    """Compute the :func:`~viewlytics.operators.quality.quality_gate` metrics for each file.

    Only valid records are checked, across all of their file's columns, including unmapped and
    duplicate ones. Columns absent from the file do not count as missing cells or invalid
    timestamps. A file with no valid records gets zeros.
    """
    distinct_df = count_duplicates(
        filter_valid_records(parse_records_by_header(export, other_fields=True)).drop(
            "line_no"
        )
    )
    positions = col("_positions")
    absent_column_count = array_size(F.filter(positions, lambda position: position < 0))
    lacks_time_column = positions[VIEW_COLUMNS.index("start_watching")] < 0
    passes_time_check = (
        lacks_time_column | parse_time(col("start_watching")).isNotNull()
    )
    null_count = (
        count_null_cells(VIEW_COLUMNS)
        - absent_column_count
        + count_missing_other_fields()
    )
    metrics = quality_gate_metrics(col("copies"), null_count, col("_timed"))
    return (
        with_column_no_inline(
            with_header_layout(distinct_df, export, list(HEADER_MAPPING)),
            "_timed",
            passes_time_check,
        )
        .select("file_id", *[metric.alias(name) for name, metric in metrics.items()])
        .unionByName(export.lines.select("file_id"), allowMissingColumns=True)
        .groupBy("file_id")
        .agg(*[total(col(name)).alias(name) for name in metrics])
    )
