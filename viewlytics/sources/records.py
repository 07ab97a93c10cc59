"""Parse export lines into records, tagging each invalid record with an error ``reason``."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    lower,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from viewlytics.functions.csv_fields import (
    Dialect,
    is_blank,
    split_fields,
    split_values,
)
from viewlytics.functions.numbers import is_integer_string
from viewlytics.functions.text import concat_matching_names, named
from viewlytics.operators.columns import with_column_no_inline
from viewlytics.schema import (
    HEADER_MAPPING,
    MISSING_MARKERS,
    NUMERIC_COLUMNS,
    VIEW_COLUMNS,
)
from viewlytics.scratch import materialize, observe_metrics
from viewlytics.sources.exports import Export

log = logging.getLogger(__name__)

LINE_KEY = ("file_id", "line_no")


def is_record() -> Column:
    """Return whether a line is a data record rather than a header or blank line."""
    return (col("line_no") != 1) & ~is_blank(col("line"))


def parse_header_names(export: Export) -> DataFrame:
    """Parse each file's column ``names``. A blank or malformed header yields an empty array."""
    header = col("header")
    names = when(~is_blank(header), split_fields(header))
    return export.headers.select("file_id", coalesce(names, array()).alias("names"))


def _header_position(header: str, loose_headers: bool) -> Column:
    def normalize(name: Column) -> Column:
        return lower(regexp_replace(name, r"[^\p{L}\p{N}]", ""))

    position = array_position("names", header)
    if loose_headers:
        fallback_position = array_position(
            transform("names", normalize), normalize(lit(header))
        )
        position = when(position > 0, position).otherwise(fallback_position)
    return position - 1


def with_header_layout(
    df: DataFrame, export: Export, headers: Sequence[str], loose_headers: bool = False
) -> DataFrame:
    """Add each file's column count (``_width``) and the ``_positions`` of ``headers`` to its rows.

    Positions are 0-based, -1 if missing; duplicate names resolve to the first occurrence. With
    ``loose_headers``, unmatched names are retried ignoring case, whitespace and punctuation.
    ``_unbound`` is a sorted array of each unmapped column's ``name`` and position (``at``).
    """
    positions = array(*[_header_position(header, loose_headers) for header in headers])
    columns = transform(
        "names", lambda name, index: struct(name.alias("name"), index.alias("at"))
    )
    unmapped_columns = F.filter(
        columns, lambda column: ~array_contains("_positions", column["at"])
    )
    positions_df = parse_header_names(export).withColumn(
        "_positions", positions.cast("array<int>")
    )
    layouts = positions_df.select(
        "file_id",
        "_positions",
        array_size("names").alias("_width"),
        sort_array(unmapped_columns).alias("_unbound"),
    )
    layout_defaults = {
        "_width": coalesce("_width", lit(0)),
        "_positions": coalesce("_positions", array_repeat(lit(-1), len(headers))),
    }
    return df.join(layouts, "file_id", "left").withColumns(layout_defaults)


def get_mapped_field(index: int) -> Column:
    """Return the value in ``_fields`` for the ``index``-th header of the row's layout."""
    return get("_fields", col("_positions")[index])


def _get_unmapped_fields() -> Column:
    """Return the ``name`` and ``value`` of each unmapped field in a row, sorted by name."""
    return transform(
        "_unbound",
        lambda f: struct(
            f["name"].alias("name"), get("_fields", f["at"]).alias("value")
        ),
    )


def _get_parse_error(max_fields: Column | int) -> Column:
    return when(col("_fields").isNull(), "bad_quotes").when(
        array_size("_fields") > max_fields, "too_many_fields"
    )


def parse_records_by_header(
    export: Export,
    header_mapping: Mapping[str, str] = HEADER_MAPPING,
    integers: Sequence[str] = NUMERIC_COLUMNS,
    required: Sequence[str] = (),
    markers: Sequence[str] = MISSING_MARKERS,
    loose_headers: bool = False,
    other_fields: bool = False,
) -> DataFrame:
    """Parse each record, resolving its fields by name against its own file's header.

    Returns ``file_id``, ``line_no``, the target columns of ``header_mapping``, the raw ``line``
    and a ``reason``. The reason is null for a valid record, otherwise the first that applies of:
    ``missing_header: <headers>`` when the file lacks one of the ``required`` columns,
    ``bad_quotes``, ``too_many_fields``, and ``bad_number`` for a non-integer in ``integers``.
    With ``other_fields``, a column of that name holds the unmapped fields.
    """
    columns = list(header_mapping.values())
    integers = [name for name in columns if name in integers]
    records = with_header_layout(
        export.lines.filter(is_record()), export, list(header_mapping), loose_headers
    )
    fields_df = with_column_no_inline(
        records, "_fields", split_values(col("line"), markers=markers)
    )
    mapped_df = fields_df.withColumns(
        {name: get_mapped_field(i) for i, name in enumerate(columns)}
    )

    missing_headers = concat_matching_names(
        {
            header: col("_positions")[i] < 0
            for i, (header, name) in enumerate(header_mapping.items())
            if name in required
        }
    )
    reason = coalesce(
        when(missing_headers != "", concat(lit("missing_header: "), missing_headers)),
        _get_parse_error(col("_width")),
        *[when(~is_integer_string(named(name)), "bad_number") for name in integers],
    )
    typed_columns = [
        named(c).try_cast("long").alias(c) if c in integers else named(c)
        for c in columns
    ]
    if other_fields:
        typed_columns.append(_get_unmapped_fields().alias("other_fields"))
    return mapped_df.select(*LINE_KEY, *typed_columns, "line", reason.alias("reason"))


def count_missing_other_fields() -> Column:
    """Count the null values in a record's ``other_fields``."""
    return array_size("other_fields") - array_size(array_compact("other_fields.value"))


def parse_escaped_records(
    lines: DataFrame, columns: Sequence[str] = VIEW_COLUMNS
) -> DataFrame:
    """Parse the records of a damaged export that mixes backslash escapes and doubled quotes.

    Fields map to ``columns`` by position and remain strings; short records are padded with
    nulls. ``reason`` is null, ``bad_quotes`` or ``too_many_fields``.
    """
    fields = split_values(col("line"), Dialect.ESCAPED)
    fields_df = with_column_no_inline(lines.filter(is_record()), "_fields", fields)
    values = [get("_fields", i).alias(name) for i, name in enumerate(columns)]
    return fields_df.select(
        *LINE_KEY, *values, "line", _get_parse_error(len(columns)).alias("reason")
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the valid records, dropping the ``line`` and ``reason`` columns."""
    return records.filter(col("reason").isNull()).drop("line", "reason")


def faulty(records: DataFrame) -> DataFrame:
    """Return the file, line number, error reason and raw line of each invalid record."""
    return records.filter(col("reason").isNotNull()).select(*LINE_KEY, "reason", "line")


@dataclass(frozen=True)
class ReadResult:
    """The valid records of an export and the number of invalid records skipped."""

    records: DataFrame
    faulty_count: int


def skip_invalid_records(records: DataFrame) -> ReadResult:
    """Drop and count invalid records, logging a warning if there are any.

    Valid records are materialized in the same pass as the count, so no line is parsed twice.
    """
    observed_df, observation = observe_metrics(records, faulty=count("reason"))
    result = ReadResult(
        materialize(filter_valid_records(observed_df)), observation.get["faulty"]
    )
    level = logging.WARNING if result.faulty_count else logging.INFO
    log.log(level, "left out %d records that could not be read", result.faulty_count)
    return result
