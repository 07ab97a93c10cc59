"""High-level readers that load CSV files into typed DataFrames, and the matching writer."""

from collections.abc import Mapping, Sequence
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_and,
    coalesce,
    col,
    concat,
    format_string,
    get,
    isnotnull,
    lit,
    posexplode,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from viewlytics.functions.csv_fields import nullify_missing
from viewlytics.functions.numbers import is_exact_as_double, is_numeric_string
from viewlytics.functions.times import EXPORT_FORMATS, parse_time
from viewlytics.operators.columns import project_columns
from viewlytics.operators.quality import EmptyInputError
from viewlytics.schema import (
    HEADER_MAPPING,
    MISSING_MARKERS,
    NUMERIC_COLUMNS,
    VIEW_COLUMNS,
)
from viewlytics.sources.exports import Export, read_export
from viewlytics.sources.records import (
    LINE_KEY,
    get_mapped_field,
    parse_escaped_records,
    parse_header_names,
    parse_records_by_header,
    skip_invalid_records,
    filter_valid_records,
    with_header_layout,
)

# Candidate numeric types for schema inference, narrowest first.
_NUMERIC_TYPES = (LongType(), DecimalType(38, 0), DoubleType())

# Standard CSV: quotes are escaped by doubling; whitespace and backslashes are literal.
_STANDARD_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def build_export_schema(
    header_mapping: Mapping[str, str] = HEADER_MAPPING,
) -> StructType:
    """Build the export schema, using the CSV headers as field names."""
    schema = StructType()
    for header, name in header_mapping.items():
        schema.add(header, "long" if name in NUMERIC_COLUMNS else "string")
    return schema


def _handle_malformed_records(records: DataFrame, skip_bad_lines: bool) -> DataFrame:
    if skip_bad_lines:
        return skip_invalid_records(records.drop(*LINE_KEY)).records
    error = raise_error(format_string("%s, line %d: %s", *LINE_KEY, "reason"))
    return filter_valid_records(
        records.withColumn("reason", when(isnotnull("reason"), error))
    ).drop(*LINE_KEY)


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    na_values: Sequence[str] = MISSING_MARKERS,
    skip_bad_lines: bool = False,
    line_breaks: bool = False,
    time_formats: Sequence[str] = EXPORT_FORMATS,
) -> DataFrame:
    """Read CSV files in parallel splits, resolving each file's columns by header name.

    Without ``schema``, the result has the union of all files' columns, each inferred as the
    narrowest type that holds its values without precision loss. Short records are padded with
    nulls. Declared date and timestamp columns accept any of ``time_formats`` or ISO 8601.

    Invalid quoting, too many fields or a type mismatch fails the read, reporting the file and line
    number. With ``skip_bad_lines``, malformed records are dropped instead: the data is then read
    eagerly, and a warning reports the number dropped.

    Each line is one record unless ``line_breaks`` enables multiline quoted fields, as described in
    :func:`~viewlytics.sources.exports.merge_multiline_records`.
    """
    export = read_export(spark, path, line_breaks)
    names = _collect_distinct_headers(export) if schema is None else schema.names
    if not names:
        raise EmptyInputError(str(path))

    # Positional aliases stop a header such as "line" from colliding with internal columns.
    header_mapping = {name: f"_c{i}" for i, name in enumerate(dict.fromkeys(names))}
    records = parse_records_by_header(
        export, header_mapping, integers=(), markers=["", *na_values]
    )
    if schema is None:
        schema = _infer_schema(filter_valid_records(records), header_mapping)
    casts, cast_errors = {}, []
    for name, column in header_mapping.items():
        dtype = schema[name].dataType
        casts[column] = _try_cast(col(column), dtype, time_formats)
        reason = "bad_number" if isinstance(dtype, NumericType) else "bad_value"
        cast_errors.append(
            when(isnotnull(column) & casts[column].isNull(), f"{reason}: {name}")
        )
    typed_df = records.withColumns(
        {**casts, "reason": coalesce("reason", *cast_errors)}
    )
    return _handle_malformed_records(typed_df, skip_bad_lines).toDF(*header_mapping)


def _collect_distinct_headers(export: Export) -> list[str]:
    """Return the distinct headers in order of first appearance, with files sorted by name."""
    headers = parse_header_names(export).select(
        "file_id", posexplode("names").alias("at", "name")
    )
    first_seen_df = headers.groupBy("name").agg(
        F.min(struct("file_id", "at")).alias("first")
    )
    return [
        row.name for row in sorted(first_seen_df.collect(), key=lambda row: row.first)
    ]


def _try_cast(
    text: Column, dtype: DataType, time_formats: Sequence[str] = EXPORT_FORMATS
) -> Column:
    """Cast a string column to ``dtype``, returning null for invalid values."""
    value = text.try_cast(dtype)
    if isinstance(dtype, IntegralType) or (
        isinstance(dtype, DecimalType) and not dtype.scale
    ):
        return when(text.rlike(r"\A-?[0-9]+\z"), value)
    if isinstance(dtype, NumericType):
        return when(is_numeric_string(text), value)
    if isinstance(dtype, DateType | TimestampType | TimestampNTZType):
        return coalesce(parse_time(text, time_formats).cast(dtype), value)
    return value


def _infer_schema(df: DataFrame, header_mapping: Mapping[str, str]) -> StructType:
    def all_castable(dtype: DataType, text: Column) -> Column:
        is_castable = _try_cast(text, dtype).isNotNull()
        if dtype == DoubleType():
            is_castable &= is_exact_as_double(text)
        return bool_and(when(text.isNotNull(), is_castable))

    type_checks = [
        array(*(all_castable(dtype, col(c)) for dtype in _NUMERIC_TYPES))
        for c in header_mapping.values()
    ]
    schema = StructType()
    for name, type_mask in zip(header_mapping, df.agg(*type_checks).first()):
        schema.add(name, next(compress(_NUMERIC_TYPES, type_mask), StringType()))
    return schema


def csv_scan_escaped(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = VIEW_COLUMNS,
    skip_bad_lines: bool = False,
) -> DataFrame:
    """Read CSV files that mix backslash escapes with doubled quotes, as strings and by position."""
    return _handle_malformed_records(
        parse_escaped_records(read_export(spark, path).lines, columns), skip_bad_lines
    )


def csv_scan_multiline(
    spark: SparkSession,
    path: str,
    schema: StructType,
    na_values: Sequence[str] = MISSING_MARKERS,
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV files with multiline quoted fields, resolving columns by header name.

    Set ``line_end`` to preserve carriage returns inside values; by default the line separator is
    detected per file. A record with more fields than its header, or a type mismatch, fails the
    read.

    Each file is read by one task without a shuffle, which suits many medium-sized files. For a
    few very large files, use :func:`csv_scan` with ``line_breaks``.
    """
    export = read_export(spark, path)
    max_fields = (
        parse_header_names(export).agg(F.max(array_size("names"))).first()[0] or 0
    )
    raw_columns = [f"_c{i}" for i in range(max_fields + 1)]
    reader = spark.read.options(**_STANDARD_CSV_OPTIONS).schema(
        ", ".join(f"{c} string" for c in raw_columns)
    )
    raw_df = reader.csv(
        path, multiLine=True, lineSep=line_end, recursiveFileLookup=True
    ).select(
        col("_metadata.file_path").alias("file_id"),
        array(*raw_columns).alias("_fields"),
    )

    def raise_file_error(message: str):
        return raise_error(concat("file_id", lit(f": {message}")))

    fits_header = when(get("_fields", col("_width")).isNull(), True)
    validated_df = with_header_layout(raw_df, export, schema.names).filter(
        fits_header.otherwise(
            raise_file_error("a record has more fields than the header")
        )
    )
    columns = []
    for index, field in enumerate(schema):
        text = nullify_missing(get_mapped_field(index), ["", *na_values])
        cast_error = when(
            text.isNotNull(), raise_file_error(f"bad value in column {field.name}")
        )
        columns.append(
            coalesce(_try_cast(text, field.dataType), cast_error).alias(field.name)
        )
    return validated_df.select(*columns)


def write_csv(
    events: DataFrame, path: str, header_mapping: Mapping[str, str] = HEADER_MAPPING
) -> None:
    """Export events to a new directory as standard CSV, one file per partition."""
    export_df = project_columns(
        events, {name: header for header, name in header_mapping.items()}
    )
    export_df.write.options(**_STANDARD_CSV_OPTIONS).csv(path, lineSep="\n")
