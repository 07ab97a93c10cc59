"""Queries for reading and inspecting CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from viewlytics.operators.columns import rename_columns
from viewlytics.plans.loads import QUARANTINE
from viewlytics.queries import sql
from viewlytics.schema import HEADER_MAPPING, NUMERIC_COLUMNS
from viewlytics.scratch import create_scratch_dir
from viewlytics.sinks.store import replace_table
from viewlytics.sources import csv_files, inspection, tables
from viewlytics.sources.archive import load_archived_export, restore_files
from viewlytics.sources.records import (
    parse_escaped_records,
    faulty,
    parse_records_by_header,
    skip_invalid_records,
)

_NUMBER_HEADERS = [
    header for header, name in HEADER_MAPPING.items() if name in NUMERIC_COLUMNS
]


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export's CSV files with an explicit schema, skipping malformed lines."""
    source = restore_files(tables.export_lines(spark, data_dir))
    df = csv_files.csv_scan(
        spark, source, csv_files.build_export_schema(), skip_bad_lines=True
    )
    return rename_columns(df, HEADER_MAPPING)


# A column declared as BIGINT also accepts 19-digit numbers, which the loads reject.
_NUMBER_TEXT = sql.null_if_missing("fields[list_position(names, '@')]")
_IS_LONG = f"""coalesce(regexp_full_match({_NUMBER_TEXT}, '-?[0-9]+'), true)
    AND (({_NUMBER_TEXT}) IS NULL OR try_cast({_NUMBER_TEXT} AS BIGINT) IS NOT NULL)"""
CSV_SCAN_SQL = f"""
SELECT {sql.VIEW_COLUMN_LIST} FROM {sql.EXPORT_RECORDS}
WHERE len(fields) <= len(names)
  AND {sql.render_per_column(_IS_LONG, _NUMBER_HEADERS, " AND ")}
"""


def csv_scan_escaped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the damaged export's CSV files as string columns, skipping malformed lines."""
    source = restore_files(tables.damaged_lines(spark, data_dir))
    return csv_files.csv_scan_escaped(spark, source, skip_bad_lines=True)


CSV_SCAN_ESCAPED_SQL = f"SELECT {sql.VIEW_COLUMN_LIST} FROM {sql.DAMAGED_RECORDS}"


def csv_read_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each export file by its header and return valid records with file id and line number."""
    export = load_archived_export(tables.export_lines(spark, data_dir))
    return skip_invalid_records(parse_records_by_header(export, HEADER_MAPPING)).records


CSV_READ_BY_HEADER_SQL = f"""
SELECT file_id, line_no, {sql.VIEW_COLUMN_LIST} FROM {sql.EXPORT_RECORDS} WHERE reason IS NULL
"""


def csv_read_escaped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the damaged export's parseable records as strings, with their source positions."""
    return skip_invalid_records(
        parse_escaped_records(tables.damaged_lines(spark, data_dir))
    ).records


CSV_READ_ESCAPED_SQL = f"SELECT * FROM {sql.DAMAGED_RECORDS}"


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each export file for schema drift: missing, extra or reordered columns."""
    return inspection.check_headers(
        load_archived_export(tables.export_lines(spark, data_dir))
    )


CSV_HEADER_CHECK_SQL = f"""
SELECT file_id,
       list_filter({sql.EXPECTED_HEADERS}, lambda h: NOT list_contains(names, h)) AS missing_headers,
       list_filter(names, lambda h: NOT list_contains({sql.EXPECTED_HEADERS}, h)) AS extra_headers,
       names = {sql.EXPECTED_HEADERS} AS usual_layout,
       record_count
FROM {sql.EXPORT_FILES}
"""


def csv_bad_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid export lines with their file id, line number and rejection reason."""
    records = parse_records_by_header(
        load_archived_export(tables.export_lines(spark, data_dir))
    )
    return replace_table(
        faulty(records), create_scratch_dir(spark, "bad-lines"), QUARANTINE
    )


CSV_BAD_LINE_QUARANTINE_SQL = f"""
SELECT file_id, line_no, reason, line FROM {sql.EXPORT_RECORDS} WHERE reason IS NOT NULL
"""


def column_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each column in each export file."""
    return inspection.profile_column_types(
        load_archived_export(tables.export_lines(spark, data_dir))
    )


COLUMN_TYPE_PROFILE_SQL = f"""
WITH headers AS (SELECT DISTINCT file_id, unnest(names) AS header FROM {sql.EXPORT_FILES}),
cells AS (
    SELECT file_id, header, {sql.null_if_missing("fields[list_position(names, header)]")} AS cell
    FROM headers
    LEFT JOIN (SELECT * FROM {sql.EXPORT_RECORDS} WHERE len(fields) <= len(names)) USING (file_id)
)
SELECT file_id, header, count(cell) AS filled_count,
       count(*) FILTER ({sql.is_integer("cell")}) AS integer_count,
       count(*) FILTER ({sql.is_number("cell")}) AS number_count,
       {sql.inferred_type()} AS inferred_type
FROM cells GROUP BY file_id, header
"""


def export_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pre-load data quality checks on each export file separately."""
    return inspection.check_files(
        load_archived_export(tables.export_lines(spark, data_dir))
    )


_NUMBER_POSITIONS = sql.render_per_column("list_position(names, '@')", _NUMBER_HEADERS)
EXPORT_QUALITY_GATE_SQL = f"""
WITH records AS (
    SELECT file_id, user_id, count(*) AS copies,
           event_time IS NULL AND list_contains(names, 'start watching') AS untimed,
           list_transform(range(1, len(names) + 1), lambda i:
               CASE WHEN list_contains([{_NUMBER_POSITIONS}], i)
                    THEN try_cast(fields[i] AS BIGINT)::VARCHAR
                    ELSE {sql.null_if_missing("fields[i]")} END) AS cells
    FROM {sql.with_event_time(sql.EXPORT_RECORDS)} WHERE reason IS NULL GROUP BY ALL
)
SELECT file_id, coalesce(sum(copies), 0)::BIGINT AS rows_in,
       coalesce(sum(copies - 1), 0)::BIGINT AS duplicate_rows,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS missing_cells,
       count(*) FILTER (untimed) AS invalid_times,
       count(*) FILTER (NOT untimed AND user_id NOT BETWEEN 0 AND 1200000000) AS ids_out_of_range,
       count(*) FILTER (NOT untimed) AS rows_out
FROM (SELECT DISTINCT file_id FROM export_lines) LEFT JOIN records USING (file_id)
GROUP BY file_id
"""
