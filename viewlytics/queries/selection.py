"""Queries for selecting and renaming columns, and filtering rows by value or position."""

from pyspark.sql import DataFrame, SparkSession

from viewlytics.operators import columns, rows
from viewlytics.operators.views import with_event_time
from viewlytics.queries import sql
from viewlytics.schema import VIEW_COLUMNS, VIEW_KEY
from viewlytics.sources import tables

INSPECTED_POSITION = 3821

_ANY_NULL = sql.render_per_column("@ IS NULL", joiner=" OR ")


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the two misleadingly named event columns to reflect their contents."""
    mapping = {"session_id": "device_id", "event_type": "title"}
    return columns.rename_columns(tables.view_events(spark, data_dir), mapping)


RENAME_COLUMNS_SQL = """
SELECT * RENAME (session_id AS device_id, event_type AS title) FROM view_events
"""


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four event columns stored by a first-view load, using their target names."""
    mapping = {name: name for name in VIEW_KEY} | {"start_watching": "event_time"}
    return columns.project_columns(tables.view_events(spark, data_dir), mapping)


PROJECT_COLUMNS_SQL = (
    f"SELECT {sql.KEY_COLUMN_LIST}, start_watching AS event_time FROM view_events"
)


def suffix_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suffix the damaged rows' view columns with ``_raw`` to distinguish them from cleaned ones."""
    return columns.suffix_columns(
        tables.damaged_rows(spark, data_dir), "_raw", VIEW_COLUMNS
    )


SUFFIX_COLUMNS_SQL = (
    f"SELECT row_id, {sql.render_per_column('@ AS @_raw')} FROM damaged_rows"
)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the collector's ``received_at`` column from the feed."""
    return columns.drop_columns(tables.view_feed(spark, data_dir), ["received_at"])


DROP_COLUMNS_SQL = "SELECT * EXCLUDE (received_at) FROM view_feed"


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse event timestamps and drop rows where ``event_time`` is null."""
    parsed = columns.add_codegen_barrier(
        with_event_time(tables.view_events(spark, data_dir))
    )
    return rows.drop_null_rows(parsed, ["event_time"])


DROP_NULL_ROWS_SQL = f"""
SELECT * EXCLUDE (start_watching) FROM {sql.EVENTS} WHERE event_time IS NOT NULL
"""


def filter_rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with a null in any column."""
    return rows.rows_with_nulls(tables.view_events(spark, data_dir))


ROWS_WITH_NULLS_SQL = f"SELECT * FROM view_events WHERE {_ANY_NULL}"


def find_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return damaged rows that contain nulls, with the names of their null columns."""
    return rows.incomplete_rows(tables.damaged_rows(spark, data_dir), VIEW_COLUMNS)


_NULL_COLUMN_NAMES = sql.render_per_column("CASE WHEN @ IS NULL THEN '@' END")
INCOMPLETE_ROWS_SQL = f"""
SELECT *, list_filter([{_NULL_COLUMN_NAMES}], lambda n: n IS NOT NULL) AS missing_columns
FROM damaged_rows WHERE {_ANY_NULL}
"""


def filter_rows_containing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose title contains a double quote, which breaks an export if unescaped."""
    return rows.rows_containing(tables.view_events(spark, data_dir), "event_type", '"')


ROWS_CONTAINING_SQL = """SELECT * FROM view_events WHERE contains(event_type, '"')"""


def filter_quoted_id_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return damaged rows whose user id contains a double quote, indicating a packed record."""
    return rows.rows_containing(tables.damaged_rows(spark, data_dir), "user_id", '"')


QUOTED_ID_ROWS_SQL = """SELECT * FROM damaged_rows WHERE contains(user_id, '"')"""


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five damaged rows, ordered by ``row_id``."""
    return rows.head_rows(tables.damaged_rows(spark, data_dir), ["row_id"])


HEAD_ROWS_SQL = "SELECT * FROM damaged_rows ORDER BY row_id LIMIT 5"


def get_row_at_position(
    spark: SparkSession, data_dir: str, position: int = INSPECTED_POSITION
) -> DataFrame:
    """Return the damaged row at the given zero-based position."""
    return rows.row_at(tables.damaged_rows(spark, data_dir), ["row_id"], position)


ROW_AT_SQL = (
    f"SELECT * FROM damaged_rows ORDER BY row_id LIMIT 1 OFFSET {INSPECTED_POSITION}"
)


def get_rows_at_positions(
    spark: SparkSession, data_dir: str, position: int = INSPECTED_POSITION
) -> DataFrame:
    """Return the first five damaged rows and the row at ``position``, each with its position."""
    return rows.rows_at(
        tables.damaged_rows(spark, data_dir), ["row_id"], [*range(5), position]
    )


ROWS_AT_POSITIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY row_id) - 1 AS row_position, * FROM damaged_rows
QUALIFY row_position < 5 OR row_position = {INSPECTED_POSITION}
"""
