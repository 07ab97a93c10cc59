"""Queries that demonstrate each cleaning step in isolation."""

from pyspark.sql import DataFrame, SparkSession

from viewlytics.operators import cleaning
from viewlytics.queries import sql
from viewlytics.schema import MAX_USER_ID, NUMERIC_COLUMNS, TEXT_COLUMNS
from viewlytics.sources import tables

_NUMBERS_OR_ZERO = sql.render_per_column("coalesce(@, 0) AS @", NUMERIC_COLUMNS)


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill all nulls in the events with 0."""
    return cleaning.fill_constant(tables.view_events(spark, data_dir))


_TEXTS_OR_ZERO = sql.render_per_column(
    "coalesce(@, '0') AS @", [*TEXT_COLUMNS, "start_watching"]
)
FILL_CONSTANT_SQL = (
    f"SELECT * REPLACE ({_NUMBERS_OR_ZERO}, {_TEXTS_OR_ZERO}) FROM view_events"
)


def fill_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the events with ``unknown`` for strings and 0 for numbers."""
    return cleaning.fill_by_type(tables.view_events(spark, data_dir))


_TEXTS_OR_UNKNOWN = sql.render_per_column("coalesce(@, 'unknown') AS @", TEXT_COLUMNS)
FILL_BY_TYPE_SQL = f"""
SELECT * REPLACE (
    {_NUMBERS_OR_ZERO}, {_TEXTS_OR_UNKNOWN}, coalesce(start_watching, 'unknown') AS start_watching
) FROM view_events
"""


def fill_missing_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the feed with a default for each column type, including timestamps."""
    return cleaning.fill_by_type(tables.view_feed(spark, data_dir))


FILL_MISSING_BY_TYPE_SQL = f"""
SELECT * REPLACE (
    {_NUMBERS_OR_ZERO}, {_TEXTS_OR_UNKNOWN}, coalesce(event_time, {sql.EPOCH}) AS event_time
) FROM view_feed
"""


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse event timestamps in any supported export format."""
    return cleaning.parse_timestamp(
        tables.view_events(spark, data_dir), "start_watching"
    )


PARSE_TIMESTAMP_SQL = f"""
SELECT * REPLACE ({sql.any_time("start_watching")} AS start_watching) FROM view_events
"""


def parse_timestamp_or_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse timestamps in ``damaged_rows`` using the default format, falling back to 1970-01-01."""
    rows = tables.damaged_rows(spark, data_dir)
    return cleaning.parse_timestamp_or_default(rows, "start_watching")


PARSE_TIMESTAMP_OR_DEFAULT_SQL = f"""
SELECT * REPLACE (coalesce({sql.parse_minute_timestamp("start_watching")}, {sql.EPOCH}) AS start_watching)
FROM damaged_rows
"""


def coerce_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce ids and play times in ``damaged_rows`` to integers."""
    return cleaning.coerce_integer(
        tables.damaged_rows(spark, data_dir), NUMERIC_COLUMNS
    )


COERCE_INTEGER_SQL = (
    f"SELECT * EXCLUDE (event_time) FROM {sql.coerce_types('damaged_rows')}"
)


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each event's province and city to title case."""
    return cleaning.title_case(
        tables.view_events(spark, data_dir), ["province", "city"]
    )


TITLE_CASE_SQL = f"SELECT * EXCLUDE (location) FROM {sql.with_location('view_events')}"


def derive_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title-case each event's province and city, and derive ``location`` from them."""
    return cleaning.derive_location(tables.view_events(spark, data_dir))


DERIVE_LOCATION_SQL = f"SELECT * FROM {sql.with_location('view_events')}"


def clip_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip user ids in the events to their valid range."""
    return cleaning.clip_range(
        tables.view_events(spark, data_dir), "user_id", 0, MAX_USER_ID
    )


CLIP_RANGE_SQL = """
SELECT * REPLACE (
    CASE WHEN user_id < 0 THEN 0 WHEN user_id > 1200000000 THEN 1200000000 ELSE user_id END
        AS user_id
) FROM view_events
"""


def clip_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip negative ids and play times in the events to 0."""
    return cleaning.clip_non_negative(
        tables.view_events(spark, data_dir), NUMERIC_COLUMNS
    )


CLIP_NON_NEGATIVE_SQL = f"""
SELECT * REPLACE ({sql.render_per_column("CASE WHEN @ < 0 THEN 0 ELSE @ END AS @", NUMERIC_COLUMNS)})
FROM view_events
"""


def cast_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast user ids in the events to strings, replacing nulls with ``nan``."""
    return cleaning.cast_to_string(tables.view_events(spark, data_dir), "user_id")


CAST_TO_STRING_SQL = """
SELECT * REPLACE (coalesce(user_id::VARCHAR, 'nan') AS user_id) FROM view_events
"""
