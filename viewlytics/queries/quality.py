"""Queries for data quality checks and profiling of the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from viewlytics.analytics.deliveries import lateness_profile, measure_distribution_drift
from viewlytics.functions.text import format_location
from viewlytics.operators import limits, quality
from viewlytics.queries import sql
from viewlytics.schema import (
    AUDIENCE_FACT_SCHEMA,
    INT_MAX,
    MAX_USER_ID,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    VIEW_COLUMNS,
)
from viewlytics.sources import tables

_NULL_COUNT_EXPR = sql.render_per_column("(@ IS NULL)::INTEGER", joiner=" + ")


def quality_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the results of the five pre-load data quality checks on the events."""
    return quality.quality_gate(tables.view_events(spark, data_dir))


QUALITY_GATE_REPORT_SQL = f"""
SELECT (SELECT count(*) FROM view_events) AS rows_in,
       (SELECT count(*) FROM view_events) - count(*) AS duplicate_rows,
       sum({_NULL_COUNT_EXPR})::BIGINT AS missing_cells,
       count(*) - count(event_time) AS invalid_times,
       count(event_time) FILTER (user_id NOT BETWEEN 0 AND 1200000000) AS ids_out_of_range,
       count(event_time) AS rows_out
FROM {sql.DISTINCT_EVENTS}
"""


def require_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events, raising an error if there are none."""
    return quality.require_non_empty(tables.view_events(spark, data_dir))


REQUIRE_NON_EMPTY_SQL = "SELECT * FROM view_events"


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events."""
    return quality.row_count(tables.view_events(spark, data_dir))


ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM view_events"


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate events, excluding the first occurrence of each."""
    return quality.duplicate_count(tables.view_events(spark, data_dir))


DUPLICATE_COUNT_SQL = """
SELECT count(*) - count(DISTINCT view_events) AS duplicate_count FROM view_events
"""


def missing_cell_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null values in the deduplicated events."""
    return quality.missing_cell_count(tables.view_events(spark, data_dir).distinct())


MISSING_CELL_COUNT_SQL = f"""
SELECT coalesce(sum({_NULL_COUNT_EXPR}), 0)::BIGINT AS missing_cell_count FROM {sql.DISTINCT_EVENTS}
"""


def invalid_timestamp_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events with a missing or unparseable timestamp."""
    return quality.invalid_timestamp_count(
        tables.view_events(spark, data_dir), "start_watching"
    )


INVALID_TIMESTAMP_COUNT_SQL = f"""
SELECT count(*) - count(event_time) AS invalid_timestamp_count FROM {sql.EVENTS}
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null values in each column of the damaged rows."""
    return quality.null_profile(
        tables.damaged_rows(spark, data_dir).select(*VIEW_COLUMNS)
    )


NULL_PROFILE_SQL = sql.render_per_column(
    """SELECT '@' AS column_name, count(*) - count(@) AS null_count, count(*) AS row_count
       FROM damaged_rows""",
    joiner=" UNION ALL ",
)


def type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each column of the damaged rows."""
    return quality.type_profile(tables.damaged_rows(spark, data_dir))


TYPE_PROFILE_SQL = sql.render_per_column(
    f"""SELECT '@' AS column_name, count(@) AS filled_count,
               count(*) FILTER ({sql.is_integer("@::VARCHAR")}) AS integer_count,
               count(*) FILTER ({sql.is_number("@::VARCHAR")}) AS number_count,
               {sql.inferred_type()} AS inferred_type
        FROM damaged_rows""",
    ["row_id", *VIEW_COLUMNS],
    " UNION ALL ",
)


def time_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the event count and time range for each timestamp format."""
    return quality.time_format_profile(
        tables.view_events(spark, data_dir), "start_watching"
    )


TIME_FORMAT_PROFILE_SQL = f"""
SELECT CASE WHEN start_watching IS NULL THEN 'missing'
            WHEN {sql.parse_minute_timestamp("start_watching")} IS NOT NULL THEN 'minutes'
            WHEN {sql.parse_second_timestamp("start_watching")} IS NOT NULL THEN 'seconds'
            WHEN event_time IS NOT NULL THEN 'iso' ELSE 'invalid' END AS time_form,
       count(*) AS row_count, min(event_time) AS earliest_time, max(event_time) AS latest_time
FROM {sql.EVENTS} GROUP BY ALL
"""


def range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether every event has a user id in the valid range."""
    return quality.range_check(
        tables.view_events(spark, data_dir), "user_id", 0, MAX_USER_ID
    )


RANGE_CHECK_SQL = """
SELECT count(*) = 0 AS all_in_range, count(*) AS out_of_range_count
FROM view_events WHERE user_id IS NULL OR user_id NOT BETWEEN 0 AND 1200000000
"""


def range_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check user ids and play times against their valid ranges before any clipping."""
    ranges = {"user_id": (0, MAX_USER_ID), "play_time_ms": (0, INT_MAX)}
    return quality.range_report(tables.view_events(spark, data_dir), ranges)


RANGE_CHECK_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count,
               count(*) FILTER ({name} < 0) AS below_count,
               count(*) FILTER ({name} > {upper_bound}) AS above_count,
               min({name}) AS min_value, max({name}) AS max_value,
               below_count + above_count = 0 AS passed
        FROM view_events"""
    for name, upper_bound in (("user_id", 1200000000), ("play_time_ms", 2147483647))
)


def load_limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw values that exceed the limits of the fact table's column types."""
    events = tables.view_events(spark, data_dir)
    events_with_location = events.withColumn(
        "location", format_location("province", "city")
    )
    return limits.limit_violations(events_with_location, AUDIENCE_FACT_SCHEMA)


_VIOLATION_TEMPLATE = (
    "SELECT '@' AS column_name, @::VARCHAR AS bad_value FROM located WHERE "
)
_INT_OVERFLOW_TEMPLATE = (
    _VIOLATION_TEMPLATE + "@ NOT BETWEEN -2147483648 AND 2147483647"
)
LOAD_LIMIT_VIOLATIONS_SQL = f"""
WITH located AS (SELECT *, province || ', ' || city AS location FROM view_events)
SELECT *, count(*) AS row_count FROM (
    {sql.render_per_column(_INT_OVERFLOW_TEMPLATE, NUMERIC_COLUMNS, " UNION ALL ")} UNION ALL
    {sql.render_per_column(_VIOLATION_TEMPLATE + "length(@) > 255", [*TEXT_COLUMNS, "location"], " UNION ALL ")}
) GROUP BY ALL
"""


def coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ids, play times and timestamps that type coercion would keep, truncate or replace."""
    damaged_rows = tables.damaged_rows(spark, data_dir)
    return quality.coercion_audit(damaged_rows, NUMERIC_COLUMNS, ["start_watching"])


_NUMERIC_COERCION_TEMPLATE = f"""
SELECT '@' AS column_name,
       CASE WHEN @ IS NULL THEN 'missing' WHEN NOT {sql.is_number("@")} THEN 'invalid'
            WHEN trim(@)::DOUBLE = trunc(trim(@)::DOUBLE) THEN 'kept'
            ELSE 'truncated' END AS outcome
FROM damaged_rows
"""
COERCION_AUDIT_SQL = f"""
SELECT *, count(*) AS row_count FROM (
    {sql.render_per_column(_NUMERIC_COERCION_TEMPLATE, NUMERIC_COLUMNS, " UNION ALL ")}
    UNION ALL
    SELECT 'start_watching',
           CASE WHEN start_watching IS NULL THEN 'missing'
                WHEN {sql.parse_minute_timestamp("start_watching")} IS NULL THEN 'invalid' ELSE 'kept' END
    FROM damaged_rows
) GROUP BY ALL
"""


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows per view day that arrived within 1, 6, 24 and 72 hours of the event."""
    return lateness_profile(tables.view_feed(spark, data_dir))


_WITHIN_HOURS_TEMPLATE = """count(*) FILTER (received_at BETWEEN event_time AND event_time + INTERVAL @ HOURS)
             AS within_@h"""
FEED_LATENESS_PROFILE_SQL = f"""
SELECT event_time::DATE AS view_day, count(*) AS row_count,
       count(*) FILTER (received_at < event_time) AS early_rows,
       {sql.render_per_column(_WITHIN_HOURS_TEMPLATE, ["1", "6", "24", "72"])}
FROM view_feed WHERE event_time IS NOT NULL GROUP BY view_day
"""


DRIFT_COLUMNS = ("province", "city", "event_type", "content_type", "device_type")


def feed_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between the export and the feed for ``DRIFT_COLUMNS``."""
    events = tables.view_events(spark, data_dir)
    feed = tables.view_feed(spark, data_dir)
    return measure_distribution_drift(events, feed, DRIFT_COLUMNS)


_VALUE_COUNTS_TEMPLATE = """
SELECT '@' AS column_name, @ AS val, count(*) - count(received_at) AS a, count(received_at) AS b
FROM (FROM view_events UNION ALL BY NAME FROM view_feed) GROUP BY @
"""
FEED_VALUE_DRIFT_SQL = f"""
SELECT column_name, sum(change)::DOUBLE / nullif(2 * max(all_a * all_b), 0) AS moved_share,
       first(val ORDER BY change DESC, val NULLS FIRST) FILTER (change > 0) AS most_moved_value,
       count(*) FILTER (a = 0) AS new_values, count(*) FILTER (b = 0) AS lost_values
FROM (
    SELECT *, sum(a) OVER same_column AS all_a, sum(b) OVER same_column AS all_b,
           abs(b * all_a - a * all_b) AS change
    FROM ({sql.render_per_column(_VALUE_COUNTS_TEMPLATE, DRIFT_COLUMNS, " UNION ALL ")})
    WINDOW same_column AS (PARTITION BY column_name)
)
GROUP BY column_name
"""
