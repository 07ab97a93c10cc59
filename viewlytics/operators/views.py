"""Cleaning rules and filters for viewing events, shared by jobs and reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from viewlytics.functions.times import EXPORT_FORMATS
from viewlytics.operators.cleaning import (
    clip_non_negative,
    fill_by_type,
    parse_timestamp,
    title_case,
)
from viewlytics.operators.columns import with_column_no_inline
from viewlytics.operators.dedup import keep_latest
from viewlytics.schema import (
    MAX_PLAY_TIME_MS,
    NUMERIC_COLUMNS,
    PLACEHOLDER_DEVICES,
    TEXT_COLUMNS,
    VIEW_KEY,
)

# Latest-view columns needed for user counts, in tie-breaking order for equal timestamps.
AUDIENCE_VALUES = ("content_type", "device_type", "province")


def has_account() -> Column:
    """Match rows that belong to a real account, excluding null, zero and negative IDs."""
    return col("user_id") > 0


def has_device() -> Column:
    """Match rows with a real device ID rather than a placeholder."""
    return ~col("session_id").isin(*PLACEHOLDER_DEVICES)


def has_valid_play_time() -> Column:
    """Match rows whose play time is positive and at most one day."""
    return col("play_time_ms").between(1, MAX_PLAY_TIME_MS)


def with_event_time(
    events: DataFrame, formats: Sequence[str] = EXPORT_FORMATS
) -> DataFrame:
    """Parse ``start_watching`` into the timestamp ``event_time``, which feed rows already have."""
    parsed_df = parse_timestamp(events, "start_watching", formats)
    return parsed_df.withColumnRenamed("start_watching", "event_time")


def filter_timed_views(events: DataFrame) -> DataFrame:
    """Return rows with a valid ``event_time``."""
    event_time = col("event_time")
    if "event_time" not in events.columns:
        events = with_column_no_inline(
            with_event_time(events), "event_time", event_time
        )
    return events.filter(event_time.isNotNull())


def filter_account_views(events: DataFrame) -> DataFrame:
    """Return rows that belong to a real account and have a valid ``event_time``."""
    return filter_timed_views(events.filter(has_account()))


def fill_view_defaults(
    events: DataFrame, columns: Sequence[str] = TEXT_COLUMNS + NUMERIC_COLUMNS
) -> DataFrame:
    """Set null strings to ``unknown`` and null or negative numbers to 0, skipping timestamps."""
    filled_df = fill_by_type(events, columns=columns)
    return clip_non_negative(
        filled_df, [name for name in columns if name in NUMERIC_COLUMNS]
    )


def clean_views(events: DataFrame) -> DataFrame:
    """Parse the event time, fill missing values and title-case the province and city."""
    return title_case(fill_view_defaults(with_event_time(events)), ["province", "city"])


def latest_views(views: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Return the latest view per user, device and title.

    Ties are broken by ``value_columns`` in ascending order.
    """
    return keep_latest(
        views.select(*VIEW_KEY, "event_time", *value_columns), VIEW_KEY, "event_time"
    )
