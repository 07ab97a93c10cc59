"""Column expressions for wall-clock timestamps.

All times are ``timestamp_ntz``. Many Spark datetime functions convert through the session time
zone and shift timestamps that fall in a daylight-saving gap; the functions here do not.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    hour,
    lit,
    overlay,
    replace,
    substring_index,
    timestamp_seconds,
    to_date,
    try_to_timestamp,
    unix_micros,
    when,
)

MINUTES_FORMAT = "M/d/yyyy H:m"
SECONDS_FORMAT = "M/d/yyyy H:m:s"
ISO_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Source-specific formats that a load accepts only when configured to.
ISO_T_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
AM_PM_FORMAT = "M/d/yyyy h:mm[:ss] a"

# Validation regex for each timestamp format used in exports.
_FORMAT_PATTERNS = {
    MINUTES_FORMAT: r"\d\d?/\d\d?/(?!0000)\d{4} \d\d?:\d\d?",
    SECONDS_FORMAT: r"\d\d?/\d\d?/(?!0000)\d{4} \d\d?:\d\d?:\d\d?",
    ISO_FORMAT: r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}
EXPORT_FORMATS = tuple(_FORMAT_PATTERNS)


def epoch() -> Column:
    """Return 1970-01-01 00:00, the sentinel for an unknown timestamp."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def seconds(count: Column | int) -> Column:
    """Return an interval of ``count`` seconds."""
    return expr("INTERVAL '1' SECOND") * count


def milliseconds(count: Column | int) -> Column:
    """Return an interval of ``count`` milliseconds."""
    return expr("INTERVAL '0.001' SECOND") * count


def matches_format(text: Column, formats: Sequence[str]) -> Column:
    """Check whether the untrimmed string fully matches the regex of any given export format."""
    return text.rlike(rf"\A(?:{'|'.join(_FORMAT_PATTERNS[fmt] for fmt in formats)})\z")


def parse_time(text: Column, formats: Sequence[str] = EXPORT_FORMATS) -> Column:
    """Parse a timestamp in any of ``formats``. Return null unless it is a valid, full match.

    Accepts any Spark datetime pattern. Export formats are tried first, using a fast path.
    """
    export_formats = [fmt for fmt in formats if fmt in _FORMAT_PATTERNS]
    candidates = [
        _parse_pattern(text, fmt) for fmt in formats if fmt not in _FORMAT_PATTERNS
    ]
    if export_formats:
        year_first = when(
            matches_format(text, export_formats), _reorder_year_first(text)
        )
        candidates.insert(0, year_first.try_cast("timestamp_ntz"))
    return coalesce(*candidates)


def _reorder_year_first(text: Column) -> Column:
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    year_and_time = substring_index(text, "/", -1)
    reordered = overlay(year_and_time, concat(lit("-"), month_and_day), 5, 0)
    return when(text.contains("/"), reordered).otherwise(text)


def _parse_pattern(text: Column, pattern: str) -> Column:
    utc_instant = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    return from_instant(utc_instant)


def to_instant(time: Column) -> Column:
    """Convert a wall-clock time to an instant, assuming UTC. Watermarks require an instant."""
    return timestamp_seconds((time - epoch()).cast("decimal(20, 6)"))


def from_instant(instant: Column) -> Column:
    """Convert an instant to UTC wall-clock time. Inverse of :func:`to_instant`."""
    return epoch() + expr("INTERVAL '0.000001' SECOND") * unix_micros(instant)


def to_calendar_date(time: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return to_date(time)


def hour_start(time: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return to_calendar_date(time).cast("timestamp_ntz") + seconds(3600) * hour(time)
