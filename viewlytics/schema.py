"""Column names, schemas and limits for viewing events and their derived tables.

Two column names are misleading: ``session_id`` is the *device* and ``event_type`` is the *title*.
"""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Maps CSV export headers, in their usual order, to column names.
HEADER_MAPPING = {
    "Iduser": "user_id",
    "start watching": "start_watching",
    "Device Id": "session_id",
    "Province": "province",
    "City": "city",
    "Content Name": "event_type",
    "Playing Time Millisecond": "play_time_ms",
    "Content Type": "content_type",
    "Device Type": "device_type",
}

# Export field values that are treated as null.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

VIEW_COLUMNS = tuple(HEADER_MAPPING.values())
NUMERIC_COLUMNS = ("user_id", "play_time_ms")
TEXT_COLUMNS = (
    "session_id",
    "province",
    "city",
    "event_type",
    "content_type",
    "device_type",
)

# Composite key of a view: user, device and title.
VIEW_KEY = ("user_id", "session_id", "event_type")
DEVICE_KEY = ("user_id", "session_id")

# Default value for null strings.
UNKNOWN = "unknown"
# Placeholders produced by filling nulls; they do not identify a real device.
PLACEHOLDER_DEVICES = (UNKNOWN, "0")

# Maximum valid user ID and maximum plausible play time (one day).
MAX_USER_ID = 1_200_000_000
MAX_PLAY_TIME_MS = 86_400_000
# Maximum inactivity gap within a viewing session.
SESSION_GAP_SECONDS = 30 * 60

# The limits of a typed table's VARCHAR(255), INT and BIGINT columns.
MAX_TEXT_LENGTH = 255
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
LONG_MAX = 2**63 - 1


def _table(
    columns: tuple[str, ...], numeric_type: IntegerType | LongType
) -> StructType:
    types = dict.fromkeys(NUMERIC_COLUMNS, numeric_type)
    types |= dict.fromkeys(("event_time", "received_at"), TimestampNTZType())
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in columns]
    )


# The live feed has a parsed event time, plus the time the collector received the row.
FEED_VIEW_COLUMNS = tuple(
    "event_time" if c == "start_watching" else c for c in VIEW_COLUMNS
)
FEED = _table((*FEED_VIEW_COLUMNS, "received_at"), LongType())

# Fact table schemas, excluding the ``id`` column.
FIRST_VIEW_FACT_SCHEMA = _table((*VIEW_KEY, "event_time"), IntegerType())
LATEST_VIEW_FACT_SCHEMA = _table(
    (
        *VIEW_KEY,
        "event_time",
        "content_type",
        "device_type",
        "location",
        "play_time_ms",
    ),
    IntegerType(),
)
AUDIENCE_FACT_SCHEMA = _table(
    (
        *VIEW_KEY,
        "event_time",
        "content_type",
        "device_type",
        "province",
        "city",
        "location",
        "play_time_ms",
    ),
    IntegerType(),
)
