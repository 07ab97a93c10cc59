"""Queries for deduplication, ranking, surrogate keys and deduplication audits."""

from pyspark.sql import DataFrame, SparkSession

from viewlytics.analytics import audits
from viewlytics.operators import dedup, numbering
from viewlytics.operators.views import with_event_time
from viewlytics.queries import sql
from viewlytics.schema import VIEW_COLUMNS, VIEW_KEY
from viewlytics.sources import tables

_OTHER_COLUMNS = "province, city, play_time_ms, content_type, device_type"
_CLEAN_KEY = """greatest(user_id, 0) AS user_id, coalesce(session_id, 'unknown') AS session_id,
                coalesce(event_type, 'unknown') AS event_type"""


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events with exact duplicates removed."""
    return dedup.distinct_rows(tables.view_events(spark, data_dir))


DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM view_events"


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicated events in the export with their occurrence counts."""
    return dedup.duplicate_rows(tables.view_events(spark, data_dir))


DUPLICATE_ROWS_SQL = (
    "SELECT *, count(*) AS copies FROM view_events GROUP BY ALL HAVING copies > 1"
)


def keep_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest raw event per user, device and title."""
    views = with_event_time(tables.view_events(spark, data_dir))
    return dedup.keep_earliest(views, VIEW_KEY, "event_time")


KEEP_EARLIEST_SQL = f"""
SELECT * EXCLUDE (start_watching) FROM {sql.EVENTS}
QUALIFY row_number() OVER (PARTITION BY {sql.KEY_COLUMN_LIST} ORDER BY event_time, {_OTHER_COLUMNS}) = 1
"""


def keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw event per user, device and title."""
    views = with_event_time(tables.view_events(spark, data_dir))
    return dedup.keep_latest(views, VIEW_KEY, "event_time")


KEEP_LATEST_SQL = (
    f"SELECT * EXCLUDE (start_watching) FROM {sql.latest(sql.EVENTS, _OTHER_COLUMNS)}"
)


def rank_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank feed rows per user, device and title, latest first, keeping all columns."""
    return dedup.rank_events(tables.view_feed(spark, data_dir), VIEW_KEY, "event_time")


_NEWEST_FIRST = sql.render_per_column(
    "@ DESC NULLS FIRST", ["event_time", *_OTHER_COLUMNS.split(", "), "received_at"]
)
RANK_EVENTS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY {sql.KEY_COLUMN_LIST} ORDER BY {_NEWEST_FIRST}) AS row_num
FROM view_feed
"""


def rank_views_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank event timestamps per user, device and title, latest first."""
    views = with_event_time(tables.view_events(spark, data_dir)).select(
        *VIEW_KEY, "event_time"
    )
    return dedup.rank_events(views, VIEW_KEY, "event_time")


RANK_VIEWS_PER_KEY_SQL = f"""
SELECT {sql.KEY_COLUMN_LIST}, event_time,
       row_number() OVER (PARTITION BY {sql.KEY_COLUMN_LIST} ORDER BY event_time DESC NULLS FIRST) AS row_num
FROM {sql.EVENTS}
"""


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign events deterministic surrogate keys starting at 1, ordered by all columns."""
    return numbering.surrogate_key(tables.view_events(spark, data_dir), VIEW_COLUMNS)


SURROGATE_KEY_SQL = f"SELECT row_number() OVER (ORDER BY {sql.VIEW_COLUMN_LIST}) AS id, * FROM view_events"


def dedup_effect_on_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare user counts per province when keeping all, earliest or latest views."""
    return audits.compare_dedup_strategies(tables.view_events(spark, data_dir))


DEDUP_EFFECT_ON_AUDIENCE_SQL = f"""
SELECT province, count(DISTINCT user_id) AS users_all,
       count(DISTINCT user_id) FILTER (from_start = 1) AS users_earliest,
       count(DISTINCT user_id) FILTER (from_end = 1) AS users_latest
FROM (
    SELECT *,
           row_number() OVER (
               same_key ORDER BY event_time NULLS LAST, content_type, device_type, province
           ) AS from_start,
           row_number() OVER (
               same_key ORDER BY event_time DESC NULLS FIRST, content_type, device_type, province
           ) AS from_end
    FROM {sql.CLEAN_EVENTS} WINDOW same_key AS (PARTITION BY {sql.KEY_COLUMN_LIST})
)
GROUP BY province
"""


def merged_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key collisions where cleaning makes unrelated views look like duplicates."""
    return audits.find_key_collisions(tables.view_events(spark, data_dir))


MERGED_KEY_AUDIT_SQL = f"""
SELECT {_CLEAN_KEY}, count(DISTINCT ({sql.KEY_COLUMN_LIST})) AS raw_keys, count(*) AS row_count
FROM view_events GROUP BY 1, 2, 3 HAVING raw_keys > 1
"""


def ambiguous_latest_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys where different views tie for the latest event time."""
    return audits.ambiguous_latest_views(tables.view_events(spark, data_dir))


AMBIGUOUS_LATEST_VIEWS_SQL = f"""
SELECT {sql.KEY_COLUMN_LIST}, event_time, count(*) AS tied_rows, count(DISTINCT ({_OTHER_COLUMNS})) AS variants
FROM (
    SELECT * FROM (SELECT * REPLACE ({_CLEAN_KEY}) FROM {sql.EVENTS})
    QUALIFY rank() OVER (PARTITION BY {sql.KEY_COLUMN_LIST} ORDER BY event_time DESC NULLS FIRST) = 1
)
GROUP BY ALL HAVING variants > 1
"""
