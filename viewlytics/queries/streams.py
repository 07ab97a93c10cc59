"""Streaming jobs replayed over stored data, stopping and restarting between input batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from viewlytics.plans.incremental import LATEST_VIEWS, USERS_BY_PROVINCE
from viewlytics.plans.loads import FACT
from viewlytics.queries import sql
from viewlytics.schema import FEED, FEED_VIEW_COLUMNS
from viewlytics.scratch import create_scratch_dir
from viewlytics.session import create_empty_df
from viewlytics.sources import tables
from viewlytics.streaming import ingest, reports, tracking
from viewlytics.streaming.replay import Job, replay_export, replay_feed
from viewlytics.streaming.runtime import Stream

_CLEAN_FEED = sql.with_location(sql.fill_defaults("view_feed"))


def _replay_view_feed(spark: SparkSession, data_dir: str, job: Job) -> Stream:
    return replay_feed(
        tables.view_feed(spark, data_dir), job, create_scratch_dir(spark, "stream")
    )


def stream_tolerant_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest malformed files as they arrive, appending each parseable record exactly once."""
    lines_df = tables.damaged_lines(spark, data_dir)
    target_dir = create_scratch_dir(spark, "stream")
    snapshot = replay_export(
        lines_df, ingest.ingest_damaged_files, target_dir
    ).store.snapshot()
    # The table does not exist until the first file is ingested.
    return snapshot.read_or_empty(
        FACT, create_empty_df(spark, FEED).drop("received_at")
    )


STREAM_TOLERANT_INGEST_SQL = f"""
SELECT {", ".join(FEED_VIEW_COLUMNS)} FROM {sql.coerce_types(sql.DAMAGED_RECORDS)}
"""


def stream_latest_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain the latest view per user, device and title from the feed."""
    return _replay_view_feed(spark, data_dir, tracking.track_latest_views).store.read(
        LATEST_VIEWS
    )


_VALUE_COLUMNS = "content_type, device_type, location, play_time_ms"
STREAM_LATEST_VIEW_SQL = f"""
SELECT {sql.KEY_COLUMN_LIST}, event_time, {_VALUE_COLUMNS} FROM {sql.latest(_CLEAN_FEED, _VALUE_COLUMNS)}
"""


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's on-time views with duplicates removed."""
    return _replay_view_feed(spark, data_dir, ingest.drop_repeats).store.read(FACT)


STREAM_DROP_REPEATS_SQL = f"""
SELECT DISTINCT * EXCLUDE (received_at) FROM view_feed WHERE {sql.IS_ON_TIME}
"""


def stream_users_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count distinct users per province over the feed's latest views."""
    return _replay_view_feed(
        spark, data_dir, reports.report_users_by_province
    ).store.read(USERS_BY_PROVINCE)


STREAM_USERS_BY_PROVINCE_SQL = f"""
SELECT province, count(DISTINCT user_id) AS user_count
FROM {sql.latest(_CLEAN_FEED, "content_type, device_type, province")} GROUP BY ALL
"""


def stream_hourly_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views, users and play time by hour and content type, allowing rows up to a day late."""
    stream = _replay_view_feed(spark, data_dir, reports.report_hourly_audience)
    return stream.store.read(reports.HOURLY_AUDIENCE_TABLE)


STREAM_HOURLY_AUDIENCE_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour_start, content_type, count(*) AS view_count,
       count(DISTINCT user_id) AS user_count, sum(play_time_ms)::BIGINT AS total_play_ms
FROM {sql.fill_defaults(f"({STREAM_DROP_REPEATS_SQL})")} GROUP BY ALL
"""


def stream_viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the feed by user and device, including sessions that are still open."""
    return _replay_view_feed(spark, data_dir, tracking.track_sessions).store.read(
        tracking.SESSIONS_TABLE
    )


STREAM_VIEWING_SESSIONS_SQL = f"""
WITH starts AS (
    SELECT DISTINCT user_id, session_id, event_time FROM view_feed
    WHERE {sql.IS_ON_TIME} AND user_id > 0 AND session_id IS NOT NULL
), marked AS (
    SELECT *, event_time - INTERVAL 30 MINUTES > lag(event_time) OVER (
        PARTITION BY user_id, session_id ORDER BY event_time
    ) AS after_gap
    FROM starts
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (
        PARTITION BY user_id, session_id ORDER BY event_time
    ) AS gaps_before
    FROM marked
)
SELECT user_id, session_id, min(event_time) AS session_start, max(event_time) AS last_start,
       count(*) AS start_count
FROM numbered GROUP BY user_id, session_id, gaps_before
"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for the feed by arrival hour."""
    stream = _replay_view_feed(spark, data_dir, reports.report_hourly_quality)
    return stream.store.read(reports.HOURLY_QUALITY_TABLE)


STREAM_QUALITY_MONITOR_SQL = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS row_count,
       {sql.render_per_column("count(*) - count(@)", FEED_VIEW_COLUMNS, " + ")} AS missing_cells,
       count(*) - count(event_time) AS missing_times,
       count(*) FILTER (user_id NOT BETWEEN 0 AND 1200000000) AS ids_out_of_range,
       count(*) FILTER (play_time_ms < 0) AS negative_play_times,
       count(*) FILTER (received_at > event_time + INTERVAL 24 HOURS) AS late_rows,
       count(*) FILTER (received_at < event_time) AS early_rows
FROM view_feed GROUP BY ALL
"""


def stream_new_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first view of each user who appears in the feed but not in the export."""
    job = partial(
        tracking.track_new_viewers, history=tables.view_events(spark, data_dir)
    )
    return _replay_view_feed(spark, data_dir, job).store.read(
        tracking.NEW_VIEWERS_TABLE
    )


STREAM_NEW_VIEWERS_SQL = """
SELECT user_id, event_time AS first_time, coalesce(event_type, 'unknown') AS first_title
FROM view_feed ANTI JOIN view_events USING (user_id)
WHERE user_id > 0 AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY first_time, first_title) = 1
"""
