"""Exact and approximate distinct user counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from viewlytics.analytics import audience, estimates
from viewlytics.operators import summaries
from viewlytics.operators.views import clean_views, latest_views
from viewlytics.queries import sql
from viewlytics.scratch import create_scratch_dir
from viewlytics.sources import tables


def users_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per province, based on the latest views."""
    return audience.latest_users_by_province(tables.view_events(spark, data_dir))


USERS_BY_PROVINCE_SQL = f"""
SELECT province, count(DISTINCT user_id) AS user_count FROM {sql.LATEST_EVENTS} GROUP BY ALL
"""


def users_by_content_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per content type, based on the latest views."""
    latest = latest_views(
        clean_views(tables.view_events(spark, data_dir)), ["content_type"]
    )
    return summaries.users_by_content_type(latest)


USERS_BY_CONTENT_TYPE_SQL = f"""
SELECT content_type, count(DISTINCT user_id) AS user_count FROM {sql.LATEST_EVENTS} GROUP BY ALL
"""


def audience_place_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up distinct user counts by city, province and overall, based on the latest views."""
    return audience.rollup_by_location(tables.view_events(spark, data_dir))


AUDIENCE_PLACE_SUBTOTALS_SQL = f"""
SELECT CASE WHEN province IS NULL THEN 'all' WHEN city IS NULL THEN 'province' ELSE 'city' END
           AS grain,
       province, city, count(DISTINCT user_id) AS user_count, count(*) AS kept_rows
FROM {sql.LATEST_EVENTS} GROUP BY ROLLUP (province, city) HAVING count(*) > 0
"""


def audience_cross_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of users, views and play time by province, content type and device type."""
    return audience.build_audience_cube(tables.view_events(spark, data_dir))


AUDIENCE_CROSS_TOTALS_SQL = f"""
SELECT province, content_type, device_type, count(DISTINCT user_id) AS user_count,
       count(*) AS view_count, sum(play_time_ms)::BIGINT AS total_play_ms
FROM {sql.with_location(sql.fill_defaults(sql.DISTINCT_EVENTS))}
GROUP BY CUBE (province, content_type, device_type) HAVING count(*) > 0
"""


def content_type_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the audience overlap (Jaccard similarity) between pairs of content types."""
    return audience.content_type_overlap(tables.view_events(spark, data_dir))


CONTENT_TYPE_OVERLAP_SQL = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY content_type) AS users
    FROM (SELECT DISTINCT user_id, content_type FROM view_events WHERE user_id > 0)
)
SELECT a.content_type AS type_a, b.content_type AS type_b, a.users AS users_a, b.users AS users_b,
       count(*) AS shared_users, count(*) / (a.users + b.users - count(*)) AS overlap_share
FROM members a JOIN members b ON a.user_id = b.user_id AND a.content_type < b.content_type
GROUP BY 1, 2, 3, 4
"""


def top_titles_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles in each province by distinct user count."""
    return audience.top_titles_by_province(tables.view_events(spark, data_dir))


TOP_TITLES_BY_PROVINCE_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY province ORDER BY user_count DESC, event_type)::INTEGER
              AS title_rank
FROM (
    SELECT province, event_type, count(DISTINCT user_id) AS user_count
    FROM {sql.with_location(sql.fill_defaults("view_events WHERE event_type IS NOT NULL"))} GROUP BY ALL
)
QUALIFY title_rank <= 10
"""


def approx_users_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct user count per title."""
    return estimates.approx_users_by_title(tables.view_events(spark, data_dir))


def mergeable_monthly_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a distinct-user sketch per province and day, then merge them by month and overall."""
    target = create_scratch_dir(spark, "daily-audience")
    estimates.add_to_daily_audience(tables.view_events(spark, data_dir), target)
    return estimates.monthly_audience(spark, target)


def approx_play_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of play time per content type and device type."""
    return estimates.play_time_quantiles(tables.view_events(spark, data_dir))


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts, devices and titles that appear in at least 1% of events."""
    events = tables.view_events(spark, data_dir)
    return estimates.heavy_hitters(events, ["user_id", "session_id", "event_type"])


def user_panel_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all events for a deterministic 10% sample of users and return row counts per user."""
    target = create_scratch_dir(spark, "panel")
    panel = estimates.store_user_panel(tables.view_events(spark, data_dir), target)
    return panel.groupBy("user_id").agg(count("*").alias("row_count"))
