"""Viewing behaviour queries: engagement, retention, sessions, concurrency and households."""

from pyspark.sql import DataFrame, SparkSession

from viewlytics.analytics import accounts, concurrency, engagement, episodes
from viewlytics.queries import sql
from viewlytics.sources import tables

_VALID_PLAY_TIME = "play_time_ms BETWEEN 1 AND 86400000"


def first_and_latest_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first and latest timestamps, view count and play time per user, device and title."""
    return engagement.first_and_latest_views(tables.view_events(spark, data_dir))


FIRST_AND_LATEST_VIEW_SQL = f"""
SELECT {sql.KEY_COLUMN_LIST}, min(event_time) AS first_time, max(event_time) AS latest_time,
       count(*) AS view_count, sum(play_time_ms)::BIGINT AS total_play_ms
FROM {sql.fill_defaults(sql.DISTINCT_EVENTS)} GROUP BY ALL
"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of daily, 7-day and 28-day active users, and of new users."""
    return engagement.rolling_active_users(tables.view_events(spark, data_dir))


ROLLING_ACTIVE_USERS_SQL = f"""
WITH visits AS (
    SELECT DISTINCT user_id, event_time::DATE AS visit_day,
           min(event_time::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM {sql.ACCOUNT_VIEWS}
)
SELECT view_day,
       count(DISTINCT user_id) FILTER (visit_day = view_day) AS users_1d,
       count(DISTINCT user_id) FILTER (visit_day > view_day - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d,
       count(DISTINCT user_id) FILTER (first_day = view_day) AS new_users
FROM (SELECT DISTINCT visit_day AS view_day FROM visits)
JOIN visits ON visit_day BETWEEN view_day - 27 AND view_day
GROUP BY view_day
"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-by-week user retention for each weekly cohort."""
    return engagement.weekly_retention(tables.view_events(spark, data_dir))


WEEKLY_RETENTION_SQL = f"""
WITH visits AS (
    SELECT DISTINCT user_id, date_trunc('week', event_time)::DATE AS visit_week,
           min(visit_week) OVER (PARTITION BY user_id) AS cohort_week
    FROM {sql.ACCOUNT_VIEWS}
), cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM visits GROUP BY ALL)
SELECT cohort_week, ((visit_week - cohort_week) // 7)::INTEGER AS weeks_later, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention
FROM visits JOIN cohorts USING (cohort_week) GROUP BY 1, 2, 3
"""


def user_viewing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate viewing metrics into one row per user."""
    return engagement.user_profiles(tables.view_events(spark, data_dir))


USER_VIEWING_PROFILE_SQL = f"""
SELECT user_id, count(*) AS view_count, sum(greatest(play_time_ms, 0))::BIGINT AS total_play_ms,
       count(DISTINCT event_type) AS title_count, count(DISTINCT session_id) AS device_count,
       min(event_time) AS first_time, max(event_time) AS last_time,
       count(DISTINCT event_time::DATE) AS active_days,
       first(content_type ORDER BY type_views DESC, content_type) AS main_content_type
FROM (
    SELECT *, count(content_type) OVER (PARTITION BY user_id, content_type) AS type_views
    FROM {sql.DISTINCT_EVENTS} WHERE user_id > 0
)
GROUP BY user_id
"""


def viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize views per user and device with a 30-minute inactivity timeout."""
    return engagement.viewing_sessions(tables.view_events(spark, data_dir))


VIEWING_SESSIONS_SQL = f"""
WITH spans AS (
    SELECT user_id, session_id, event_time,
           CASE WHEN {_VALID_PLAY_TIME} THEN play_time_ms ELSE 0 END AS played,
           event_time + to_milliseconds(played) AS ends_at
    FROM {sql.DISTINCT_EVENTS}
    WHERE user_id > 0 AND session_id IS NOT NULL AND event_time IS NOT NULL
), marked AS (
    SELECT *, event_time - INTERVAL 30 MINUTES > max(ends_at) OVER (
        PARTITION BY user_id, session_id ORDER BY event_time
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
    ) AS after_gap
    FROM spans
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (
        PARTITION BY user_id, session_id ORDER BY event_time
    ) AS gaps_before
    FROM marked
)
SELECT user_id, session_id, min(event_time) AS session_start, max(ends_at) AS session_end,
       count(*) AS view_count, sum(played)::BIGINT AS total_play_ms
FROM numbered GROUP BY user_id, session_id, gaps_before
"""


def user_province_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's province history as SCD Type 2 validity intervals."""
    return engagement.province_history(tables.view_events(spark, data_dir))


USER_PROVINCE_HISTORY_SQL = f"""
WITH places AS (
    SELECT user_id, event_time AS valid_from, min({sql.title_case("province")}) AS place
    FROM {sql.ACCOUNT_VIEWS} WHERE province IS NOT NULL GROUP BY ALL
), moves AS (
    SELECT * FROM places
    QUALIFY place IS DISTINCT FROM lag(place) OVER (PARTITION BY user_id ORDER BY valid_from)
)
SELECT user_id, valid_from, place AS province,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to
FROM moves
"""


def peak_concurrent_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily peak concurrent views per content type."""
    return concurrency.peak_concurrent_views(tables.view_events(spark, data_dir))


PEAK_CONCURRENT_VIEWS_SQL = f"""
WITH spans AS (
    SELECT coalesce(content_type, 'unknown') AS kind, event_time,
           event_time + to_milliseconds(play_time_ms) AS ends_at
    FROM {sql.DISTINCT_EVENTS} WHERE {_VALID_PLAY_TIME} AND event_time IS NOT NULL
), levels AS (
    SELECT *, sum(step) OVER (PARTITION BY kind ORDER BY instant)::BIGINT AS running
    FROM (
        SELECT kind, event_time AS instant, 1 AS step FROM spans
        UNION ALL SELECT kind, ends_at, -1 FROM spans
    )
)
SELECT kind AS content_type, instant::DATE AS view_day, max(running) AS peak_views,
       first(instant ORDER BY running DESC, instant) AS peak_time
FROM levels WHERE step = 1 GROUP BY ALL
"""


def simultaneous_device_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with concurrent playback on multiple devices."""
    return concurrency.simultaneous_devices(tables.view_events(spark, data_dir))


SIMULTANEOUS_DEVICE_USE_SQL = f"""
WITH spans AS (
    SELECT user_id, session_id, event_time, event_time + to_milliseconds(play_time_ms) AS ends_at
    FROM {sql.ACCOUNT_VIEWS} WHERE {_VALID_PLAY_TIME} AND {sql.IS_KNOWN_DEVICE}
), levels AS (
    SELECT user_id, instant, count(DISTINCT session_id) AS devices
    FROM (SELECT DISTINCT user_id, event_time AS instant FROM spans) JOIN spans USING (user_id)
    WHERE event_time <= instant AND instant < ends_at GROUP BY ALL
)
SELECT user_id, max(devices) AS peak_devices,
       first(instant ORDER BY devices DESC, instant) AS peak_time
FROM levels WHERE devices > 1 GROUP BY user_id
"""


def missing_user_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing user ids from the last known user of each device."""
    return accounts.backfill_missing_users(tables.view_events(spark, data_dir))


MISSING_USER_BACKFILL_SQL = f"""
WITH seen AS (SELECT * FROM {sql.EVENTS} WHERE event_time IS NOT NULL AND {sql.IS_KNOWN_DEVICE})
SELECT gaps.*, filled_user_id, seen_at
FROM (
    SELECT session_id, event_time, count(*) AS row_count
    FROM seen WHERE user_id IS NULL GROUP BY ALL
) gaps
ASOF LEFT JOIN (
    SELECT session_id, event_time AS seen_at, min(user_id) AS filled_user_id
    FROM seen WHERE user_id > 0 GROUP BY ALL
) known ON gaps.session_id = known.session_id AND event_time >= seen_at
"""


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into households: connected components linked by shared devices."""
    return accounts.cluster_linked_accounts(tables.view_events(spark, data_dir))


LINKED_ACCOUNTS_SQL = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT user_id, session_id FROM view_events WHERE user_id > 0 AND {sql.IS_KNOWN_DEVICE}
), reach (user_id, other) AS (
    SELECT DISTINCT user_id, user_id FROM view_events WHERE user_id > 0
    UNION
    SELECT reach.user_id, b.user_id
    FROM reach JOIN uses a ON a.user_id = reach.other JOIN uses b ON b.session_id = a.session_id
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY user_id
"""


def households_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct households and accounts per province."""
    return accounts.households_by_province(tables.view_events(spark, data_dir))


HOUSEHOLDS_BY_PROVINCE_SQL = f"""
SELECT province, count(DISTINCT user_id) AS user_count, count(DISTINCT group_id) AS household_count
FROM {sql.CLEAN_EVENTS} JOIN ({LINKED_ACCOUNTS_SQL}) USING (user_id) GROUP BY province
"""


def episode_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a funnel per series of viewers who watch episodes in order, starting from the first."""
    return episodes.episode_funnel(tables.view_events(spark, data_dir))


_EPISODE_PATTERN = "(?s)(.+) Ep ([1-9][0-9]{0,8})"
EPISODE_FUNNEL_SQL = f"""
WITH RECURSIVE views AS MATERIALIZED (
    SELECT DISTINCT user_id, event_time, regexp_extract(event_type, '{_EPISODE_PATTERN}$', 1) AS series,
           regexp_extract(event_type, '{_EPISODE_PATTERN}$', 2)::INTEGER AS episode
    FROM {sql.ACCOUNT_VIEWS} WHERE regexp_full_match(event_type, '{_EPISODE_PATTERN}')
), reached AS (
    SELECT * FROM views WHERE episode = 1
    UNION
    SELECT views.* FROM reached JOIN views
    ON views.user_id = reached.user_id AND views.series = reached.series
       AND views.episode = reached.episode + 1 AND views.event_time >= reached.event_time
), counts AS (
    SELECT series, episode, count(DISTINCT user_id) AS user_count,
           count(DISTINCT user_id) FILTER (in_order) AS reached_users
    FROM (SELECT *, false AS in_order FROM views UNION ALL SELECT *, true FROM reached)
    GROUP BY ALL
)
SELECT *, reached_users / max(user_count) FILTER (episode = 1) OVER (PARTITION BY series)
          AS reached_share
FROM counts
"""
