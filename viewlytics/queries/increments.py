"""Queries for incrementally updating stored tables from the feed."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_add, lit

from viewlytics.functions.times import to_calendar_date
from viewlytics.operators.summaries import SUMMARY_TABLES, union_summaries
from viewlytics.operators.views import with_event_time
from viewlytics.plans import erasure, history, incremental, rollback, star_schema
from viewlytics.queries import sql
from viewlytics.scratch import discard_scratch, create_scratch_dir
from viewlytics.sinks.store import TableStore, table_scan
from viewlytics.sources import tables
from viewlytics.streaming.replay import split_by_arrival

_EVENTS_AND_FEED = (
    f"(SELECT * FROM {sql.EVENTS} UNION ALL BY NAME SELECT * FROM view_feed)"
)


def daily_load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first week of daily deliveries, resume with the rest, and report on both runs."""
    feed = tables.view_feed(spark, data_dir)
    target_dir = create_scratch_dir(spark, "daily")
    end_of_first_week = feed.agg(
        date_add(to_calendar_date(F.min("received_at")), 6)
    ).first()[0]
    history.load_open_deliveries(feed, target_dir, up_to=end_of_first_week)
    history.load_open_deliveries(feed, target_dir)
    return history.delivery_report(spark, target_dir)


DAILY_LOAD_RESUME_SQL = """
WITH delivered AS (
    SELECT * EXCLUDE (received_at), received_at::DATE AS delivery_day FROM view_feed
),
days AS (
    SELECT delivery_day, count(*) AS rows_received,
           count(DISTINCT delivered) FILTER (event_time IS NOT NULL) AS rows_stored
    FROM delivered GROUP BY delivery_day
),
totals AS (SELECT *, sum(rows_stored) OVER (ORDER BY delivery_day)::BIGINT AS so_far FROM days)
SELECT delivery_day, rows_received, rows_stored,
       CASE WHEN rows_stored > 0 THEN so_far - rows_stored + 1 END AS first_id,
       CASE WHEN rows_stored > 0 THEN so_far END AS last_id
FROM totals
"""


def latest_view_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the export's latest views, upsert the feed in batches, and return the table."""
    target_dir = create_scratch_dir(spark, "upsert")
    incremental.store_latest_views(tables.view_events(spark, data_dir), target_dir)
    for batch in split_by_arrival(tables.view_feed(spark, data_dir), deliveries=2):
        incremental.merge_latest_views(batch, target_dir)
    return table_scan(spark, target_dir, incremental.LATEST_VIEWS)


_VALUE_COLUMNS = "content_type, device_type, play_time_ms"
LATEST_VIEW_UPSERT_SQL = f"""
WITH before AS (
    SELECT {sql.KEY_COLUMN_LIST}, event_time, {_VALUE_COLUMNS} FROM {sql.latest(sql.fill_defaults(sql.EVENTS), _VALUE_COLUMNS)}
), after AS (
    SELECT {sql.KEY_COLUMN_LIST}, event_time, {_VALUE_COLUMNS} FROM {sql.latest(sql.fill_defaults(_EVENTS_AND_FEED), _VALUE_COLUMNS)}
)
SELECT after.*,
       CASE WHEN before.play_time_ms IS NULL THEN 'inserted'
            WHEN before IS DISTINCT FROM after THEN 'updated' ELSE 'kept' END AS outcome
FROM after LEFT JOIN before USING ({sql.KEY_COLUMN_LIST})
"""


def summary_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare user counts per province before and after an incremental refresh from the feed."""
    target_dir = create_scratch_dir(spark, "refresh")
    before = incremental.store_province_summary(
        tables.view_events(spark, data_dir), target_dir
    )
    after = incremental.refresh_province_summary(
        tables.view_feed(spark, data_dir), target_dir
    )
    return (
        before.withColumnRenamed("user_count", "users_before")
        .join(after.withColumnRenamed("user_count", "users_after"), "province", "full")
        .fillna(0)
    )


def _users_sql(relation: str) -> str:
    latest_views = sql.latest(
        sql.with_location(sql.fill_defaults(relation)),
        "content_type, device_type, province",
    )
    return f"(SELECT province, count(DISTINCT user_id) AS users FROM {latest_views} GROUP BY province)"


SUMMARY_INCREMENTAL_REFRESH_SQL = f"""
SELECT province, coalesce(before.users, 0) AS users_before, coalesce(after.users, 0) AS users_after
FROM {_users_sql(sql.EVENTS)} before FULL JOIN {_users_sql(_EVENTS_AND_FEED)} after USING (province)
"""


def late_rows_merge_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the export partitioned by view day, merge in the feed, and report rows added per day."""
    path = f"{create_scratch_dir(spark, 'by-day')}/history"
    history.merge_by_day(tables.view_events(spark, data_dir), path)
    added_counts = history.merge_by_day(tables.view_feed(spark, data_dir), path)
    rows_added = coalesce("rows_added", lit(0))
    return (
        history.read_day_history(spark, path)
        .groupBy("view_day")
        .agg(count("*").alias("rows_after"))
        .join(added_counts, "view_day", "left")
        .select(
            "view_day",
            (col("rows_after") - rows_added).alias("rows_before"),
            rows_added.alias("rows_added"),
            "rows_after",
        )
    )


LATE_ROWS_MERGE_BY_DAY_SQL = f"""
SELECT event_time::DATE AS view_day, count(*) FILTER (in_export) AS rows_before,
       count(*) FILTER (NOT in_export) AS rows_added, count(*) AS rows_after
FROM (
    SELECT {sql.KEY_COLUMN_LIST}, event_time, bool_or(received_at IS NULL) AS in_export
    FROM {_EVENTS_AND_FEED} WHERE event_time IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
"""


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export and then the feed into a star schema, and report each dimension's members."""
    target_dir = create_scratch_dir(spark, "star")
    star_schema.add_to_star(tables.view_events(spark, data_dir), target_dir, "export")
    star_schema.add_to_star(tables.view_feed(spark, data_dir), target_dir, "feed")
    return star_schema.dimension_report(spark, target_dir)


def delivery_rollback(
    spark: SparkSession, data_dir: str, delivery_day: date = date(2024, 4, 7)
) -> DataFrame:
    """Store the feed, roll back one day's delivery, and report the outcome for each latest view."""
    target_dir = create_scratch_dir(spark, "rollback")
    before = rollback.store_deliveries(tables.view_feed(spark, data_dir), target_dir)
    rollback.withdraw_delivery(spark, target_dir, delivery_day)
    after = table_scan(spark, target_dir, incremental.LATEST_VIEWS)
    return rollback.compare_latest_views(before, after)


_OTHER_DELIVERIES = sql.fill_defaults(
    "view_feed WHERE received_at::DATE <> DATE '2024-04-07'"
)
DELIVERY_ROLLBACK_SQL = f"""
WITH before AS (
    SELECT {sql.KEY_COLUMN_LIST}, event_time, {_VALUE_COLUMNS} FROM {sql.latest(sql.fill_defaults("view_feed"), _VALUE_COLUMNS)}
), after AS (
    SELECT {sql.KEY_COLUMN_LIST}, event_time, {_VALUE_COLUMNS} FROM {sql.latest(_OTHER_DELIVERIES, _VALUE_COLUMNS)}
)
SELECT {sql.KEY_COLUMN_LIST}, after.* EXCLUDE ({sql.KEY_COLUMN_LIST}),
       CASE WHEN after.play_time_ms IS NULL THEN 'removed'
            WHEN before IS DISTINCT FROM after THEN 'reverted' ELSE 'kept' END AS outcome
FROM before LEFT JOIN after USING ({sql.KEY_COLUMN_LIST})
"""


def user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the export and feed, apply erasure requests, and compare summaries before and after."""
    target_dir = create_scratch_dir(spark, "erasure")

    def read_summaries(count_column: str) -> DataFrame:
        snapshot = TableStore(spark, target_dir).snapshot()
        summaries = union_summaries(
            {table: snapshot.read(table) for table in SUMMARY_TABLES}
        )
        return summaries.withColumnRenamed("user_count", count_column)

    feed = tables.view_feed(spark, data_dir).drop("received_at")
    events = with_event_time(tables.view_events(spark, data_dir)).unionByName(feed)
    erasure.store_audience(events, target_dir)
    before = read_summaries("users_before")
    requests = tables.erasure_requests(spark, data_dir)
    report = erasure.erase_accounts(
        requests, target_dir, purge=partial(discard_scratch, spark)
    )
    return (
        before.join(read_summaries("users_after"), ["summary", "label"], "left")
        .fillna(0)
        .withColumn("rows_erased", lit(report.rows_erased).cast("long"))
        .withColumn("rows_left", lit(report.rows_left).cast("long"))
    )


_SUMMARY_COMPARISON_TEMPLATE = """
    SELECT '@' AS summary, @ AS label, count(DISTINCT user_id) AS users_before,
           count(DISTINCT user_id) FILTER (NOT erased) AS users_after
    FROM latest GROUP BY @"""
USER_ERASURE_SQL = f"""
WITH history AS MATERIALIZED (
    SELECT *, user_id IN (SELECT user_id FROM erasure_requests WHERE user_id > 0) AS erased
    FROM {sql.with_location(sql.fill_defaults(_EVENTS_AND_FEED))}
), latest AS {sql.latest("history", "content_type, device_type, province")}
SELECT *, (SELECT count(*) FROM history WHERE erased) AS rows_erased,
       (SELECT count(*) FROM history WHERE NOT erased) AS rows_left
FROM ({sql.render_per_column(_SUMMARY_COMPARISON_TEMPLATE, ["province", "content_type"], " UNION ALL ")})
"""
