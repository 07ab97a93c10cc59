"""Streaming jobs that incrementally update summary tables from the live feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from viewlytics.functions.times import hour_start
from viewlytics.operators.quality import count_null_cells
from viewlytics.operators.views import fill_view_defaults
from viewlytics.plans.incremental import USERS_BY_PROVINCE, apply_to_province_summary
from viewlytics.schema import FEED_VIEW_COLUMNS, MAX_USER_ID
from viewlytics.sinks.store import Commit
from viewlytics.streaming.ingest import process_deduplicated_stream, is_early, is_late
from viewlytics.streaming.runtime import Stream

HOURLY_AUDIENCE_TABLE = "hourly_audience"
HOURLY_QUALITY_TABLE = "hourly_quality"


def report_users_by_province(stream: Stream) -> list[StreamingQuery]:
    """Maintain exact counts in ``users_by_province``, based on each user's latest view.

    A count decreases when users move to another province. Late rows are always accepted, and
    neither arrival order nor duplicates affect the result.
    """
    return [
        stream.apply_batches(
            USERS_BY_PROVINCE, stream.feed(), apply_to_province_summary
        )
    ]


def report_hourly_audience(stream: Stream) -> list[StreamingQuery]:
    """Maintain ``hourly_audience``: views, exact user counts and play time by hour and content type.

    Hours are based on event time, duplicates count once, and rows that are not on time go to
    ``set_aside``. A user is counted when first seen in an hour and type. This keeps one small state
    row per user instead of one growing set per hour, so a skewed hour is spread across all tasks.
    """
    return [
        process_deduplicated_stream(
            stream,
            HOURLY_AUDIENCE_TABLE,
            _expand_to_view_and_user_rows,
            _upsert_hourly_audience,
        )
    ]


def _expand_to_view_and_user_rows(views: DataFrame) -> DataFrame:
    """Explode each view into two rows: one with the ``view`` struct and a user row without it."""
    filled_df = fill_view_defaults(views.withColumn("view", struct(*FEED_VIEW_COLUMNS)))
    view_or_user = explode(array("view", lit(None))).alias("view")
    group_columns = [hour_start("event_time").alias("hour_start"), "content_type"]
    return filled_df.select("hour", *group_columns, "user_id", view_or_user)


def _upsert_hourly_audience(commit: Commit, sightings: DataFrame) -> None:
    keys = ["hour_start", "content_type"]
    increments = {
        "view_count": col("view").isNotNull().cast("long"),
        "user_count": col("view").isNull().cast("long"),
        "total_play_ms": greatest("view.play_time_ms", lit(0)),
    }
    increments_df = sightings.withColumns(increments).select(*keys, *increments)
    changed_hours = (
        increments_df.withColumn("changed", lit(True))
        .unionByName(
            commit.read_or_empty(HOURLY_AUDIENCE_TABLE, increments_df),
            allowMissingColumns=True,
        )
        .groupBy(*keys)
        .agg(
            *[F.sum(name).alias(name) for name in increments],
            bool_or("changed").alias("changed")
        )
        .filter("changed")
    )
    commit.upsert(HOURLY_AUDIENCE_TABLE, changed_hours.drop("changed"), keys)


def report_hourly_quality(stream: Stream) -> list[StreamingQuery]:
    """Maintain data quality metrics per arrival hour in ``hourly_quality``.

    All rows are included, even duplicates. Alongside ``row_count``, the metrics count missing cells
    and timestamps, out-of-range IDs, negative play times, and late or early rows.
    """
    hourly_metrics = (
        stream.feed()
        .groupBy(hour_start("received_at").alias("hour_start"))
        .agg(
            count("*").alias("row_count"),
            F.sum(count_null_cells(FEED_VIEW_COLUMNS)).alias("missing_cells"),
            count_if(col("event_time").isNull()).alias("missing_times"),
            count_if(~col("user_id").between(0, MAX_USER_ID)).alias("ids_out_of_range"),
            count_if(col("play_time_ms") < 0).alias("negative_play_times"),
            count_if(is_late()).alias("late_rows"),
            count_if(is_early()).alias("early_rows"),
        )
    )
    return [stream.upsert_into(HOURLY_QUALITY_TABLE, hourly_metrics, ["hour_start"])]
