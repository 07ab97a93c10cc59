"""Incrementally loaded history tables: one ordered by arrival, one partitioned by view date."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit

from viewlytics.filesystem import Folder
from viewlytics.functions.times import to_calendar_date
from viewlytics.operators.joins import join_null_safe
from viewlytics.operators.numbering import assign_ids
from viewlytics.operators.views import filter_timed_views
from viewlytics.schema import FEED_VIEW_COLUMNS, VIEW_KEY
from viewlytics.scratch import materialize, observe_metrics
from viewlytics.sinks.store import Commit, TableStore

log = logging.getLogger(__name__)

HISTORY = "history"
DELIVERIES = "deliveries"

_DAY_HISTORY_SCHEMA = "user_id long, session_id string, event_type string, event_time timestamp_ntz, view_day date"


def load_open_deliveries(
    feed: DataFrame, target: str, up_to: date | None = None, days_per_commit: int = 7
) -> list[date]:
    """Append all pending daily deliveries to the ``history`` table.

    A delivery is one day of ``received_at``, and ``up_to`` is the last day to load. Rows without a
    timestamp are dropped, and each delivery is deduplicated. IDs continue the existing sequence
    without gaps, in delivery order.

    The ``deliveries`` table tracks completed loads and is updated in the same commit as the
    history, so an interrupted run can safely be retried. A backlog is processed in batches of
    ``days_per_commit`` days. Returns the days that were loaded.
    """
    store = TableStore(feed.sparkSession, target)
    eligible_df = _filter_received_between(feed, None, up_to).withColumn(
        "delivery_day", to_calendar_date("received_at")
    )
    days_df = eligible_df.select("delivery_day").distinct()
    loaded_df = store.snapshot().read_or_empty(DELIVERIES, days_df)
    pending_days = sorted(
        day for (day,) in days_df.join(loaded_df, "delivery_day", "anti").collect()
    )
    batches = [list(batch) for batch in batched(pending_days, days_per_commit)]
    if not batches and not store.snapshot().has(DELIVERIES):
        with store.commit() as commit:
            _append_deliveries(commit, eligible_df.limit(0))
    for batch in batches:
        batch_df = _filter_received_between(eligible_df, batch[0], batch[-1]).filter(
            col("delivery_day").isin(batch)
        )
        with store.commit() as commit:
            _append_deliveries(commit, batch_df)
        log.info("loaded the deliveries of %s to %s", batch[0], batch[-1])
    return pending_days


def _filter_received_between(
    feed: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Filter to an inclusive date range, using the raw column to allow predicate pushdown."""
    if start is not None:
        feed = feed.filter(col("received_at") >= lit(start).cast("timestamp_ntz"))
    if end is not None:
        feed = feed.filter(
            col("received_at") < lit(end).cast("timestamp_ntz") + timedelta(1)
        )
    return feed


def _append_deliveries(commit: Commit, batch_df: DataFrame) -> None:
    last_id = commit.notes.get("last_id", 0)
    views = (
        filter_timed_views(batch_df)
        .select(*FEED_VIEW_COLUMNS, "delivery_day")
        .distinct()
    )
    numbered_df = assign_ids(views, first=last_id + 1, batch=["delivery_day"])
    observed_df, observation = observe_metrics(numbered_df, rows=count("*"))
    commit.append(HISTORY, observed_df)
    commit.append(
        DELIVERIES,
        batch_df.groupBy("delivery_day").agg(count("*").alias("rows_received")),
    )
    commit.notes["last_id"] = last_id + observation.get["rows"]


def delivery_report(spark: SparkSession, target: str) -> DataFrame:
    """Return the received and stored row counts and the ID range of each loaded delivery."""
    snapshot = TableStore(spark, target).snapshot()
    stats_df = (
        snapshot.read(HISTORY)
        .groupBy("delivery_day")
        .agg(
            count("*").alias("rows_stored"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )
    return (
        snapshot.read(DELIVERIES)
        .join(stats_df, "delivery_day", "left")
        .fillna(0, ["rows_stored"])
    )


def read_day_history(
    spark: SparkSession, path: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Read the history written by :func:`merge_by_day`, optionally only the ``days`` partitions."""
    history_df = spark.read.schema(_DAY_HISTORY_SCHEMA).parquet(path)
    return (
        history_df
        if days is None
        else history_df.filter(col("view_day").isin(list(days)))
    )


def merge_by_day(events: DataFrame, path: str) -> DataFrame:
    """Insert new views, including late arrivals, into a history partitioned by ``view_day``.

    Only partitions for the days in ``events`` are read, and new rows go into new files, leaving
    existing files unchanged. The merge is idempotent, and rerunning completes an interrupted
    merge. Returns ``rows_added`` for each day with new rows.
    """
    spark = events.sparkSession
    views = filter_timed_views(events).select(*VIEW_KEY, "event_time").distinct()
    dated_df = views.withColumn("view_day", to_calendar_date("event_time"))
    if any(name.startswith("view_day=") for name in Folder(spark, path).names()):
        observed_df, observation = observe_metrics(
            dated_df, days=collect_set("view_day")
        )
        incoming_df = materialize(observed_df)
        existing_df = read_day_history(spark, path, observation.get["days"])
        new_df = materialize(
            join_null_safe(incoming_df, existing_df, incoming_df.columns, "anti")
        )
        _append_by_day(new_df, path)
    else:
        _append_by_day(dated_df, path)
        new_df = read_day_history(spark, path)
    return new_df.groupBy("view_day").agg(count("*").alias("rows_added"))


def _append_by_day(views: DataFrame, path: str) -> None:
    """Append by ``view_day``, rebalancing small days into one file and large ones across tasks."""
    views.hint("rebalance", "view_day").write.partitionBy("view_day").mode(
        "append"
    ).parquet(path)
