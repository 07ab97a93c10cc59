"""Roll back one day's delivery from the history and latest views tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from viewlytics.functions.times import to_calendar_date
from viewlytics.operators.views import fill_view_defaults, latest_views
from viewlytics.plans.incremental import LATEST_VIEWS, VIEW_VALUES
from viewlytics.schema import VIEW_KEY
from viewlytics.scratch import lookup_side
from viewlytics.sinks.store import TableStore

DELIVERED_VIEWS = "delivered_views"


def store_deliveries(feed: DataFrame, target: str) -> DataFrame:
    """Write the full feed history, tagged by delivery date, and the latest views derived from it.

    Nulls are filled with defaults. Returns the stored latest views table.
    """
    rows = fill_view_defaults(feed).withColumn(
        "delivery_day", to_calendar_date("received_at")
    )
    with TableStore(feed.sparkSession, target).commit() as commit:
        history = commit.replace(DELIVERED_VIEWS, rows)
        return commit.replace(LATEST_VIEWS, latest_views(history, VIEW_VALUES))


def withdraw_delivery(spark: SparkSession, target: str, day: date) -> bool:
    """Roll back the delivery for ``day`` from both tables, as if it had never been loaded.

    Only the affected keys are recomputed and upserted; the history table just gets a tombstone
    for that day. Both tables are updated in one commit. Returns ``True`` if rows were rolled back,
    or ``False`` without making changes if the day has no remaining rows.
    """
    store = TableStore(spark, target)
    is_rollback_day = col("delivery_day").eqNullSafe(day)
    if store.read(DELIVERED_VIEWS).filter(is_rollback_day).isEmpty():
        return False
    with store.commit() as commit:
        history = commit.read(DELIVERED_VIEWS)
        affected_keys = lookup_side(
            history.filter(is_rollback_day).select(*VIEW_KEY).distinct()
        )
        remaining_views = history.filter(~is_rollback_day).join(
            affected_keys, list(VIEW_KEY), "semi"
        )
        updates = affected_keys.join(
            latest_views(remaining_views, VIEW_VALUES), list(VIEW_KEY), "left"
        )
        # Null play times were filled on load, so a null here means the key has no remaining views.
        commit.upsert(
            LATEST_VIEWS, updates, VIEW_KEY, removed=col("play_time_ms").isNull()
        )
        tombstone = history.filter(is_rollback_day).limit(1)
        commit.upsert(DELIVERED_VIEWS, tombstone, ["delivery_day"], removed=lit(True))
    return True


def compare_latest_views(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each key in ``before`` as ``kept``, ``reverted`` or ``removed``, with its new values."""
    values = struct("event_time", *VIEW_VALUES)
    old = before.select(*VIEW_KEY, values.alias("old"))
    new = after.select(*VIEW_KEY, values.alias("new"))
    outcome = when(isnull("new"), "removed").when(col("new") == col("old"), "kept")
    return old.join(new, list(VIEW_KEY), "left").select(
        *VIEW_KEY, "new.*", outcome.otherwise("reverted").alias("outcome")
    )
