"""Incrementally update the stored latest views and their summary as deliveries arrive.

Keeping the top-ranked row per key is idempotent and independent of arrival order. These merges
therefore need no log of past deliveries: reapplying a delivery is a no-op.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, lit, row_number, struct, when

from viewlytics.operators.dedup import first_per_key, latest_first
from viewlytics.operators.views import (
    AUDIENCE_VALUES,
    clean_views,
    fill_view_defaults,
    latest_views,
    with_event_time,
)
from viewlytics.schema import VIEW_KEY
from viewlytics.scratch import (
    broadcast_if_small,
    checkpoint,
    checkpoint_with_metrics,
    lookup_side,
    weight,
)
from viewlytics.sinks.store import Commit, TableStore, replace_table

LATEST_VIEWS = "latest_views"
AUDIENCE_VIEWS = "audience_views"
PROVINCE_USERS = "province_users"
USERS_BY_PROVINCE = "users_by_province"

# Columns stored alongside a latest view's key and timestamp, in tie-breaking order.
VIEW_VALUES = ("content_type", "device_type", "play_time_ms")


def compute_upserts(
    commit: Commit,
    table: str,
    delivery: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
) -> DataFrame:
    """Return the delivery's top row per key by ``order_by``, if new or outranking the stored row.

    The ``beaten`` struct holds the replaced row, or null for a new key. Keys must not be null. The
    stored table is only filtered by the delivery's keys, so a small key set avoids shuffling it.
    """
    incoming_df = first_per_key(delivery, keys, order_by)
    row = struct(*delivery.columns)
    if not commit.has(table):
        return incoming_df.withColumn("beaten", when(lit(False), row))
    incoming_df, metrics = checkpoint_with_metrics(incoming_df, size=weight(*keys))
    incoming_keys_df = broadcast_if_small(incoming_df.select(*keys), metrics["size"])
    matched_df = commit.read_matching(table, incoming_keys_df)
    candidates_df = matched_df.select(
        *delivery.columns, lit(False).alias("_new")
    ).unionByName(incoming_df.withColumn("_new", lit(True)))
    rank_window = Window.partitionBy(*keys).orderBy(*order_by, "_new")
    ranked_df = candidates_df.withColumns(
        {"_rank": row_number().over(rank_window), "beaten": lead(row).over(rank_window)}
    )
    return ranked_df.filter(col("_new") & (col("_rank") == 1)).drop("_new", "_rank")


def store_latest_views(events: DataFrame, target: str) -> DataFrame:
    """Rebuild the ``latest_views`` table from a full export.

    Fills missing values and stores the latest view per user, device and title with ``outcome`` set
    to ``kept``, which later merges may update. Returns the stored table.
    """
    latest_df = latest_views(fill_view_defaults(with_event_time(events)), VIEW_VALUES)
    return replace_table(
        latest_df.withColumn("outcome", lit("kept")), target, LATEST_VIEWS
    )


def merge_latest_views(delivery: DataFrame, target: str) -> None:
    """Upsert a delivery into ``latest_views``, ignoring views older than the stored ones.

    ``outcome`` is a row's status since the initial load: ``inserted``, ``updated`` or ``kept``.
    """
    views = fill_view_defaults(with_event_time(delivery)).select(
        *VIEW_KEY, "event_time", *VIEW_VALUES, lit("inserted").alias("outcome")
    )
    order_by = latest_first("event_time", VIEW_VALUES)
    outcome = when(col("beaten.outcome") != "inserted", "updated").otherwise("inserted")
    with TableStore(delivery.sparkSession, target).commit() as commit:
        upserts = compute_upserts(commit, LATEST_VIEWS, views, VIEW_KEY, order_by)
        commit.upsert(
            LATEST_VIEWS,
            upserts.withColumn("outcome", outcome).drop("beaten"),
            VIEW_KEY,
        )


def store_province_summary(events: DataFrame, target: str) -> DataFrame:
    """Build ``users_by_province`` from a full export, plus the two tables needed to refresh it.

    ``audience_views`` holds the latest views, and ``province_users`` holds their count per
    province and user. Returns the stored summary.
    """
    with TableStore(events.sparkSession, target).commit() as commit:
        views = commit.replace(
            AUDIENCE_VIEWS, latest_views(clean_views(events), AUDIENCE_VALUES)
        )
        view_counts_df = views.groupBy("province", "user_id").agg(
            count("*").alias("view_count")
        )
        users = commit.replace(PROVINCE_USERS, view_counts_df)
        summary_df = users.groupBy("province").agg(count("*").alias("user_count"))
        return commit.replace(USERS_BY_PROVINCE, summary_df)


def refresh_province_summary(delivery: DataFrame, target: str) -> DataFrame:
    """Apply a delivery to the stored ``users_by_province`` and return the refreshed summary.

    The result matches a full rebuild without rereading the export.
    """
    with TableStore(delivery.sparkSession, target).commit() as commit:
        apply_to_province_summary(commit, delivery)
        return commit.read(USERS_BY_PROVINCE)


def apply_to_province_summary(commit: Commit, delivery: DataFrame) -> None:
    """Propagate a delivery through the three tables, writing only the changes to each.

    An upserted view increments the user's view count in its province and decrements it in the
    province of the view it replaced. The summary changes only when a count moves to or from zero.
    """
    views = clean_views(delivery).select(*VIEW_KEY, "event_time", *AUDIENCE_VALUES)
    order_by = latest_first("event_time", AUDIENCE_VALUES)
    upserts = checkpoint(
        compute_upserts(commit, AUDIENCE_VIEWS, views, VIEW_KEY, order_by)
    )
    commit.upsert(AUDIENCE_VIEWS, upserts.drop("beaten"), VIEW_KEY)

    increments = upserts.select("province", "user_id", lit(1).alias("change"))
    decrements = upserts.filter(col("beaten").isNotNull()).select(
        "beaten.province", "user_id", lit(-1).alias("change")
    )
    view_deltas = increments.unionByName(decrements)
    users = _apply_count_deltas(
        commit, PROVINCE_USERS, view_deltas, ["province", "user_id"], "view_count"
    )
    is_member = col("view_count") > 0
    was_member = col("view_count") > col("change")
    user_deltas = users.withColumn(
        "change", is_member.cast("int") - was_member.cast("int")
    )
    _apply_count_deltas(
        commit, USERS_BY_PROVINCE, user_deltas, ["province"], "user_count"
    )


def _apply_count_deltas(
    commit: Commit, table: str, deltas: DataFrame, keys: list[str], count_column: str
) -> DataFrame:
    """Apply the deltas in ``change`` to a count table; return each new count and its net delta."""
    net_deltas = deltas.groupBy(*keys).agg(F.sum("change").alias("change"))
    net_deltas = lookup_side(net_deltas.filter(col("change") != 0))
    updated_df = net_deltas.withColumn(count_column, col("change"))
    if commit.has(table):
        updated_df = (
            commit.read_matching(table, net_deltas.select(*keys))
            .unionByName(updated_df, allowMissingColumns=True)
            .groupBy(*keys)
            .agg(
                F.sum(count_column).alias(count_column), F.sum("change").alias("change")
            )
        )
    commit.upsert(
        table, updated_df.drop("change"), keys, removed=col(count_column) == 0
    )
    return updated_df
