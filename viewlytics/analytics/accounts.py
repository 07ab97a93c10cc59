"""Identity resolution: link accounts by shared devices and backfill missing user IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct, when

from viewlytics.operators.cleaning import title_case
from viewlytics.operators.graph import group_by_shared_link
from viewlytics.operators.skew import apply_per_key
from viewlytics.operators.timeline import with_running_aggregate
from viewlytics.operators.views import (
    fill_view_defaults,
    has_account,
    has_device,
    filter_timed_views,
)
from viewlytics.scratch import checkpoint, lookup_side


def cluster_linked_accounts(events: DataFrame) -> DataFrame:
    """Group accounts into households, the connected components of the account-device graph.

    Returns every positive ``user_id`` with ``group_id`` (the smallest ID in its group) and
    ``group_size``. An account that shares no device forms its own group, and placeholder device
    names do not link accounts.
    """
    device = when(has_device(), col("session_id")).alias("link")
    edges = events.filter(has_account()).select(col("user_id").alias("node"), device)
    node_components = group_by_shared_link(checkpoint(edges.distinct()))
    groups = node_components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return node_components.join(lookup_side(groups), "component").select(
        col("node").alias("user_id"), "group_id", "group_size"
    )


def households_by_province(events: DataFrame) -> DataFrame:
    """Count distinct accounts and households per province.

    A family with three accounts on one TV counts three times in ``user_count``, but once in
    ``household_count``. :func:`cluster_linked_accounts` computes households across all provinces.
    """
    province_users = (
        fill_view_defaults(events.filter(has_account()))
        .select("province", "user_id")
        .distinct()
    )
    return (
        title_case(province_users, ["province"])
        .distinct()
        .join(cluster_linked_accounts(events), "user_id")
        .groupBy("province")
        .agg(
            count("*").alias("user_count"),
            count_distinct("group_id").alias("household_count"),
        )
    )


def backfill_missing_users(events: DataFrame) -> DataFrame:
    """Find the last known user for each device and timestamp that has views with a null user.

    Cleaning would assign all such views to user 0. Returns ``session_id``, ``event_time``, their
    ``row_count``, the device's latest user as of that time (``filled_user_id``) and when that user
    was seen (``seen_at``). Ties resolve to the smallest ID. The last two columns are null if the
    device had no user yet. Views without a timestamp or a valid device are excluded.
    """
    device_key = ["session_id"]

    def backfill(df: DataFrame, split: bool) -> DataFrame:
        per_timestamp = (
            filter_timed_views(df)
            .groupBy("session_id", "event_time")
            .agg(
                count_if(col("user_id").isNull()).alias("row_count"),
                F.min("user_id").alias("filled_user_id"),
            )
        )
        known_user = when(
            col("filled_user_id").isNotNull(),
            struct(col("event_time").alias("seen_at"), "filled_user_id"),
        )
        return (
            with_running_aggregate(
                per_timestamp,
                device_key,
                ["event_time"],
                "last",
                F.max,
                known_user,
                split=split,
            )
            .filter(col("row_count") > 0)
            .select(
                "session_id",
                "event_time",
                "row_count",
                "last.filled_user_id",
                "last.seen_at",
            )
        )

    eligible_events = events.filter(
        has_device() & (has_account() | col("user_id").isNull())
    )
    return apply_per_key(eligible_events, device_key, backfill)
