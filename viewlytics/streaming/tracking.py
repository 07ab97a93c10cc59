"""Streaming jobs that maintain one row per view key, session or new user from the live feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit
from pyspark.sql.streaming import StreamingQuery

from viewlytics.functions.times import seconds
from viewlytics.operators.cleaning import derive_location
from viewlytics.operators.dedup import first_per_key, earliest_first, latest_row
from viewlytics.operators.timeline import merge_intervals
from viewlytics.operators.views import (
    filter_account_views,
    fill_view_defaults,
    has_account,
)
from viewlytics.plans.incremental import LATEST_VIEWS, compute_upserts
from viewlytics.schema import DEVICE_KEY, SESSION_GAP_SECONDS, VIEW_KEY
from viewlytics.scratch import (
    broadcast_if_small,
    checkpoint,
    checkpoint_with_metrics,
    weight,
)
from viewlytics.sinks.store import Commit
from viewlytics.streaming.ingest import process_deduplicated_stream
from viewlytics.streaming.runtime import Stream

SESSIONS_TABLE = "sessions"
NEW_VIEWERS_TABLE = "new_viewers"
KNOWN_USERS_TABLE = "known_users"


def track_latest_views(stream: Stream) -> list[StreamingQuery]:
    """Upsert the latest cleaned view per user, device and title into ``latest_views``.

    Late rows are never dropped. The state holds the latest row per key, so the cost of a
    micro-batch depends only on its size.
    """
    value_columns = ("content_type", "device_type", "location", "play_time_ms")
    latest_views = (
        derive_location(fill_view_defaults(stream.feed()))
        .groupBy(*VIEW_KEY)
        .agg(latest_row("event_time", value_columns).alias("winner"))
        .select(*VIEW_KEY, "winner.*")
    )
    return [stream.upsert_into(LATEST_VIEWS, latest_views, VIEW_KEY)]


def track_sessions(stream: Stream) -> list[StreamingQuery]:
    """Maintain each device's viewing sessions, including open ones, in the ``sessions`` table.

    A session is a sequence of an account's on-time start events on one device, with gaps of at most
    30 minutes. Each row has ``session_start``, ``last_start`` and ``start_count``, the number of
    distinct start times. An out-of-order event can move a session's start or merge two sessions;
    the superseded rows are deleted from the table.
    """

    def select_start_events(views: DataFrame) -> DataFrame:
        device_views = views.filter(has_account() & col("session_id").isNotNull())
        return device_views.select(*DEVICE_KEY, "event_time", "hour")

    return [
        process_deduplicated_stream(
            stream, SESSIONS_TABLE, select_start_events, _merge_sessions
        )
    ]


def _merge_sessions(commit: Commit, new_starts: DataFrame) -> None:
    """Merge new, deduplicated start events with stored sessions within the session gap."""
    single_event_sessions, metrics = checkpoint_with_metrics(
        new_starts.select(
            *DEVICE_KEY,
            col("event_time").alias("session_start"),
            col("event_time").alias("last_start"),
            lit(1).cast("long").alias("start_count"),
        ),
        reach=(F.min("session_start") - seconds(SESSION_GAP_SECONDS)).cast("string"),
        size=weight(*DEVICE_KEY),
    )
    stored_sessions = single_event_sessions.limit(0)
    if commit.has(SESSIONS_TABLE):
        is_recent = col("last_start") >= lit(metrics["reach"]).cast("timestamp_ntz")
        device_keys = broadcast_if_small(
            single_event_sessions.select(*DEVICE_KEY).distinct(), metrics["size"]
        )
        stored_sessions = checkpoint(
            commit.read_matching(SESSIONS_TABLE, device_keys, is_recent)
        )
    merged_sessions = merge_intervals(
        single_event_sessions.unionByName(stored_sessions),
        DEVICE_KEY,
        "session_start",
        "last_start",
        SESSION_GAP_SECONDS,
        totals=["start_count"],
        split=True,
    )
    # Delete stored sessions whose key is missing from the result: they were merged into another.
    session_key = [*DEVICE_KEY, "session_start"]
    with_stored_keys = merged_sessions.unionByName(
        stored_sessions.select(*session_key), allowMissingColumns=True
    )
    changes = first_per_key(
        with_stored_keys, session_key, [desc_nulls_last("start_count")]
    )
    commit.upsert(
        SESSIONS_TABLE, changes, session_key, removed=col("start_count").isNull()
    )


def track_new_viewers(stream: Stream, history: DataFrame) -> list[StreamingQuery]:
    """Upsert the first view of each user not present in ``history`` into ``new_viewers``.

    A late row with an earlier event time updates the user's record. ``history`` is read only once:
    the target's first micro-batch stores its accounts in ``known_users``.
    """
    sort_order = earliest_first("first_time", ["first_title"])

    def upsert_new_viewers(commit: Commit, views: DataFrame) -> None:
        if not commit.has(KNOWN_USERS_TABLE):
            commit.replace(
                KNOWN_USERS_TABLE,
                history.filter(has_account()).select("user_id").distinct(),
            )
        first_views, metrics = checkpoint_with_metrics(
            first_per_key(views, ["user_id"], sort_order), size=weight("user_id")
        )
        batch_users = broadcast_if_small(first_views.select("user_id"), metrics["size"])
        returning_users = commit.read(KNOWN_USERS_TABLE).join(
            batch_users, "user_id", "semi"
        )
        new_user_views = first_views.join(returning_users, "user_id", "anti")
        changes = compute_upserts(
            commit, NEW_VIEWERS_TABLE, new_user_views, ["user_id"], sort_order
        )
        commit.upsert(NEW_VIEWERS_TABLE, changes.drop("beaten"), ["user_id"])

    views = fill_view_defaults(filter_account_views(stream.feed())).select(
        "user_id",
        col("event_time").alias("first_time"),
        col("event_type").alias("first_title"),
    )
    return [stream.apply_batches(NEW_VIEWERS_TABLE, views, upsert_new_viewers)]
