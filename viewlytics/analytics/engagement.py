"""User engagement metrics: active users, retention, profiles, sessions and location history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from viewlytics.functions.text import titled
from viewlytics.functions.times import to_calendar_date, milliseconds
from viewlytics.operators.skew import apply_per_key, aggregate_per_key
from viewlytics.operators.summaries import aggregate_per_user_and_facet
from viewlytics.operators.timeline import (
    with_running_aggregate,
    merge_intervals,
    with_lag,
)
from viewlytics.operators.views import (
    filter_account_views,
    fill_view_defaults,
    has_account,
    has_valid_play_time,
    filter_timed_views,
    with_event_time,
)
from viewlytics.schema import DEVICE_KEY, SESSION_GAP_SECONDS, VIEW_KEY


def active_days(events: DataFrame) -> DataFrame:
    """Return distinct ``(user_id, view_day)`` pairs, limiting each account to one row per day."""
    view_day = to_calendar_date("event_time").alias("view_day")
    return filter_account_views(events).select("user_id", view_day).distinct()


def rolling_active_users(
    events: DataFrame, window_days: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Compute exact rolling active user and new user counts for each day with views.

    Returns ``view_day``, one ``users_<n>d`` column per trailing window of calendar days in
    ``window_days``, and ``new_users``. Views without an account are excluded.

    For any given day, a user is counted only through their most recent visit. This lets visits be
    pre-aggregated by day and gap to the next visit before being exploded over the following days.
    """
    user_window = Window.partitionBy("user_id").orderBy("view_day")
    days_to_next_visit = datediff(lead("view_day").over(user_window), "view_day")
    visits = active_days(events).select(
        "view_day",
        least(days_to_next_visit, lit(max(window_days))).alias("days_covered"),
        lag("view_day").over(user_window).isNull().alias("is_first"),
    )
    age, user_count = col("age"), col("count")
    return (
        visits.groupBy(*visits.columns)
        .count()
        .withColumn("age", explode(sequence(lit(0), col("days_covered") - 1)))
        .groupBy(date_add("view_day", age).alias("view_day"))
        .agg(
            F.min(age).alias("least_age"),
            *[
                F.sum(when(age < n, user_count)).alias(f"users_{n}d")
                for n in window_days
            ],
            F.sum(when((age == 0) & col("is_first"), user_count).otherwise(0)).alias(
                "new_users"
            ),
        )
        .filter(col("least_age") == 0)
        .drop("least_age")
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week.

    Returns ``cohort_week``, ``weeks_later``, ``active_users``, ``cohort_users`` and their ratio
    ``retention``, which is 1 in week 0. Weeks start on Monday. Weeks in which a cohort has no
    active users are omitted.
    """
    week = trunc(to_calendar_date("event_time"), "week").alias("week")
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    return (
        filter_account_views(events)
        .select("user_id", week)
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", weeks_later)
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def first_and_latest_views(events: DataFrame) -> DataFrame:
    """Aggregate the time range, view count and play time per user, device and title.

    These metrics are otherwise lost in deduplication. Exact duplicates count once, and keys get the
    same defaults as in a load. ``first_time`` and ``latest_time`` ignore views without a timestamp,
    whereas ``view_count`` and ``total_play_ms`` include them.
    """
    # Filling defaults can map several raw ids to one, so partition by the filled id.
    keyed_events = events.withColumn("filled_id", greatest("user_id", lit(0)))
    return aggregate_per_key(keyed_events, ["filled_id"], _aggregate_by_view_key).drop(
        "filled_id"
    )


def _aggregate_by_view_key(events: DataFrame) -> DataFrame:
    return (
        fill_view_defaults(with_event_time(events.distinct()))
        .groupBy("filled_id", *VIEW_KEY)
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("latest_time"),
            count("*").alias("view_count"),
            F.sum("play_time_ms").alias("total_play_ms"),
        )
    )


def user_profiles(events: DataFrame) -> DataFrame:
    """Summarize each account's views, play time, titles, devices, activity and top content type.

    Exact duplicates count once. Null titles, devices and timestamps are excluded from distinct
    counts, and null or negative play times count as 0. ``main_content_type`` is the most viewed
    type, with ties broken alphabetically.
    """
    return aggregate_per_key(
        events.filter(has_account()), ["user_id"], _build_user_profiles
    )


def _build_user_profiles(events: DataFrame) -> DataFrame:
    views = fill_view_defaults(with_event_time(events.distinct()), ["play_time_ms"])
    facet_stats = aggregate_per_user_and_facet(
        views.withColumn("view_day", to_calendar_date("event_time")),
        ["event_type", "session_id", "view_day", "content_type"],
        views=count("*"),
        play_ms=F.sum("play_time_ms"),
        first_time=F.min("event_time"),
        last_time=F.max("event_time"),
    )
    # Each facet covers all of a user's views, so sum over just one to avoid double counting.
    is_type_facet = col("facet") == "content_type"
    type_rank = when(
        col("content_type").isNotNull(), struct(-col("views"), "content_type")
    )
    return facet_stats.groupBy("user_id").agg(
        F.sum(when(is_type_facet, col("views"))).alias("view_count"),
        F.sum(when(is_type_facet, col("play_ms"))).alias("total_play_ms"),
        count("event_type").alias("title_count"),
        count("session_id").alias("device_count"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        count("view_day").alias("active_days"),
        F.min(type_rank)["content_type"].alias("main_content_type"),
    )


def viewing_sessions(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each device's views, allowing up to ``gap_seconds`` of inactivity between views.

    Exports have no real session key: ``session_id`` only identifies the device. Inactivity is
    measured from the running maximum end time, and a view with an invalid play time has zero
    duration. Exact duplicates count once. Returns ``user_id``, ``session_id``, ``session_start``,
    ``session_end``, ``view_count`` and ``total_play_ms``.
    """

    def sessionize(df: DataFrame, split: bool) -> DataFrame:
        play_ms = when(has_valid_play_time(), col("play_time_ms")).otherwise(0)
        views = filter_timed_views(df.distinct()).select(
            *DEVICE_KEY,
            col("event_time").alias("session_start"),
            (col("event_time") + milliseconds(play_ms)).alias("session_end"),
            lit(1).alias("view_count"),
            play_ms.alias("total_play_ms"),
        )
        sum_cols = ["view_count", "total_play_ms"]
        return merge_intervals(
            views,
            DEVICE_KEY,
            "session_start",
            "session_end",
            gap_seconds,
            sum_cols,
            split=split,
        )

    device_events = events.filter(has_account() & col("session_id").isNotNull())
    return apply_per_key(device_events, DEVICE_KEY, sessionize)


def province_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the province each account watched from.

    A period runs from its first view (``valid_from``) to the start of the next period, so there are
    no gaps or overlaps. The current period has a null ``valid_to``, and returning to a province
    opens a new one. Provinces are title-cased, and timestamp ties are broken alphabetically.
    """
    keys, order_cols = ["user_id"], ["valid_from"]

    def build_periods(df: DataFrame, split: bool) -> DataFrame:
        locations = (
            filter_timed_views(df)
            .groupBy("user_id", col("event_time").alias("valid_from"))
            .agg(F.min(titled("province")).alias("province"))
        )
        lagged = with_lag(
            locations, keys, order_cols, "province", "before", split=split
        )
        changes = lagged.filter(~col("province").eqNullSafe(col("before"))).drop(
            "before"
        )
        window_options = {
            "include_current": False,
            "newest_first": True,
            "split": split,
        }
        periods = with_running_aggregate(
            changes,
            keys,
            order_cols,
            "valid_to",
            F.min,
            col("valid_from"),
            **window_options,
        )
        return periods.select("user_id", "valid_from", "valid_to", "province")

    events_with_province = events.filter(has_account() & col("province").isNotNull())
    return apply_per_key(events_with_province, keys, build_periods)
