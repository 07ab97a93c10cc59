"""Playback concurrency, computed with a sweep line over view start and end times."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    ceil,
    col,
    desc,
    greatest,
    inline,
    lit,
    struct,
)

from viewlytics.functions.times import to_calendar_date, milliseconds, seconds
from viewlytics.operators.dedup import first_per_key
from viewlytics.operators.skew import apply_per_key
from viewlytics.operators.timeline import with_running_aggregate
from viewlytics.operators.views import (
    fill_view_defaults,
    has_account,
    has_device,
    has_valid_play_time,
    filter_timed_views,
)
from viewlytics.schema import DEVICE_KEY
from viewlytics.scratch import checkpoint


def _compute_interval_deltas(
    intervals: DataFrame, keys: Sequence[str], start: Column, end: Column
) -> DataFrame:
    """Compute the net ``change`` in open intervals per key and ``instant``; ``opens`` flags starts."""
    endpoints = [
        struct(timestamp.alias("instant"), lit(delta).alias("change"))
        for timestamp, delta in ((start, 1), (end, -1))
    ]
    return (
        intervals.select(*keys, inline(array(*endpoints)))
        .groupBy(*keys, "instant")
        .agg(F.sum("change").alias("change"), bool_or(col("change") > 0).alias("opens"))
    )


def _count_open_intervals(
    deltas: DataFrame, keys: Sequence[str], split: bool
) -> DataFrame:
    return with_running_aggregate(
        deltas, keys, ["instant"], "open", F.sum, col("change"), split=split
    )


def _find_peaks(
    open_counts: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    peaks = first_per_key(open_counts, keys, [desc("open"), asc("instant")])
    return peaks.select(
        *keys, col("open").alias(output_col), col("instant").alias("peak_time")
    )


def peak_concurrent_views(events: DataFrame) -> DataFrame:
    """Find peak concurrent views and the time of the first peak per content type and day.

    The peak determines the required delivery capacity. Concurrency is measured at view starts. Each
    view is a half-open interval ``[start, start + play time)`` and may cross midnight. Exact
    duplicates count once, and views need a timestamp and a valid play time. Returns
    ``content_type``, ``view_day``, ``peak_views`` and ``peak_time``.
    """
    views = fill_view_defaults(
        filter_timed_views(events.filter(has_valid_play_time()).distinct())
    )
    # Views start on whole seconds, so rounding ends up is safe and gives at most a row per second.
    end = col("event_time") + seconds(ceil(col("play_time_ms") / 1000))
    deltas = checkpoint(
        _compute_interval_deltas(views, ["content_type"], col("event_time"), end)
    )
    counts_at_starts = _count_open_intervals(
        deltas, ["content_type"], split=True
    ).filter("opens")
    counts_with_day = counts_at_starts.withColumn(
        "view_day", to_calendar_date("instant")
    )
    return _find_peaks(counts_with_day, ["content_type", "view_day"], "peak_views")


def simultaneous_devices(events: DataFrame) -> DataFrame:
    """Find accounts that play on several devices concurrently, a sign of account sharing.

    Overlapping views on one device count as one device, and views need a timestamp, a valid device
    and a valid play time. Returns ``user_id``, ``peak_devices`` and ``peak_time``, the time when
    the peak was first reached.
    """
    user_key = ["user_id"]

    def find_device_peaks(df: DataFrame, split: bool) -> DataFrame:
        start, end = col("event_time"), col("end")
        views = (
            filter_timed_views(df)
            .groupBy(*DEVICE_KEY, start)
            .agg(F.max(start + milliseconds(col("play_time_ms"))).alias("end"))
        )
        window_options = {"include_current": False, "split": split}
        views = with_running_aggregate(
            views,
            DEVICE_KEY,
            ["event_time"],
            "busy_until",
            F.max,
            end,
            **window_options
        )
        # Trim any overlap with earlier views on the same device so that each device counts once.
        trimmed_start = greatest(start, "busy_until")
        deltas = _compute_interval_deltas(
            views.filter(trimmed_start < end), user_key, trimmed_start, end
        )
        open_counts = _count_open_intervals(deltas, user_key, split)
        return _find_peaks(
            open_counts.filter(col("open") > 1), user_key, "peak_devices"
        )

    return apply_per_key(
        events.filter(has_account() & has_device() & has_valid_play_time()),
        user_key,
        find_device_peaks,
    )
