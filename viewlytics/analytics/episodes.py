"""Funnel analysis of viewer progress through the episodes of a series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    regexp_extract,
    sort_array,
    struct,
    when,
)

from viewlytics.functions.times import hour_start
from viewlytics.operators.skew import apply_per_key
from viewlytics.operators.views import filter_account_views
from viewlytics.scratch import checkpoint

_EPISODE_TITLE_PATTERN = r"(?s)\A(.+) Ep ([1-9][0-9]{0,8})\z"
_VIEWER_KEY = ["user_id", "series"]


def episode_funnel(events: DataFrame) -> DataFrame:
    """Count total viewers and sequential viewers per ``series`` and ``episode``.

    Episodes are parsed from titles such as ``Night Ferry Ep 3``. An account reaches episode N if it
    watched episodes 1 through N with non-decreasing timestamps. Returns ``user_count``,
    ``reached_users`` and ``reached_share``, the fraction of episode 1 viewers who reached the
    episode (null if episode 1 has no viewers).
    """
    title = col("event_type")
    views = filter_account_views(
        events.filter(title.rlike(_EPISODE_TITLE_PATTERN))
    ).select(
        "user_id",
        regexp_extract(title, _EPISODE_TITLE_PATTERN, 1).alias("series"),
        regexp_extract(title, _EPISODE_TITLE_PATTERN, 2)
        .try_cast("int")
        .alias("episode"),
        "event_time",
    )
    counts = checkpoint(
        apply_per_key(views, _VIEWER_KEY, _compute_series_progress)
        .select("series", "reached", explode("episodes").alias("episode"))
        .groupBy("series", "episode")
        .agg(
            count("*").alias("user_count"),
            count_if(col("episode") <= col("reached")).alias("reached_users"),
        )
    )
    baseline = counts.filter(col("episode") == 1).select(
        "series", col("user_count").alias("began")
    )
    share = col("reached_users") / col("began")
    return (
        counts.join(baseline, "series", "left")
        .withColumn("reached_share", share)
        .drop("began")
    )


def _compute_series_progress(views: DataFrame, is_busy: bool) -> DataFrame:
    """Return the distinct ``episodes`` and the last one ``reached`` per account and series.

    Progress is a fold over steps, each advancing from ``episode - 1`` to ``reach``. Normally each
    view is one step. For hot keys (``is_busy``), views are pre-aggregated to one step per hour and
    episode, whose ``reach`` is the furthest episode reached from there within that hour.
    """
    episode = col("episode")
    sorted_steps = sort_array(
        collect_set(struct("event_time", episode, episode.alias("reach")))
    )
    if is_busy:
        hourly_groups = views.groupBy(
            *_VIEWER_KEY, hour_start("event_time").alias("hour")
        )
        views = (
            hourly_groups.agg(sorted_steps.alias("steps"))
            .withColumn("episode", explode(array_distinct("steps.episode")))
            .withColumn("reach", _fold_contiguous_steps(col("steps"), episode - 1))
        )
        # Sort episodes in descending order so that at most one step is applied per hour.
        sorted_steps = sort_array(
            collect_list(struct("hour", -episode, episode, "reach"))
        )
    viewer_steps = views.groupBy(*_VIEWER_KEY).agg(sorted_steps.alias("steps"))
    return viewer_steps.select(
        "series",
        array_distinct("steps.episode").alias("episodes"),
        _fold_contiguous_steps(col("steps"), lit(0)).alias("reached"),
    )


def _fold_contiguous_steps(steps: Column, start: Column) -> Column:
    """Return the last episode reached from ``start``, applying only steps for the next episode."""

    def advance(acc: Column, step: Column) -> Column:
        return when(step["episode"] == acc + 1, step["reach"]).otherwise(acc)

    return aggregate(steps, start, advance)
