"""Sketches and sampling for metrics that are too expensive to compute exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    struct,
    trunc,
    xxhash64,
)

from viewlytics.functions.text import named
from viewlytics.functions.times import to_calendar_date
from viewlytics.operators.cleaning import title_case
from viewlytics.operators.views import (
    fill_view_defaults,
    has_account,
    filter_timed_views,
)
from viewlytics.session import get_shuffle_partitions
from viewlytics.sinks.store import TableStore, replace_table

DAILY_AUDIENCE = "daily_audience"
PANEL_EVENTS = "panel_events"

# A HyperLogLog sketch with 2**13 buckets uses at most 8 KiB and has about 1.2% relative error.
SKETCH_BITS = 13
# The rank error of a quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000
_HASH_BUCKETS = 1_000_000


def approx_users_by_title(events: DataFrame) -> DataFrame:
    """Compute the exact row count and approximate distinct user count per title.

    Only sketches are shuffled, not user ids. ``approx_users`` is typically within 1.2% of the true
    count, and exact at low cardinalities.
    """
    approx_users = hll_sketch_estimate(hll_sketch_agg("user_id", SKETCH_BITS))
    return (
        fill_view_defaults(events)
        .groupBy("event_type")
        .agg(count("*").alias("row_count"), approx_users.alias("approx_users"))
    )


def add_to_daily_audience(events: DataFrame, target: str) -> None:
    """Merge events into ``daily_audience``, which holds one user HLL sketch per province and day.

    Sketch unions are idempotent, so late-arriving events and reruns are both safe.
    """
    raw_sketches = (
        fill_view_defaults(filter_timed_views(events))
        .groupBy("province", to_calendar_date("event_time").alias("view_day"))
        .agg(hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))
    )
    new_sketches = title_case(raw_sketches, ["province"])
    with TableStore(events.sparkSession, target).commit() as commit:
        sketches = new_sketches.unionByName(
            commit.read_or_empty(DAILY_AUDIENCE, new_sketches)
        )
        sketch_union = hll_union_agg("users").alias("users")
        merged = sketches.groupBy("province", "view_day").agg(sketch_union)
        commit.replace(DAILY_AUDIENCE, merged)


def monthly_audience(spark: SparkSession, target: str) -> DataFrame:
    """Roll up the daily sketches into monthly and all-time user counts per province.

    Returns ``province``, ``month_start`` (null for the all-time total), the exact ``day_count`` of
    days with views, and ``approx_users``, the estimated distinct users over the whole period.
    """
    return (
        TableStore(spark, target)
        .read(DAILY_AUDIENCE)
        .withColumn("month_start", trunc("view_day", "month"))
        .groupingSets(
            [["province", "month_start"], ["province"]], "province", "month_start"
        )
        .agg(
            count("*").alias("day_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
    )


def _limit_scan_partitions(df: DataFrame) -> DataFrame:
    """Cap the number of scan partitions, since a single task must merge a sketch from each."""
    spark = df.sparkSession
    return df.coalesce(
        4 * max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )


def play_time_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate play time percentiles per content type and device type.

    Each ``p<percent>_ms`` is an observed value with a rank error of at most 0.05% of the group's
    ``row_count``. Null play times are excluded, and negative ones count as 0.
    """
    probabilities = [percent / 100 for percent in percentiles]
    quantiles = percentile_approx("play_time_ms", probabilities, QUANTILE_ACCURACY)
    return (
        fill_view_defaults(
            _limit_scan_partitions(events).filter(col("play_time_ms").isNotNull())
        )
        .groupBy("content_type", "device_type")
        .agg(
            count("*").alias("row_count"),
            *[
                quantiles[i].alias(f"p{percent}_ms")
                for i, percent in enumerate(percentiles)
            ],
        )
    )


def heavy_hitters(
    df: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Find the values of ``columns`` that occur in at least ``share`` of all rows, in one pass.

    Each task emits one fixed-size sketch per column. The frequency error is below ``share / 5``, so
    a threshold of ``0.75 * share`` gives no false negatives and excludes values below ``share / 2``.
    """
    threshold = 0.75 * share
    top_k = int(2 / threshold)
    max_items_tracked = int(20 / share)
    sketches = [
        struct(
            lit(name).alias("column_name"),
            call_function(
                "approx_top_k", named(name), lit(top_k), lit(max_items_tracked)
            )
            .cast("array<struct<frequent_value: string, approx_rows: long>>")
            .alias("top"),
        )
        for name in columns
    ]
    return (
        _limit_scan_partitions(df)
        .agg(count("*").alias("all_rows"), array(*sketches).alias("sketches"))
        .select("all_rows", inline("sketches"))
        .select("all_rows", "column_name", inline("top"))
        .filter(col("frequent_value").isNotNull())
        .filter(col("approx_rows") >= threshold * col("all_rows"))
        .drop("all_rows")
    )


def store_user_panel(events: DataFrame, target: str, share: float = 0.1) -> DataFrame:
    """Overwrite ``panel_events`` with all events for a deterministic sample of accounts.

    Each account is sampled with probability ``share``. Sampling is based on a hash of the user id,
    so the same users stay in the panel across exports, with their full histories. Returns the
    stored events.
    """
    bucket = pmod(xxhash64(col("user_id").cast("long")), lit(_HASH_BUCKETS))
    panel = events.filter(has_account() & (bucket < share * _HASH_BUCKETS))
    return replace_table(panel, target, PANEL_EVENTS)
