"""Distinct users by location, content type, device type and title."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    get,
    grouping,
    lit,
    sort_array,
)

from viewlytics.operators.cleaning import title_case
from viewlytics.operators.dedup import top_n_per_key
from viewlytics.operators.summaries import count_users_by, users_by_province
from viewlytics.operators.views import (
    AUDIENCE_VALUES,
    clean_views,
    fill_view_defaults,
    has_account,
    latest_views,
)


def latest_users_by_province(events: DataFrame) -> DataFrame:
    """Count distinct users per province, using the latest view per user, device and title."""
    return users_by_province(latest_views(clean_views(events), AUDIENCE_VALUES))


def rollup_by_location(events: DataFrame) -> DataFrame:
    """Count users and latest views per city, per province and overall, labelled by ``grain``.

    ``kept_rows`` is additive across grains. ``user_count`` is not, since a user can have views in
    several locations. Rolled-up location columns are null.
    """
    grain = get(
        lit(["city", "province", "all"]), grouping("province") + grouping("city")
    )
    return (
        latest_views(clean_views(events), (*AUDIENCE_VALUES, "city"))
        .rollup("province", "city")
        .agg(
            grain.alias("grain"),
            count_distinct("user_id").alias("user_count"),
            count("*").alias("kept_rows"),
        )
        .select("grain", "province", "city", "user_count", "kept_rows")
    )


def build_audience_cube(events: DataFrame) -> DataFrame:
    """Build a cube of users, views and play time by province, content type and device type.

    A null dimension marks a subtotal; missing values appear as ``unknown``. Exact duplicates count
    once. Views are pre-aggregated per user, so the eight grouping sets expand far fewer rows.
    """
    dimensions = ["province", "content_type", "device_type"]
    per_user = (
        fill_view_defaults(events.distinct())
        .groupBy(*dimensions, "user_id")
        .agg(count("*").alias("views"), F.sum("play_time_ms").alias("play_ms"))
    )
    return (
        title_case(per_user, ["province"])
        .cube(*dimensions)
        .agg(
            count_distinct("user_id").alias("user_count"),
            F.sum("views").alias("view_count"),
            F.sum("play_ms").alias("total_play_ms"),
        )
    )


def content_type_overlap(events: DataFrame) -> DataFrame:
    """Compute the audience overlap for each pair of content types with users in common.

    Returns ``type_a`` < ``type_b``, their account counts ``users_a`` and ``users_b``,
    ``shared_users``, and ``overlap_share``, the Jaccard index (intersection over union).

    Users are aggregated by their set of content types before pairs are generated, so the number of
    pairs scales with the number of distinct sets rather than with the audience size.
    """
    type_set_counts = (
        events.filter(has_account() & col("content_type").isNotNull())
        .select("user_id", "content_type")
        .distinct()
        .groupBy("user_id")
        .agg(sort_array(collect_list("content_type")).alias("types"))
        .groupBy("types")
        .agg(count("*").alias("users"))
    )
    by_type = type_set_counts.withColumn("type_a", explode("types"))
    audience_sizes = by_type.groupBy("type_a").agg(F.sum("users"))
    overlap_counts = (
        by_type.withColumn("type_b", explode("types"))
        .filter(col("type_a") < col("type_b"))
        .groupBy("type_a", "type_b")
        .agg(F.sum("users").alias("shared_users"))
    )
    union_size = col("users_a") + col("users_b") - col("shared_users")
    return (
        overlap_counts.join(audience_sizes.toDF("type_a", "users_a"), "type_a")
        .join(audience_sizes.toDF("type_b", "users_b"), "type_b")
        .select("type_a", "type_b", "users_a", "users_b", "shared_users")
        .withColumn("overlap_share", col("shared_users") / union_size)
    )


def top_titles_by_province(events: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` titles by distinct users in each province, breaking ties by title.

    Returns the title-cased ``province``, 1-based ``title_rank``, ``event_type`` and ``user_count``.
    Views without a title are excluded, and all views without an account count as one user.
    """
    views = title_case(
        fill_view_defaults(events.filter(col("event_type").isNotNull())), ["province"]
    )
    audience_sizes = count_users_by(views, "province", "event_type")
    order = [desc("user_count"), asc("event_type")]
    return top_n_per_key(audience_sizes, ["province"], order, n, "title_rank").select(
        "province", "title_rank", "event_type", "user_count"
    )
