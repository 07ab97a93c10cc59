"""Model-based imputation of missing content types, play times and provinces.

The first two models use hierarchical backoff: they predict from the most specific group with
enough training rows, falling back to progressively broader groups. Training pre-aggregates the
events to counts and derives every grouping from those.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    isnotnull,
    least,
    lit,
    log,
    log2,
    min_by,
    percentile,
    rint,
    struct,
    when,
)

from viewlytics.functions.numbers import total
from viewlytics.functions.times import to_calendar_date
from viewlytics.operators.cleaning import title_case
from viewlytics.operators.views import has_valid_play_time, filter_timed_views
from viewlytics.schema import MAX_PLAY_TIME_MS
from viewlytics.scratch import checkpoint, lookup_side

# Backoff levels as (grouping columns, minimum training rows), from most to least specific.
Levels = Sequence[tuple[tuple[str, ...], int]]

CONTENT_TYPE_LEVELS: Levels = (
    (("event_type",), 1),
    (("device_type", "play_class"), 20),
    (("play_class",), 20),
    ((), 1),
)
PLAY_TIME_LEVELS: Levels = (
    (("event_type", "device_type"), 30),
    (("event_type",), 8),
    (("content_type", "device_type"), 30),
    (("content_type",), 8),
    ((), 1),
)


def _estimate_with_backoff(
    training: DataFrame, to_predict: DataFrame, levels: Levels, agg_expr: Column
) -> DataFrame:
    """Add an ``estimate`` to each ``to_predict`` row, from the first level with enough support.

    ``training`` holds the features, the target ``answer`` and its row ``count``. ``agg_expr``
    aggregates a group's distinct ``answer`` values, each with its total ``count``.
    """
    features = list(dict.fromkeys(name for columns, _ in levels for name in columns))
    group_keys = array(
        *[
            struct(
                lit(level).alias("level"),
                *[
                    when(lit(name in columns), col(name)).alias(name)
                    for name in features
                ],
            )
            for level, (columns, _) in enumerate(levels)
        ]
    )
    level = col("group.level")
    # Null features are uninformative, so keep a group only if all its level's features are non-null.
    non_null_count = sum(
        col(f"group.{name}").isNotNull().cast("int") for name in features
    )
    model = lookup_side(
        training.withColumn("group", explode(group_keys))
        .filter(
            non_null_count == get(lit([len(columns) for columns, _ in levels]), level)
        )
        .groupBy("group", "answer")
        .agg(F.sum("count").alias("count"))
        .groupBy("group")
        .agg(agg_expr.alias("estimate"), F.sum("count").alias("support"))
        .filter(
            col("support")
            >= get(lit([min_support for _, min_support in levels]), level)
        )
    )
    return (
        to_predict.withColumn("group", explode(group_keys))
        .join(model, "group", "left")
        .groupBy(*to_predict.columns)
        .agg(min_by("estimate", when(col("support") > 0, level)).alias("estimate"))
    )


def impute_content_types(events: DataFrame) -> DataFrame:
    """Return a ``predicted_type`` for each title, device type and play time with no content type.

    Uses the title's most frequent type or, for an unseen title, that of views of similar length.
    """
    features = ["event_type", "device_type", "play_time_ms"]
    play_class = when(has_valid_play_time(), floor(2 * log2("play_time_ms")))
    binned = events.withColumn("play_class", play_class)
    has_type = isnotnull("content_type")
    to_predict = (
        binned.filter(~has_type)
        .groupBy(*features, "play_class")
        .agg(count("*").alias("row_count"))
    )
    training = (
        binned.filter(has_type)
        .groupBy(
            "event_type",
            "device_type",
            "play_class",
            col("content_type").alias("answer"),
        )
        .count()
    )
    most_frequent_type = F.min(struct(-col("count"), "answer"))["answer"]
    predictions = _estimate_with_backoff(
        training, to_predict, CONTENT_TYPE_LEVELS, most_frequent_type
    )
    return predictions.select(
        *features, "row_count", col("estimate").alias("predicted_type")
    )


def estimate_play_times(events: DataFrame, cutoff: date) -> DataFrame:
    """Return ``predicted_ms`` per title, content type and device type seen on or after ``cutoff``.

    Uses the median play time of similar views before the cutoff, which minimises absolute error.
    """
    features = ["event_type", "content_type", "device_type"]
    is_holdout = to_calendar_date("event_time") >= cutoff
    # Log-scale bins of 5% leave a few hundred distinct values, keeping per-group histograms small.
    binned_ms = F.pow(1.05, rint(log(1.05, "play_time_ms"))).cast("long")
    target = when(
        ~is_holdout & has_valid_play_time(), least(binned_ms, lit(MAX_PLAY_TIME_MS))
    )
    counts = checkpoint(
        filter_timed_views(events)
        .groupBy(*features, is_holdout.alias("later"), target.alias("answer"))
        .count()
    )
    to_predict = counts.filter("later").select(
        *features, col("count").alias("row_count")
    )
    training = counts.filter(col("answer").isNotNull())
    median = percentile("answer", 0.5, col("count")).cast("long")
    predictions = _estimate_with_backoff(training, to_predict, PLAY_TIME_LEVELS, median)
    predicted_ms = coalesce("estimate", lit(0)).alias("predicted_ms")
    return predictions.select(*features, "row_count", predicted_ms)


def impute_provinces(events: DataFrame, min_percent: int = 90) -> DataFrame:
    """Infer the province of each city that has views with a missing province.

    Filling those views with ``Unknown`` would undercount users in their actual province. City and
    province names are title-cased first. Returns ``city``, ``row_count`` (views with no province),
    ``known_rows`` (views with one) and ``filled_province``: the province with at least
    ``min_percent`` percent of the known rows, or null if the city name is ambiguous or has no known
    province.
    """
    raw_counts = (
        events.filter(col("city").isNotNull()).groupBy("city", "province").count()
    )
    rows = col("rows")
    has_province = col("province").isNotNull()
    known_rows = total(when(has_province, rows))
    top_province = F.min(when(has_province, struct(-rows, "province", rows)))
    meets_threshold = 100 * top_province["rows"] >= min_percent * known_rows
    return (
        title_case(raw_counts, ["city", "province"])
        .groupBy("city", "province")
        .agg(F.sum("count").alias("rows"))
        .groupBy("city")
        .agg(
            total(when(~has_province, rows)).alias("row_count"),
            known_rows.alias("known_rows"),
            when(meets_threshold, top_province["province"]).alias("filled_province"),
        )
        .filter(col("row_count") > 0)
    )
