"""Data quality checks on source deliveries: quarantined records, late arrivals and drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)

from viewlytics.functions.text import named
from viewlytics.functions.times import to_calendar_date, seconds

LATENESS_HOURS = (1, 6, 24, 72)


def summarize_quarantine(quarantine: DataFrame) -> DataFrame:
    """Count a load's quarantined records and their distinct source files per rejection reason."""
    return quarantine.groupBy("reason").agg(
        count("*").alias("record_count"), count_distinct("file_id").alias("file_count")
    )


def lateness_profile(
    feed: DataFrame, threshold_hours: Sequence[int] = LATENESS_HOURS
) -> DataFrame:
    """Count the rows received within each of ``threshold_hours``, per viewing day.

    This shows how long to wait before a day's figures are final, and how many rows a watermark
    would drop. Rows received before their event time count as ``early_rows`` and fall within no
    threshold.
    """
    delay = col("received_at") - col("event_time")
    return (
        feed.filter(col("event_time").isNotNull())
        .groupBy(to_calendar_date("event_time").alias("view_day"))
        .agg(
            count("*").alias("row_count"),
            count_if(delay < seconds(0)).alias("early_rows"),
            *[
                count_if(delay.between(seconds(0), seconds(3600 * n))).alias(
                    f"within_{n}h"
                )
                for n in threshold_hours
            ],
        )
    )


def measure_distribution_drift(
    baseline: DataFrame, delivery: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Measure the drift in each column's value distribution between a baseline and a delivery.

    This detects problems that pass row-level checks, such as a renamed category or a source that
    stopped sending data. ``moved_share`` is the total variation distance: the fraction of delivered
    rows that would have to change value to match the baseline distribution. ``most_moved_value`` is
    the value whose share changed most. Both are null if either input is empty. ``new_values`` and
    ``lost_values`` count the values found only in the delivery and only in the baseline,
    respectively. Null is treated as a regular value.
    """
    baseline_total = baseline.count()
    delivery_total = delivery.count()
    string_cols = [named(name).cast("string") for name in columns]
    is_delivered, baseline_count, delivery_count = map(
        col, ("is_delivered", "before", "after")
    )
    value_counts = (
        baseline.select(*string_cols, lit(False).alias("is_delivered"))
        .union(delivery.select(*string_cols, lit(True)))
        .unpivot("is_delivered", None, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(
            count_if(~is_delivered).alias("before"),
            count_if(is_delivered).alias("after"),
        )
    )
    # Shares are compared over a common denominator, so that sums and ties are exact.
    decimal_type = "decimal(18, 0)"
    abs_diff = F.abs(
        delivery_count.cast(decimal_type) * baseline_total
        - baseline_count.cast(decimal_type) * delivery_total
    )
    denominator = lit(2.0 * baseline_total * delivery_total)
    largest_drift = F.min(when(abs_diff > 0, struct(-abs_diff, "value")))
    return value_counts.groupBy("column_name").agg(
        try_divide(F.sum(abs_diff), denominator).alias("moved_share"),
        largest_drift["value"].alias("most_moved_value"),
        count_if(baseline_count == 0).alias("new_values"),
        count_if(delivery_count == 0).alias("lost_values"),
    )
