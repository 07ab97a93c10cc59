"""Anomaly scoring for accounts that do not behave like a typical household."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    hour,
    lit,
    log1p,
    lower,
    nullif,
    percentile_approx,
    sqrt,
    struct,
    trim,
    try_divide,
    when,
)

from viewlytics.analytics.estimates import QUANTILE_ACCURACY
from viewlytics.functions.text import matching_names
from viewlytics.functions.times import to_calendar_date
from viewlytics.operators.skew import aggregate_per_key
from viewlytics.operators.summaries import aggregate_per_user_and_facet
from viewlytics.operators.views import (
    has_account,
    has_device,
    has_valid_play_time,
    with_event_time,
)
from viewlytics.scratch import checkpoint

# Maps each signal to the category a high value suggests and a minimum spread on the log scale.
# The minimum keeps a signal with near-zero variance from flagging every small difference.
SIGNALS = {
    "devices": ("resale", 0.35),
    "provinces": ("resale", 0.35),
    "views_per_day": ("bot", 0.35),
    "hours_in_use": ("bot", 0.2),
    "same_play_time_share": ("bot", 0.08),
    "unplayed_share": ("test", 0.08),
}
# A signal is anomalous when it is at least this many robust standard deviations above the median.
ANOMALY_THRESHOLD = 4.0
# Pseudo-count of normal views added to share denominators, to smooth accounts with few views.
PRIOR_VIEWS = 10
_P90_Z_SCORE = 1.2816


def account_signals(events: DataFrame) -> DataFrame:
    """Return one row per account with its ``view_count`` and a column for each of ``SIGNALS``.

    ``hours_in_use`` is the effective number of hours of the day with views, at most 24.
    ``same_play_time_share`` is the share of views that repeat the most common play time, and
    ``unplayed_share`` is the share without a valid play time. Exact duplicates count once.
    """
    return aggregate_per_key(
        events.filter(has_account()), ["user_id"], _compute_signals
    )


def _compute_signals(events: DataFrame) -> DataFrame:
    facets = {
        "device": when(has_device(), col("session_id")),
        "place": nullif(lower(trim("province")), lit("")),
        "day": to_calendar_date("event_time"),
        "hour": hour("event_time"),
        "played": when(has_valid_play_time(), col("play_time_ms")),
    }
    views = with_event_time(events.distinct()).withColumns(facets)
    facet_counts = aggregate_per_user_and_facet(views, list(facets), views=count("*"))

    def views_with(facet: str) -> Column:
        return when(col(facet).isNotNull(), col("views").cast("double")).otherwise(0)

    view_count = F.sum(when(col("facet") == "played", col("views")))
    timestamped_count = F.sum(views_with("hour"))
    smoothed_count = view_count + PRIOR_VIEWS
    repeated_play_times = greatest(F.max(views_with("played")) - 1, lit(0))
    signals = facet_counts.groupBy("user_id").agg(
        view_count.alias("view_count"),
        count("device").alias("devices"),
        count("place").alias("provinces"),
        try_divide(timestamped_count, count("day")).alias("views_per_day"),
        try_divide(timestamped_count**2, F.sum(views_with("hour") ** 2)).alias(
            "hours_in_use"
        ),
        (repeated_play_times / smoothed_count).alias("same_play_time_share"),
        ((view_count - F.sum(views_with("played"))) / smoothed_count).alias(
            "unplayed_share"
        ),
    )
    return signals.fillna(0)


def score_accounts(events: DataFrame) -> DataFrame:
    """Return each account's signals, its ``unusual_score`` and the reasons for that score.

    Signals are converted to robust z-scores using the median and a spread estimated from the 90th
    percentile, so that outliers do not distort the baseline. The score is the L2 norm of the
    positive z-scores. ``unusual_signals`` lists those at or above ``ANOMALY_THRESHOLD``, and
    ``looks_like`` is the category of the strongest one (``bot``, ``test`` or ``resale``), or null
    for a normal account.
    """
    accounts = checkpoint(account_signals(events))
    quantiles = [
        percentile_approx(log1p(name), [0.5, 0.9], QUANTILE_ACCURACY).alias(name)
        for name in SIGNALS
    ]
    baselines = accounts.agg(*quantiles).first()
    z_scores = {}
    for name, (_, min_spread) in SIGNALS.items():
        median, p90 = baselines[name] or (0.0, 0.0)
        spread = max((p90 - median) / _P90_Z_SCORE, min_spread)
        z_scores[name] = greatest((log1p(name) - median) / spread, lit(0.0))
    top_signal = greatest(
        *[
            struct(z_score.alias("deviation"), lit(SIGNALS[name][0]).alias("suggests"))
            for name, z_score in z_scores.items()
        ]
    )
    is_anomalous = {
        name: z_score >= ANOMALY_THRESHOLD for name, z_score in z_scores.items()
    }
    category = when(
        top_signal["deviation"] >= ANOMALY_THRESHOLD, top_signal["suggests"]
    )
    return accounts.withColumns(
        {
            "unusual_score": sqrt(sum(z_score**2 for z_score in z_scores.values())),
            "unusual_signals": matching_names(is_anomalous),
            "looks_like": category,
        }
    )
