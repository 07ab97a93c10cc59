"""Retention model that predicts which users will watch again."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    when,
)

from viewlytics.analytics.engagement import active_days
from viewlytics.scratch import checkpoint, checkpoint_with_metrics

FEATURES = (
    "days_since_last",
    "days_since_first",
    "days_of_last_14",
    "days_of_last_28",
    "active_days",
)


def predict_returns(
    events: DataFrame, cutoff: date, horizon_days: int = 14
) -> DataFrame:
    """Predict each account's ``return_chance`` within ``horizon_days`` after ``cutoff``.

    Only accounts active before ``cutoff`` are scored. A logistic regression is trained on features
    from one horizon earlier, whose labels are all known by the cutoff. ``returned`` is the actual
    outcome, for evaluating the prediction.
    """
    activity = checkpoint(active_days(events))
    history = _build_activity_features(
        activity, cutoff - timedelta(horizon_days), horizon_days
    )
    return _build_activity_features(activity, cutoff, horizon_days).select(
        "user_id",
        "active_days",
        "returned",
        _fit_return_model(history).alias("return_chance"),
    )


def _build_activity_features(
    activity: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    days_ago = datediff(lit(cutoff), "view_day")
    return (
        activity.groupBy("user_id")
        .agg(
            F.min(when(days_ago > 0, days_ago)).alias("days_since_last"),
            F.max(days_ago).alias("days_since_first"),
            count_if(days_ago.between(1, 14)).alias("days_of_last_14"),
            count_if(days_ago.between(1, 28)).alias("days_of_last_28"),
            count_if(days_ago > 0).alias("active_days"),
            bool_or(days_ago.between(1 - horizon_days, 0)).alias("returned"),
        )
        .filter(col("active_days") > 0)
    )


def _fit_return_model(history: DataFrame) -> Column:
    """Fit on distinct feature rows weighted by user count; return the model as an expression."""
    features = [log1p(name) for name in FEATURES]
    examples, class_counts = checkpoint_with_metrics(
        history.groupBy(*FEATURES, "returned").count(),
        returned=F.sum(when(col("returned"), col("count"))),
        left=F.sum(when(~col("returned"), col("count"))),
    )
    num_returned = class_counts["returned"] or 0
    num_churned = class_counts["left"] or 0
    if not num_returned or not num_churned:
        return lit((num_returned + 1) / (num_returned + num_churned + 2))
    training = examples.select(
        array_to_vector(array(*features)).alias("features"),
        col("returned").cast("double").alias("label"),
        "count",
    )
    model = LogisticRegression(weightCol="count", regParam=0.01, tol=1e-4).fit(training)
    terms = [
        float(w) * value for w, value in zip(model.coefficients, features, strict=True)
    ]
    return 1 / (1 + exp(-(sum(terms) + model.intercept)))
