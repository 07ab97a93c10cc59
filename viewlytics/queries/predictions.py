"""Queries for ML models, with ``CUTOFF`` as the date of the time-based train/test split."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewlytics.models import (
    imputation,
    recommendations,
    returning,
    segments,
    unusual_accounts,
)
from viewlytics.sources import tables

CUTOFF = date(2024, 3, 18)


def content_type_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the content type for events where it is missing."""
    return imputation.impute_content_types(tables.view_events(spark, data_dir))


def play_time_estimation(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Train on views before ``cutoff`` and predict the play time of later views."""
    return imputation.estimate_play_times(tables.view_events(spark, data_dir), cutoff)


def viewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by the time of day they watch."""
    return segments.segment_viewers(tables.view_events(spark, data_dir))


def title_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten unwatched titles for each user."""
    return recommendations.recommend_titles(tables.view_events(spark, data_dir), cutoff)


def return_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each user's probability of returning within two weeks, with the actual outcome."""
    return returning.predict_returns(tables.view_events(spark, data_dir), cutoff)


def unusual_account_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per account to detect bots, test accounts and resale."""
    return unusual_accounts.score_accounts(tables.view_events(spark, data_dir))
