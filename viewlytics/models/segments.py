"""User segmentation by viewing time of day."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    floor,
    hour,
)

from viewlytics.operators.views import filter_account_views
from viewlytics.scratch import checkpoint

# The four six-hour dayparts, starting at midnight.
SHARES = ("night_share", "morning_share", "afternoon_share", "evening_share")


def day_part_shares(events: DataFrame) -> DataFrame:
    """Return the share of each account's distinct viewing times that falls in each daypart."""
    daypart = floor(hour("event_time") / 6)
    shares = [
        (count_if(daypart == i) / count("*")).alias(name)
        for i, name in enumerate(SHARES)
    ]
    view_times = filter_account_views(events).select("user_id", "event_time").distinct()
    return view_times.groupBy("user_id").agg(*shares)


def segment_viewers(
    events: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return each account's daypart shares and k-means ``segment``, numbered night to evening.

    Segments indicate the best time to reach each user. The lowest-cost model out of ``num_runs``
    is kept. Training uses each distinct share vector once, weighted by its user count, so identical
    vectors get the same segment.
    """
    user_shares = checkpoint(day_part_shares(events))
    centroids = _fit_centroids(
        user_shares.groupBy(*SHARES).count(), num_segments, num_runs
    )
    centroids.sort(key=lambda centre: centre @ np.arange(len(SHARES)))
    distances = array(*map(_squared_distance, centroids)).cast("array<double>")
    nearest = array_position(distances, array_min(distances)) - 1
    return user_shares.withColumn("segment", nearest.cast("int"))


def _fit_centroids(
    weighted_shares: DataFrame, num_segments: int, num_runs: int
) -> list[np.ndarray]:
    assembler = VectorAssembler(inputCols=list(SHARES), outputCol="features")
    points = checkpoint(assembler.transform(weighted_shares))
    first_points = points.take(num_segments + 1)
    if len(first_points) <= num_segments:
        return [row.features.toArray() for row in first_points]
    kmeans = KMeans(k=num_segments, weightCol="count", maxIter=100, tol=1e-3)
    models = [kmeans.fit(points, {kmeans.seed: seed}) for seed in range(num_runs)]
    return min(models, key=lambda model: model.summary.trainingCost).clusterCenters()


def _squared_distance(centre: np.ndarray) -> Column:
    return sum(
        (col(name) - float(coord)) ** 2
        for name, coord in zip(SHARES, centre, strict=True)
    )
