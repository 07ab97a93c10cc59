"""Title recommendations based on popularity within clusters of similar accounts.

Accounts are clustered by spherical k-means over their watch lists, and each cluster ranks the whole
catalogue. The model stores one value per title and cluster, so it grows linearly with the catalogue
and needs no pairwise title comparisons.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_prepend,
    asc,
    coalesce,
    col,
    concat,
    count,
    desc,
    desc_nulls_last,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from viewlytics.analytics.co_viewing import WatchLists, build_watch_lists
from viewlytics.functions.times import to_calendar_date
from viewlytics.operators.dedup import top_n_per_key
from viewlytics.operators.numbering import assign_ids
from viewlytics.operators.skew import apply_per_key
from viewlytics.operators.views import filter_account_views
from viewlytics.scratch import checkpoint, lookup_side

# Added to a title's viewer count, so that rarely watched titles do not dominate cluster assignment.
SHRINKAGE = 5
# Affinities are scaled to integers, so that their sum does not depend on row order.
MAX_AFFINITY = 10**9


def recommend_titles(
    events: DataFrame,
    cutoff: date,
    top_n: int = 10,
    num_clusters: int = 16,
    iterations: int = 3,
) -> DataFrame:
    """Recommend the ``top_n`` unwatched titles for each account with views before ``cutoff``.

    Accounts are assigned to ``num_clusters`` clusters over ``iterations`` k-means steps. Titles are
    ranked by viewer count in the account's cluster and then by overall popularity, so every list
    is full unless the account has watched nearly everything. Returns ``user_id``, a 1-based
    ``pick_rank``, and ``event_type``.
    """
    past_views = filter_account_views(events).filter(
        to_calendar_date("event_time") < cutoff
    )
    # A title's id is its popularity rank.
    watch_lists = build_watch_lists(past_views, [desc("users"), asc("event_type")])
    watched = watch_lists.seen.select("user_id", "title", "users")

    # Seed one cluster from each of the most popular titles.
    rarest_seed_title = F.max(when(col("title") < num_clusters, col("title")))
    initial_cluster = coalesce(
        rarest_seed_title, pmod(xxhash64("user_id"), lit(num_clusters))
    )
    assignments = checkpoint(
        watched.groupBy("user_id").agg(initial_cluster.alias("taste"))
    )
    for _ in range(iterations):
        assignments = checkpoint(
            _assign_nearest_clusters(
                watched, _count_cluster_viewers(watched, assignments), num_clusters
            )
        )
    rankings = lookup_side(
        _rank_titles_per_cluster(
            watch_lists, _count_cluster_viewers(watched, assignments), num_clusters
        )
    )

    def select_top_unwatched(df: DataFrame, is_hot_key: bool) -> DataFrame:
        unwatched = (
            df.withColumn("candidates", _candidate_ranks(top_n, is_hot_key))
            .select(
                "user_id",
                "taste",
                posexplode(array_prepend("candidates", col("place"))),
            )
            .groupBy("user_id", "taste", col("col").alias("place"))
            .agg(F.min("pos").alias("pos"))
            .filter(col("pos") > 0)
        )
        return top_n_per_key(unwatched, ["user_id"], [asc("place")], top_n, "pick_rank")

    watched_ranks = watched.join(assignments, "user_id").join(
        rankings, ["taste", "title"]
    )
    top_ranks = apply_per_key(
        watched_ranks.select("user_id", "taste", "place"),
        ["user_id"],
        select_top_unwatched,
    )
    # The join also drops ranks beyond the last title, which can only occur at the end of a list.
    return top_ranks.join(rankings, ["taste", "place"]).select(
        "user_id", "pick_rank", "event_type"
    )


def _count_cluster_viewers(watched: DataFrame, assignments: DataFrame) -> DataFrame:
    """Count ``viewers`` per ``title`` and cluster (``taste``), keeping its total ``users``."""
    grouped = watched.join(assignments, "user_id").groupBy("title", "users", "taste")
    return checkpoint(grouped.agg(count("*").alias("viewers")))


def _assign_nearest_clusters(
    watched: DataFrame, viewer_counts: DataFrame, num_clusters: int
) -> DataFrame:
    """Assign each ``user_id`` to the cluster (``taste``) with the highest cosine similarity."""
    # Down-weight widely watched titles, which say little about an account's preferences.
    squared_weight = 1 / sqrt(col("users") + SHRINKAGE)
    squared_norms = dict(
        viewer_counts.groupBy("taste")
        .agg(F.sum(col("viewers") ** 2 * squared_weight))
        .collect()
    )
    norms = lit(
        [math.sqrt(squared_norms.get(cluster, 1)) for cluster in range(num_clusters)]
    )
    cosine = col("viewers") * squared_weight / norms[col("taste").cast("int")]
    affinity = F.round(MAX_AFFINITY * cosine).cast("long")
    cluster_affinities = [
        F.max(when(col("taste") == cluster, affinity).otherwise(0))
        for cluster in range(num_clusters)
    ]
    affinities = viewer_counts.groupBy("title").agg(
        array(*cluster_affinities).alias("affinities")
    )
    sums = array(
        *[F.sum(col("affinities")[cluster]) for cluster in range(num_clusters)]
    )
    return (
        watched.join(lookup_side(affinities), "title")
        .groupBy("user_id")
        .agg(sums.alias("sums"))
        .select(
            "user_id", (array_position("sums", array_max("sums")) - 1).alias("taste")
        )
    )


def _rank_titles_per_cluster(
    watch_lists: WatchLists, viewer_counts: DataFrame, num_clusters: int
) -> DataFrame:
    """Return each ``title``, its ``event_type`` and its 0-based rank (``place``) per cluster."""
    sorted_titles = (
        watch_lists.titles.withColumn(
            "taste", explode(sequence(lit(0), lit(num_clusters - 1)))
        )
        .join(viewer_counts, ["title", "taste"], "left")
        .orderBy("taste", desc_nulls_last("viewers"), "title")
        .select("taste", "title", "event_type")
    )
    numbered = assign_ids(sorted_titles, "place", first=0)
    return numbered.withColumn("place", col("place") % max(watch_lists.title_count, 1))


def _candidate_ranks(top_n: int, is_hot_key: bool) -> Column:
    """Return ranks that, across an account's rows, cover its first ``top_n`` unwatched titles."""
    top_ranks = sequence(lit(0), lit(top_n - 1)).cast("array<long>")
    rank = col("place")
    if is_hot_key:
        # Each recommendation is in the first ``top_n`` ranks, overall or after a watched title.
        return concat(top_ranks, sequence(rank + 1, rank + top_n))
    # Each watched title shifts the last recommendation down by at most one rank.
    row_num = row_number().over(Window.partitionBy("user_id").orderBy(rank))
    extra_rank = array(top_n - 1 + row_num)
    return when(row_num == 1, concat(top_ranks, extra_rank)).otherwise(extra_rank)
