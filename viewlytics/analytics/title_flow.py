"""Title-to-title transition counts and PageRank scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, nullif

from viewlytics.operators.graph import page_rank
from viewlytics.operators.skew import apply_per_key
from viewlytics.operators.timeline import with_lag
from viewlytics.operators.views import has_account, filter_timed_views
from viewlytics.schema import DEVICE_KEY, VIEW_KEY
from viewlytics.scratch import checkpoint


def count_title_transitions(events: DataFrame) -> DataFrame:
    """Count transitions (``weight``) from a ``source`` to a ``target`` title on a user's device.

    Timestamp ties are broken by title. A device's first view and consecutive views of the same
    title get a null ``source`` and zero weight, so every title appears as a ``target``.
    """
    order_cols = ["event_time", "event_type"]

    def with_previous_title(df: DataFrame, split: bool) -> DataFrame:
        views = filter_timed_views(df).select(*DEVICE_KEY, *order_cols)
        # Duplicates add no transitions, so deduplicate only hot keys, where they could skew a task.
        views = views.distinct() if split else views
        return with_lag(
            views, DEVICE_KEY, order_cols, "event_type", "before", split=split
        )

    valid_events = events.filter(has_account()).dropna(subset=list(VIEW_KEY))
    source = nullif(col("before"), col("event_type"))
    return (
        apply_per_key(valid_events, DEVICE_KEY, with_previous_title)
        .select(source.alias("source"), col("event_type").alias("target"))
        .groupBy("source", "target")
        .agg(count("source").alias("weight"))
    )


def rank_titles_by_flow(events: DataFrame) -> DataFrame:
    """Rank titles by PageRank over the title transition graph.

    ``moves_in`` counts incoming transitions from other titles. ``flow_score`` is the PageRank: the
    title's stationary probability in a random walk over the transitions with occasional random
    jumps. Scores sum to 1.
    """
    transitions = checkpoint(count_title_transitions(events))
    titles = checkpoint(
        transitions.groupBy(col("target").alias("node")).agg(F.sum("weight"))
    )
    scores = page_rank(titles.select("node"), transitions.filter(col("weight") > 0))
    return titles.join(scores, "node").toDF("event_type", "moves_in", "flow_score")
