"""Tests that splitting a key's history across tasks to handle skew does not change results."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when

from tests.awkward_data import SKEWED_KEY
from tests.helpers import make_events_df, make_df, get_physical_plan, rows
from viewlytics.analytics import audits, concurrency, engagement
from viewlytics.models import unusual_accounts
from viewlytics.operators import timeline
from viewlytics.operators.skew import apply_per_key, split_busy_keys
from viewlytics.schema import VIEW_KEY
from viewlytics.sources import tables


@pytest.fixture(scope="module")
def history(spark):
    rng = random.Random(0)
    starts = [
        datetime(2024, 3, 9) + timedelta(minutes=rng.randrange(4000))
        for _ in range(600)
    ]
    return make_df(
        spark,
        key=[rng.choice(["a", "a", "b", None]) for _ in starts],
        start=[None if rng.random() < 0.02 else start for start in starts],
        end=[
            start + timedelta(minutes=rng.choice([0, 1, 5, 5, 5, 90]))
            for start in starts
        ],
        serial=list(range(len(starts))),
        value=[rng.choice([None, -2, 1, 5, 9]) for _ in starts],
    )


@pytest.mark.parametrize("aggregate", [F.sum, F.max])
@pytest.mark.parametrize(
    "options", [{}, {"include_current": False}, {"newest_first": True}]
)
def test_with_running_aggregate_split_matches_unsplit(history, aggregate, options):
    args = (history, ["key"], ["start", "serial"], "total", aggregate, col("value"))
    unsplit, split = (
        timeline.with_running_aggregate(*args, split=s, **options)
        for s in (False, True)
    )
    assert rows(split) == rows(unsplit)


def test_with_lag_split_matches_unsplit(history):
    args = (history, ["key"], ["start", "serial"], "value", "before")
    unsplit, split = (timeline.with_lag(*args, split=s) for s in (False, True))
    assert rows(split) == rows(unsplit)


def test_merge_intervals_split_matches_unsplit(history):
    args = (history.dropna(subset="start"), ["key"], "start", "end", 120, ["value"])
    unsplit, split = (timeline.merge_intervals(*args, split=s) for s in (False, True))
    assert rows(split) == rows(unsplit)


def test_only_hot_key_is_classified_as_skewed(spark, awkward_dir):
    events = tables.view_events(spark, awkward_dir)
    non_skewed_df, skewed_df = split_busy_keys(events, VIEW_KEY)
    assert set(rows(skewed_df, *VIEW_KEY)) == {tuple(SKEWED_KEY.values())}
    assert rows(non_skewed_df) + rows(skewed_df) == rows(events)


@pytest.mark.parametrize("count", [3_000_000, 6_000_000])
def test_partition_size_stays_bounded_as_input_grows(spark, count):
    def count_rows_per_partition(views, _split):
        return views.groupBy(spark_partition_id()).count()

    views = spark.range(count).select((col("id") % 100_000).alias("user_id"))
    sizes = [
        row["count"]
        for row in apply_per_key(views, ["user_id"], count_rows_per_partition).collect()
    ]
    assert sum(sizes) == count
    assert max(sizes) < 300_000


def test_keys_exceeding_task_size_are_skewed_regardless_of_row_share(spark):
    user_id = when(col("id") < 6_000_000, col("id") % 20).otherwise(col("id"))
    views = spark.range(6_001_000).select(nullif(user_id, lit(0)).alias("user_id"))
    non_skewed_df, skewed_df = split_busy_keys(views, ["user_id"])
    assert non_skewed_df.count() == 1_000
    assert skewed_df.count() == 6_000_000


@pytest.mark.parametrize(
    "report",
    [
        audits.ambiguous_latest_views,
        concurrency.simultaneous_devices,
        engagement.first_and_latest_views,
        engagement.province_history,
        engagement.user_profiles,
        engagement.viewing_sessions,
        unusual_accounts.account_signals,
    ],
)
def test_non_skewed_keys_are_shuffled_once(spark, report):
    assert (
        get_physical_plan(report(make_events_df(spark, [{}, {"user_id": 2}]))).count(
            "Exchange"
        )
        == 1
    )
