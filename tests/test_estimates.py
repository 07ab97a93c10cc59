"""Sketches and samples stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.helpers import collect_as_dict, rows, run_sql
from viewlytics.analytics import estimates
from viewlytics.queries import audience, sql
from viewlytics.sources import tables


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated, exact):
    """Assert that counts in the last column are within tolerance and all other columns match."""
    estimated, exact = (
        {row[:-1]: row[-1] for row in rows(result)} for result in (estimated, exact)
    )
    assert estimated.keys() == exact.keys()
    errors = [(abs(estimated[key] - count), count) for key, count in exact.items()]
    assert all(error <= max(0.15 * count, 3) for error, count in errors)
    assert sum(error <= max(0.05 * count, 1) for error, count in errors) >= 0.95 * len(
        errors
    )


def test_users_by_title(spark, data_dir):
    exact_sql = f"""SELECT event_type, count(*), count(DISTINCT user_id)
                FROM {sql.fill_defaults("view_events")} GROUP BY ALL"""
    assert_close_counts(
        audience.approx_users_by_title(spark, data_dir), run_sql(data_dir, exact_sql)
    )


def test_users_by_title_at_high_cardinality(spark):
    events = spark.range(2_000_000).select(
        (col("id") % 20).cast("string").alias("event_type"), col("id").alias("user_id")
    )
    exact_df = events.groupBy("event_type").agg(F.count("*"), F.count("user_id"))
    assert_close_counts(estimates.approx_users_by_title(events), exact_df)


MONTHLY_AUDIENCE = f"""
SELECT province, date_trunc('month', event_time)::DATE AS month_start,
       count(DISTINCT event_time::DATE), count(DISTINCT user_id)
FROM {sql.CLEAN_EVENTS} WHERE event_time IS NOT NULL GROUP BY province, ROLLUP (month_start)
"""


def test_monthly_audience(spark, data_dir):
    estimated = audience.mergeable_monthly_audience(spark, data_dir)
    assert_close_counts(estimated, run_sql(data_dir, MONTHLY_AUDIENCE))


def test_daily_sketches_merge_overlapping_batches(spark, awkward_dir, target):
    events = tables.view_events(spark, awkward_dir)
    for batch in (
        events.filter("user_id < 20"),
        events.filter("user_id > 10 OR user_id IS NULL"),
    ):
        estimates.add_to_daily_audience(batch, target)
    exact = run_sql(awkward_dir, MONTHLY_AUDIENCE)
    assert_close_counts(estimates.monthly_audience(spark, target), exact)


def test_play_time_quantiles(spark, data_dir):
    exact_sql = f"""SELECT content_type, device_type, list(play_time_ms ORDER BY play_time_ms)
                FROM {sql.fill_defaults("view_events WHERE play_time_ms IS NOT NULL")} GROUP BY ALL"""
    groups = {
        (content_type, device): values
        for content_type, device, values in rows(run_sql(data_dir, exact_sql))
    }
    for content_type, device, n, *quantiles in rows(
        audience.approx_play_time_quantiles(spark, data_dir)
    ):
        values = groups.pop((content_type, device))
        assert n == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in values
            assert bisect_left(values, value) <= (probability + 0.002) * n + 1
            assert bisect_right(values, value) >= (probability - 0.002) * n - 1
    assert not groups


def test_heavy_hitters(spark, data_dir):
    events = run_sql(data_dir, f"SELECT {sql.KEY_COLUMN_LIST} FROM view_events")
    exact_freqs = {
        (column, str(value)): count / len(events)
        for column in events.column_names
        for (value,), count in rows(events, column).items()
        if value is not None
    }
    heavy_hitters = rows(audience.heavy_hitters(spark, data_dir))
    approx_freqs = {
        (column, value): count / len(events) for column, value, count in heavy_hitters
    }
    assert {
        key for key, freq in exact_freqs.items() if freq >= 0.01
    } <= approx_freqs.keys()
    assert all(
        exact_freqs[key] >= 0.005 and abs(exact_freqs[key] - approx_freqs[key]) <= 0.005
        for key in approx_freqs
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    value = when(row_id % 100 == 0, -1).when(row_id % 202 == 1, -2).otherwise(row_id)
    df = spark.range(0, 1_000_000, numPartitions=50).select(value.alias("value"))
    actual = collect_as_dict(
        estimates.heavy_hitters(df, ["value"]), "frequent_value", "approx_rows"
    )
    assert actual == {"-1": pytest.approx(10_000, abs=5_000)}


def test_user_panel_is_deterministic_ten_percent_sample_with_full_histories(
    spark, data_dir, target
):
    events = tables.view_events(spark, data_dir).filter("user_id > 0")
    population = collect_as_dict(events.groupBy("user_id").count(), "user_id", "count")
    panel = collect_as_dict(
        audience.user_panel_sample(spark, data_dir), "user_id", "row_count"
    )
    assert abs(len(panel) - 0.1 * len(population)) <= 1 + 1.2 * len(population) ** 0.5
    assert panel.items() <= population.items()

    tv_events = events.filter("device_type = 'TV'").repartition(5)
    stored = estimates.store_user_panel(tv_events, target)
    assert rows(stored) == rows(tv_events.filter(col("user_id").isin(*panel)))
