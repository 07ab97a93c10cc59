"""Tests for the options and error cases of the general-purpose operators."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, spark_partition_id, when

from tests.helpers import make_df, collect_as_dict, get_physical_plan, rows
from viewlytics.operators import (
    cleaning,
    columns,
    dedup,
    limits,
    numbering,
    quality,
    skew,
)
from viewlytics.operators.rows import TOP_K_POSITIONS, rows_at


def test_rename_columns_is_simultaneous_and_matches_exact_names(spark):
    df = make_df(spark, **{"a": [1], "b": [2], "c.d": [3], "E": [4]})
    renamed = columns.rename_columns(
        df, {"a": "b", "b": "a", "c.d": "c", "e": "x", "absent": "y"}
    )
    assert renamed.columns == ["b", "a", "c", "E"]


def test_errors_list_missing_and_conflicting_columns(spark):
    df = make_df(spark, a=[1], b=[2])
    with pytest.raises(ValueError, match="city, province"):
        columns.project_columns(df, ["a", "city", "province"])
    with pytest.raises(ValueError, match="typo"):
        columns.drop_columns(df, ["typo"])
    with pytest.raises(ValueError, match="columns: b"):
        columns.join_derived_columns(df, df, ["a"])


def test_cleaning_skips_missing_columns(spark):
    df = make_df(spark, province=["north"])
    cleaned = cleaning.clip_non_negative(
        cleaning.parse_timestamp(df, "time"), ["user_id"]
    )
    assert cleaning.derive_location(cleaned).toArrow().to_pylist() == [
        {"province": "north"}
    ]


def test_fill_by_type_fills_defaults_and_preserves_dtypes(spark):
    types = ["string", "int", "double", "timestamp_ntz", "date", "boolean"]
    df = spark.range(1).select(
        *[lit(None).cast(dtype).alias(f"a {dtype}.") for dtype in types]
    )
    filled = cleaning.fill_by_type(df)
    assert filled.dtypes == df.dtypes
    assert list(rows(filled)) == [
        ("unknown", 0, 0.0, datetime(1970, 1, 1), date(1970, 1, 1), None)
    ]


def test_only_nan_becomes_null(spark):
    df = make_df(spark, x=[float("nan"), float("inf"), 1.5, None], text=["nan"] * 4)
    expected = {(None, "nan"): 2, (float("inf"), "nan"): 1, (1.5, "nan"): 1}
    assert rows(cleaning.nan_to_null(df)) == expected


@pytest.mark.parametrize("values", [{"user_id": [2**31]}, {"city": ["x" * 255 + " "]}])
def test_conform_schema_raises_instead_of_truncating(spark, values):
    df = make_df(spark, **values)
    with pytest.raises(Exception, match=f"{df.columns[0]} does not fit"):
        limits.conform_schema(df, limits.target_schema(df)).collect()


def test_quality_checks_on_empty_input(spark):
    empty_df = make_df(spark, user_id=[1]).limit(0)
    with pytest.raises(quality.EmptyInputError):
        quality.require_non_empty(empty_df)
    assert list(rows(quality.range_check(empty_df, "user_id", 0, 1))) == [(True, 0)]
    assert list(rows(quality.duplicate_count(empty_df))) == [(0,)]
    assert list(rows(quality.type_profile(empty_df))) == [("user_id", 0, 0, 0, "empty")]


def test_keep_latest_prefers_null_time_unless_nulls_first_is_false(spark):
    df = make_df(spark, key=[1] * 4, time=[1, 2, 2, None], value=["a", "c", "b", "d"])
    assert dedup.keep_latest(df, ["key"], "time").first().value == "d"
    assert (
        dedup.keep_latest(df, ["key"], "time", nulls_first=False).first().value == "b"
    )
    assert dedup.keep_earliest(df, ["key"], "time").first().value == "a"


def test_keep_latest_applies_window_group_limit_before_shuffle(spark):
    df = spark.range(100).select((col("id") % 3).alias("key"), col("id").alias("time"))
    _, before_shuffle = get_physical_plan(dedup.keep_latest(df, ["key"], "time")).split(
        "Exchange"
    )
    assert "WindowGroupLimit" in before_shuffle


def test_assigned_ids_are_contiguous_and_ordered_by_batch(spark):
    df = spark.range(0, 5000, numPartitions=9).filter(
        "id % 7 > 0 AND id NOT BETWEEN 900 AND 2500"
    )
    days = df.select((col("id") % 3).alias("day"))
    actual = sorted(
        rows(numbering.assign_ids(days, first=11, batch=["day"])).elements()
    )
    assert [id_ for id_, _ in actual] == list(range(11, 11 + df.count()))
    assert [day for _, day in actual] == sorted(day for _, day in actual)


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_follow_sort_order_with_many_duplicates(spark, partitions):
    value = when(col("id") >= 5000, col("id") % 50).when(col("id") > 2, 20)
    df = spark.range(0, 6000, numPartitions=partitions).select(value.alias("value"))
    sorted_values = [*sorted([20] * 4997 + list(range(50)) * 20), None, None, None]
    keyed = numbering.surrogate_key(df, ["value"])
    assert collect_as_dict(keyed, "id", "value") == dict(enumerate(sorted_values, 1))


def test_rows_at_finds_positions_beyond_top_k_limit(spark):
    df = spark.range(2 * TOP_K_POSITIONS).select((-2 * col("id")).alias("row_id"))
    actual = rows_at(df, ["row_id"], [0, 2 * TOP_K_POSITIONS - 1, 2 * TOP_K_POSITIONS])
    assert set(rows(actual)) == {
        (0, 2 - 4 * TOP_K_POSITIONS),
        (2 * TOP_K_POSITIONS - 1, 0),
    }


def test_repeat_rows_distributes_large_repeat_counts_across_tasks(spark):
    count = 20 * skew.COPIES_PER_CHUNK + 1
    repeated = skew.repeat_rows(
        make_df(spark, key=["a", "b", "c"], n=[count, 2, 0]), "n", "i"
    )
    actual = (
        repeated.withColumn("task", spark_partition_id())
        .groupBy("key")
        .agg(F.count("*"), count_distinct("i"), F.max("i"), count_distinct("task") > 3)
    )
    assert rows(actual) == Counter(
        [("a", count, count, count - 1, True), ("b", 2, 2, 1, False)]
    )
