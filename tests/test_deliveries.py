"""Test delivery data quality checks against manually computed results."""

from tests.helpers import make_df, rows
from viewlytics.analytics.deliveries import measure_distribution_drift


def test_drift_reports_renamed_value_and_ignores_row_count(spark):
    baseline_df = make_df(
        spark, kind=["Live"] * 4 + ["Clip"] * 2 + [None] * 2, level=[1, 2] * 4
    )
    delivery_df = make_df(spark, kind=["LIVE", "live", "Clip", None], level=[1, 2] * 2)
    assert set(
        rows(measure_distribution_drift(baseline_df, delivery_df, ["kind", "level"]))
    ) == {
        ("kind", 0.5, "Live", 2, 1),
        ("level", 0, None, 0, 0),
    }


def test_empty_delivery_reports_all_baseline_values_missing(spark):
    baseline_df = make_df(spark, kind=["Live", "Clip"])
    drift_df = measure_distribution_drift(baseline_df, baseline_df.limit(0), ["kind"])
    assert list(rows(drift_df)) == [("kind", None, None, 0, 2)]
