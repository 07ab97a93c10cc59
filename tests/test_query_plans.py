"""Check report plans for column pruning, predicate pushdown and JVM-only execution."""

import re

import pytest

from tests.helpers import get_physical_plan
from viewlytics.queries.registry import get_all_queries
from viewlytics.schema import VIEW_KEY

REQUIRED_COLUMNS = {
    "approx_play_time_quantiles": {"content_type", "device_type", "play_time_ms"},
    "heavy_hitters": set(VIEW_KEY),
    "merged_key_audit": set(VIEW_KEY),
    "recovery_effect_on_audience": {"user_id", "province"},
    "repair_packed_by_position": {"row_id", "user_id"},
    "rolling_active_users": {"user_id", "start_watching"},
    "top_titles_by_province": {"user_id", "province", "event_type"},
    "user_province_history": {"user_id", "start_watching", "province"},
    "users_by_content_type": {*VIEW_KEY, "start_watching", "content_type"},
}


@pytest.mark.parametrize("name", REQUIRED_COLUMNS)
def test_report_scans_only_required_columns_and_uses_no_python_udfs(
    spark, awkward_dir, name
):
    plan = get_physical_plan(get_all_queries()[name](spark, awkward_dir))
    scans = " ".join(re.findall(r"FileScan parquet \[(.*?)\]", plan))
    assert set(re.findall(r"(\w+)#", scans)) == REQUIRED_COLUMNS[name]
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoop", plan)


def test_account_filter_is_pushed_down_and_timestamps_are_parsed_once(
    spark, awkward_dir
):
    plan = get_physical_plan(get_all_queries()["weekly_retention"](spark, awkward_dir))
    assert "GreaterThan(user_id,0)" in plan
    assert plan.count("RLIKE") == 1
