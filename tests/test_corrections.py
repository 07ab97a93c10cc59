"""Tests for jobs that update stored tables: star schema loads, delivery rollback, account erasure."""

from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import make_events_df, make_feed_df, make_df, collect_as_dict, rows
from viewlytics.plans import erasure, rollback, star_schema
from viewlytics.scratch import discard_scratch, create_scratch_dir
from viewlytics.sinks.store import Commit, TableStore, table_scan


@pytest.fixture
def stopped(monkeypatch):
    """Return a function that runs a job and interrupts it just before it publishes its commit."""

    def interrupt_publish(_commit):
        raise KeyboardInterrupt

    def run_interrupted(job, *args):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(Commit, "publish", interrupt_publish)
            job(*args)

    return run_interrupted


def test_star_schema_load_is_idempotent_with_stable_surrogate_keys(
    spark, target, stopped
):
    export_df = make_events_df(
        spark, [{}, {}, {"user_id": None, "event_type": None, "city": "PORT"}]
    )
    feed_df = make_feed_df(
        spark, [{"user_id": 2, "session_id": "a0"}, {"event_type": "Arts"}]
    )
    assert star_schema.add_to_star(export_df, target, "export")
    title_keys = collect_as_dict(
        table_scan(spark, target, "title"), "member", "member_key"
    )
    stopped(star_schema.add_to_star, feed_df, target, "feed")
    assert table_scan(spark, target, star_schema.STAR_FACT).count() == 3
    assert [star_schema.add_to_star(feed_df, target, "feed") for _ in range(2)] == [
        True,
        False,
    ]

    assert sorted(title_keys.values()) == [1, 2]
    assert set(rows(star_schema.dimension_report(spark, target))) == {
        ("device", "d1", 1, 1, 4, 2),
        ("device", "a0", 2, 2, 1, 1),
        ("title", "News", title_keys["News"], 1, 3, 2),
        ("title", "unknown", title_keys["unknown"], 1, 1, 1),
        ("title", "Arts", 3, 2, 1, 1),
        ("location", "North, Port", 1, 1, 5, 3),
    }


def test_delivery_rollback_restores_superseded_records(spark, target, stopped):
    def make_view(user_id, event_day, received_day):
        timestamps = {
            "event_time": datetime(2024, 4, event_day),
            "received_at": datetime(2024, 4, received_day),
        }
        return {"user_id": user_id} | timestamps

    days_by_user = {
        1: [(6, 6), (7, 7)],
        2: [(7, 7)],
        3: [(7, 7), (8, 8)],
        4: [(7, 7), (7, 8)],
        5: [(6, 6)],
    }
    feed_df = make_feed_df(
        spark,
        [
            make_view(user_id, *pair)
            for user_id, pairs in days_by_user.items()
            for pair in pairs
        ],
    )
    before_df = rollback.store_deliveries(feed_df, target)
    delivery_date = date(2024, 4, 7)
    stopped(rollback.withdraw_delivery, spark, target, delivery_date)
    assert rows(table_scan(spark, target, "latest_views")) == rows(before_df)
    assert [
        rollback.withdraw_delivery(spark, target, delivery_date) for _ in range(2)
    ] == [True, False]

    changes_df = rollback.compare_latest_views(
        before_df, table_scan(spark, target, "latest_views")
    )
    assert set(rows(changes_df, "user_id", "event_time", "outcome")) == {
        (1, datetime(2024, 4, 6), "reverted"),
        (2, None, "removed"),
        (3, datetime(2024, 4, 8), "kept"),
        (4, datetime(2024, 4, 7), "kept"),
        (5, datetime(2024, 4, 6), "kept"),
    }
    assert rollback.withdraw_delivery(spark, target, date(2024, 4, 8))
    for table in ("latest_views", rollback.DELIVERED_VIEWS):
        assert rows(table_scan(spark, target, table), "user_id") == {(1,): 1, (5,): 1}


def users_in_any_file(target):
    tables = map(pq.read_table, Path(target).rglob("*.parquet"))
    return {
        u
        for t in tables
        if "user_id" in t.column_names
        for u in t["user_id"].to_pylist()
    }


def test_erased_accounts_are_physically_deleted_only_after_purge(spark, stopped):
    target = create_scratch_dir(spark, "erasure")
    views = [
        {},
        {"user_id": None},
        *[{"user_id": 2, "province": "south"}] * 2,
        {"user_id": 3},
    ]
    erasure.store_audience(make_events_df(spark, views), target)
    requests_df = make_df(spark, user_id=[2, 2, 3, 9, 0, -1, None])
    stopped(erasure.erase_accounts, requests_df.filter("user_id = 2"), target)
    assert table_scan(spark, target, erasure.VIEW_HISTORY).count() == 5

    report = erasure.erase_accounts(requests_df, target)
    assert (report.rows_erased, report.rows_left, len(report.folders_to_purge)) == (
        3,
        2,
        4,
    )
    assert list(rows(table_scan(spark, target, "users_by_province"))) == [("North", 2)]
    assert users_in_any_file(target) == {0, 1, 2, 3}

    rerun_report = erasure.erase_accounts(
        requests_df, target, purge=partial(discard_scratch, spark)
    )
    assert rerun_report == erasure.ErasureReport(0, 2, [])
    assert users_in_any_file(target) == {0, 1}
    assert TableStore(spark, target).snapshot().version == 2


def test_discard_scratch_rejects_paths_not_owned_by_current_run(spark, tmp_path):
    scratch_dir = create_scratch_dir(spark, "probe")
    for path in (str(tmp_path), f"{scratch_dir}/..", f"{scratch_dir}-other/rows"):
        with pytest.raises(PermissionError):
            discard_scratch(spark, path)
    assert tmp_path.exists()
