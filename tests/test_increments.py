"""Incremental jobs produce the same tables regardless of batching, reruns or interruptions."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.helpers import make_events_df, make_feed_df, collect_as_dict, rows
from viewlytics.plans import history, incremental
from viewlytics.sinks.store import Commit, table_scan


def april(day, hour=12):
    return datetime(2024, 4, day, hour)


def test_interrupted_daily_load_resumes_from_last_commit(spark, target, monkeypatch):
    base_event = {"event_time": april(1)}
    feed = make_feed_df(
        spark,
        [
            *(
                base_event,
                base_event | {"received_at": april(1, 23)},
                base_event | {"user_id": None},
            ),
            {"event_time": None, "received_at": april(2, 0)},
            base_event | {"received_at": april(4)},
            {"event_time": april(5)},
        ],
    )
    assert history.load_open_deliveries(feed, target, date(2024, 4, 1)) == [
        date(2024, 4, 1)
    ]

    original_publish = Commit.publish

    def interrupt_third_commit(commit):
        if commit.version == 2:
            raise KeyboardInterrupt
        original_publish(commit)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Commit, "publish", interrupt_third_commit)
        history.load_open_deliveries(feed, target, days_per_commit=1)

    assert history.load_open_deliveries(feed, target) == [
        date(2024, 4, 4),
        date(2024, 4, 5),
    ]
    assert history.load_open_deliveries(feed, target) == []
    assert sorted(rows(history.delivery_report(spark, target)).elements()) == [
        (date(2024, 4, 1), 3, 2, 1, 2),
        (date(2024, 4, 2), 1, 0, None, None),
        (date(2024, 4, 4), 1, 1, 3, 3),
        (date(2024, 4, 5), 1, 1, 4, 4),
    ]


def test_merge_latest_views_is_idempotent(spark, target):
    initial_views = [
        {"user_id": 1},
        {"user_id": 2},
        {"user_id": 3, "start_watching": None},
    ]
    incremental.store_latest_views(make_events_df(spark, initial_views), target)
    older_batch = make_feed_df(
        spark, [{"user_id": u, "event_time": datetime(2023, 1, 1)} for u in (1, 2, 4)]
    )
    newer_batch = make_feed_df(
        spark, [{"user_id": u, "event_time": april(1)} for u in (2, 3, 4)]
    )
    for batch in (older_batch, newer_batch, newer_batch, older_batch):
        incremental.merge_latest_views(batch, target)
    table = table_scan(spark, target, incremental.LATEST_VIEWS)
    assert rows(table, "user_id", "event_time", "outcome") == Counter(
        [
            (1, datetime(2024, 1, 1, 10), "kept"),
            (2, april(1), "updated"),
            (3, None, "kept"),
            (4, april(1), "inserted"),
        ]
    )


def test_province_summary_drops_user_only_when_no_views_remain_in_province(
    spark, target
):
    initial_views = [{}, {"event_type": "Sport"}, {"user_id": 2, "province": "isle"}]
    before = incremental.store_province_summary(
        make_events_df(spark, initial_views), target
    )
    updates = [
        {"user_id": u, "province": "south", "event_time": april(1)} for u in (1, 2)
    ]
    for _ in range(2):
        after = incremental.refresh_province_summary(
            make_feed_df(spark, updates), target
        )
        assert collect_as_dict(after, "province", "user_count") == {
            "North": 1,
            "South": 2,
        }
    assert collect_as_dict(before, "province", "user_count") == {"North": 1, "Isle": 1}


def test_merge_by_day_adds_files_only_to_partitions_with_new_rows(spark, target):
    def snapshot_files():
        return {
            (path, path.stat().st_mtime_ns) for path in Path(target).glob("*/*.parquet")
        }

    initial_views = [
        {"user_id": None, "start_watching": f"4/{day}/2024 12:00"} for day in (1, 2, 3)
    ]
    history.merge_by_day(make_events_df(spark, initial_views), target)
    before = snapshot_files()
    event_times = (april(1), april(2, 9), None)
    late_events = make_feed_df(
        spark, [{"user_id": None, "event_time": time} for time in event_times]
    )
    assert list(rows(history.merge_by_day(late_events, target))) == [
        (date(2024, 4, 2), 1)
    ]
    after = snapshot_files()
    assert before < after
    assert {path.parent.name for path, _ in after - before} == {"view_day=2024-04-02"}
    assert history.merge_by_day(late_events, target).isEmpty()
    assert snapshot_files() == after
