"""Tests that streaming output is independent of micro-batch boundaries and restarts."""

from collections import Counter
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest

from tests.helpers import (
    HEADER,
    assert_same_result,
    make_feed_df,
    rows,
    run_sql,
    write_files,
)
from viewlytics.queries import sql, streams
from viewlytics.sinks.store import Commit
from viewlytics.sources import tables
from viewlytics.streaming import ingest, reports, tracking
from viewlytics.streaming.replay import replay_feed
from viewlytics.streaming.runtime import Stream, await_all

NOON = datetime(2024, 4, 1, 12)


@pytest.fixture
def stream(spark, tmp_path, target):
    (tmp_path / "inbox").mkdir()
    return Stream(spark, str(tmp_path / "inbox"), target, state_partitions=2)


def deliver(stream, job, *views):
    make_feed_df(stream.spark, views).coalesce(1).write.mode("append").parquet(
        stream.source
    )
    queries = job(stream)
    await_all(queries)
    return queries


def after(**offset):
    return NOON + timedelta(**offset)


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (
            reports.report_hourly_audience,
            "hourly_audience",
            streams.STREAM_HOURLY_AUDIENCE_SQL,
        ),
        (tracking.track_sessions, "sessions", streams.STREAM_VIEWING_SESSIONS_SQL),
    ],
    ids=["hours", "sessions"],
)
def test_watermark_drops_no_rows_across_batches(
    spark, awkward_dir, target, job, table, statement
):
    stream = replay_feed(
        tables.view_feed(spark, awkward_dir), job, target, deliveries=9
    )
    assert_same_result(
        stream.store.read(table).toArrow(), run_sql(awkward_dir, statement)
    )
    expected_quarantined = run_sql(
        awkward_dir, f"FROM view_feed WHERE ({sql.IS_ON_TIME}) IS NOT TRUE"
    )
    assert_same_result(
        stream.store.read(ingest.QUARANTINE_TABLE).drop("reason").toArrow(),
        expected_quarantined,
    )


def test_dedup_state_is_retained_only_while_duplicates_can_arrive_on_time(stream):
    view = {"event_time": NOON}
    day_later = after(hours=24)
    send = partial(deliver, stream, ingest.drop_repeats)
    send(view, {"event_time": day_later})
    send({"event_time": day_later})
    send(
        view | {"received_at": day_later},
        view | {"received_at": day_later, "play_time_ms": 5},
    )
    send({"event_time": after(days=5)})
    (query,) = send(
        {"event_time": after(days=5)}, view | {"received_at": after(days=5)}
    )

    stored = rows(stream.store.read("views"), "event_time", "play_time_ms")
    assert stored == Counter(
        [(NOON, 1000), (NOON, 5), (day_later, 1000), (after(days=5), 1000)]
    )
    assert rows(stream.store.read(ingest.QUARANTINE_TABLE), "event_time", "reason") == {
        (NOON, "late"): 1
    }
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


@pytest.mark.parametrize(
    ("job", "table", "time"),
    [
        (ingest.drop_repeats, "views", "event_time"),
        (reports.report_hourly_audience, "hourly_audience", "hour_start"),
        (tracking.track_sessions, "sessions", "session_start"),
    ],
    ids=["repeats", "hours", "sessions"],
)
def test_rows_from_out_of_order_files_are_stored_or_quarantined(
    stream, caplog, job, table, time
):
    for days in (9, 10, 0, 11):
        deliver(stream, job, {"event_time": after(days=days)})
    assert rows(stream.store.read(table), time) == {
        (after(days=n),): 1 for n in (9, 10, 11)
    }
    quarantined = rows(
        stream.store.read(ingest.QUARANTINE_TABLE), "event_time", "reason"
    )
    assert quarantined == {(NOON, "out_of_order"): 1}
    assert "set aside 1 rows" in caplog.text


def test_quarantined_row_is_not_stored_even_if_spark_would_accept_it(stream):
    deliver(stream, ingest.drop_repeats, {"event_time": after(hours=25)})
    deliver(
        stream,
        ingest.drop_repeats,
        *[{"event_time": after(minutes=m)} for m in (59, 60)],
    )
    stored = rows(stream.store.read("views"), "event_time")
    assert stored == {(after(hours=25),): 1, (after(hours=1),): 1}
    assert rows(stream.store.read(ingest.QUARANTINE_TABLE), "event_time") == {
        (after(minutes=59),): 1
    }


def test_batch_pins_min_partition_num_to_default_parallelism(spark, stream):
    captured = []

    def capture_setting(_commit, batch):
        captured.append(batch.sparkSession.conf.get("spark.sql.files.minPartitionNum"))

    deliver(
        stream,
        lambda job: [job.apply_batches("probe", job.feed(), capture_setting)],
        {},
    )
    assert captured == [str(spark.sparkContext.defaultParallelism)]


def test_delayed_rows_merge_sessions_and_update_session_start(stream):
    send = partial(deliver, stream, tracking.track_sessions)
    send(*[{"event_time": after(minutes=m)} for m in (0, 60, 91)])
    send(
        *[
            {"event_time": after(minutes=m), "received_at": after(hours=5)}
            for m in (-10, 30, 60)
        ]
    )
    sessions = stream.store.read(tracking.SESSIONS_TABLE)
    assert rows(sessions, "session_start", "last_start", "start_count") == {
        (after(minutes=-10), after(minutes=60), 4): 1,
        (after(minutes=91), after(minutes=91), 1): 1,
    }


@pytest.fixture(params=["before", "after"])
def crash_at_next_commit(request, monkeypatch):
    """Return a callable that makes the next commit fail just before or just after publishing."""
    original_publish = Commit.publish

    def crash(commit):
        monkeypatch.setattr(Commit, "publish", original_publish)
        if request.param == "after":
            original_publish(commit)
        raise OSError("power cut")

    return partial(monkeypatch.setattr, Commit, "publish", crash)


def test_replayed_batch_is_appended_exactly_once(stream, crash_at_next_commit):
    # The unclosed quote is synthetic test data.
    write_files(Path(stream.source), first=f'{HEADER}\n1\n1\n"2\n')
    crash_at_next_commit()
    with pytest.raises(Exception, match="power cut"):
        await_all(ingest.ingest_damaged_files(stream))
    write_files(Path(stream.source), second=f"{HEADER}\n3.9\n")
    await_all(ingest.ingest_damaged_files(stream))
    assert rows(stream.store.read("views"), "user_id") == {(1,): 2, (3,): 1}
    assert rows(stream.store.read("quarantine"), "line_no", "reason") == {
        (4, "bad_quotes"): 1
    }


def test_replayed_batch_is_counted_exactly_once(stream, crash_at_next_commit):
    send = partial(deliver, stream, reports.report_hourly_quality)
    crash_at_next_commit()
    with pytest.raises(Exception, match="power cut"):
        send({"event_time": NOON})
    send({"event_time": after(minutes=1)})
    assert rows(stream.store.read("hourly_quality"), "hour_start", "row_count") == {
        (NOON, 2): 1
    }


def test_running_job_processes_new_files_and_preserves_session_config(spark, stream):
    original_settings = spark.conf.getAll
    running_stream = Stream(
        spark, stream.source, stream.target, "100 milliseconds", state_partitions=2
    )
    (query,) = tracking.track_latest_views(running_stream)
    try:
        for minutes, latest in ((5, 5), (1, 5), (9, 9)):
            batch = make_feed_df(spark, [{"event_time": after(minutes=minutes)}])
            batch.write.mode("append").parquet(stream.source)
            query.processAllAvailable()
            stored = rows(stream.store.read("latest_views"), "event_time")
            assert stored == {(after(minutes=latest),): 1}
    finally:
        query.stop()
    assert spark.conf.getAll == original_settings


def test_duplicates_are_partially_aggregated_before_shuffle(spark, stream):
    duplicates = make_feed_df(spark, [{"event_time": NOON}] * 5000)
    duplicates.coalesce(1).write.mode("append").parquet(stream.source)
    queries = ingest.drop_repeats(stream)
    await_all(queries)
    assert rows(stream.store.read("views"), "event_time") == {(NOON,): 1}
    _, before_shuffle = queries[0]._jsq.explainInternal(False).split("Exchange")
    assert "partial_min" in before_shuffle


def test_replayed_batch_rows_are_not_dropped_as_duplicates(
    stream, crash_at_next_commit
):
    send = partial(deliver, stream, reports.report_hourly_audience)
    view = {"event_time": NOON}
    crash_at_next_commit()
    with pytest.raises(Exception, match="power cut"):
        send(view, view)
    send(view, view | {"play_time_ms": 5}, view | {"user_id": None, "play_time_ms": -5})
    assert rows(stream.store.read("hourly_audience")) == {(NOON, "Live", 3, 2, 1005): 1}


def test_initial_watermark_keeps_events_at_or_before_epoch(stream):
    times = [datetime(1969, 7, 20, 20), datetime(1970, 1, 1)]
    for time in times:
        deliver(stream, reports.report_hourly_audience, {"event_time": time})
    assert rows(stream.store.read("hourly_audience")) == {
        (t, "Live", 1, 1, 1000): 1 for t in times
    }
