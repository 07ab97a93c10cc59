"""Test reports against hand-computed results on small synthetic datasets."""

from collections import Counter
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import EVENT_SCHEMA, FEED_SCHEMA, HEADER, DEFAULT_VIEW, rows
from viewlytics.operators import dedup, skew
from viewlytics.queries.registry import get_all_queries
from viewlytics.schema import HEADER_MAPPING, VIEW_COLUMNS
from viewlytics.scratch import checkpoint

MINUTE_MS = 60_000


@pytest.fixture
def report(spark, tmp_path):
    """Run a registered query on the given tables and return its rows, unordered."""

    def run_query(name, *columns, **tables):
        for table_name, table in tables.items():
            pq.write_table(table, tmp_path / f"{table_name}.parquet")
        return rows(get_all_queries()[name](spark, str(tmp_path)), *columns)

    return run_query


@pytest.fixture(params=["ordinary", "busy"])
def any_key(request, monkeypatch):
    """Run a test with both the regular plan and the skewed-key plan."""
    if request.param == "busy":
        monkeypatch.setattr(
            skew, "split_busy_keys", lambda df, _keys: (df.limit(0), df)
        )


def at(start_time, day=1, **overrides):
    return {"start_watching": f"1/{day}/2024 {start_time}"} | overrides


def time(hour, minute=0, day=1):
    return datetime(2024, 1, day, hour, minute)


def events(*views):
    return pa.Table.from_pylist([DEFAULT_VIEW | view for view in views], EVENT_SCHEMA)


def feed(*views):
    return pa.Table.from_pylist([DEFAULT_VIEW | view for view in views], FEED_SCHEMA)


def files(*contents):
    return pa.Table.from_pylist(
        [
            {"file_id": file_id, "line_no": line_no, "line": line}
            for file_id, lines in enumerate(contents, 1)
            for line_no, line in enumerate(lines, 1)
        ]
    )


def test_gap_of_exactly_thirty_minutes_does_not_split_session(report, any_key):
    views = [
        at(start_time, play_time_ms=10 * MINUTE_MS)
        for start_time in ("10:00", "10:00", "10:40")
    ]
    view_after_gap = at("11:20:01", play_time_ms=-5)
    next_start = datetime(2024, 1, 1, 11, 20, 1)
    assert report(
        "viewing_sessions", view_events=events(*views, view_after_gap)
    ) == Counter(
        [
            (1, "d1", time(10), time(10, 50), 2, 20 * MINUTE_MS),
            (1, "d1", next_start, next_start, 1, 0),
        ]
    )


def test_returning_to_province_starts_new_validity_period(report, any_key):
    provinces = {
        "1:00": "north",
        "2:00": "NORTH",
        "3:00": "south",
        "4:00": "north",
        "5:00": None,
    }
    views = [
        at(start_time, province=name)
        for start_time, name in [*provinces.items(), ("3:00", "west")]
    ]
    columns = "valid_from", "valid_to", "province"
    assert report(
        "user_province_history", *columns, view_events=events(*views)
    ) == Counter(
        [
            (time(1), time(3), "North"),
            (time(3), time(4), "South"),
            (time(4), None, "North"),
        ]
    )


def test_back_to_back_views_are_not_concurrent(report):
    hour_long_views = [
        at(start_time, play_time_ms=60 * MINUTE_MS)
        for start_time in ("10:00", "10:00", "11:00", "23:30")
    ]
    views = events(*hour_long_views, at("0:29", day=2), at("0:30", day=2))
    assert report("peak_concurrent_views", view_events=views) == Counter(
        [
            ("Live", date(2024, 1, 1), 1, time(10)),
            ("Live", date(2024, 1, 2), 2, time(0, 29, day=2)),
        ]
    )


def test_simultaneous_devices_require_at_least_one_millisecond_of_overlap(
    report, any_key
):
    views = [
        at("10:00", user_id=user, play_time_ms=MINUTE_MS + user - 1)
        for user in (1, 2, 3)
    ]
    views += [
        at("10:01", user_id=1, session_id="d2"),
        at("10:01", user_id=2, session_id="d2"),
    ]
    views += [at("10:01", user_id=3), at("10:01", user_id=3, session_id="unknown")]
    assert report("simultaneous_device_use", view_events=events(*views)) == {
        (2, 2, time(10, 1)): 1
    }


def test_backfill_uses_last_known_user_as_of_event_time(report, any_key):
    known = [at("2:00", user_id=8), at("2:00", user_id=7), at("3:00", user_id=0)]
    missing = [
        at(start_time, user_id=None) for start_time in ("1:00", "2:00", "4:00", "4:00")
    ]
    assert report(
        "missing_user_backfill", view_events=events(*known, *missing)
    ) == Counter(
        [
            ("d1", time(1), 1, None, None),
            ("d1", time(2), 1, 7, time(2)),
            ("d1", time(4), 2, 7, time(2)),
        ]
    )


def test_rolling_active_users_use_7_and_28_day_windows(report, any_key):
    user_by_day = {1: 1, 7: 2, 8: 2, 28: 3, 29: 3}
    views = events(
        *[at("0:00", day, user_id=user) for day, user in user_by_day.items()]
    )
    counts = {
        1: (1, 1, 1, 1),
        7: (1, 2, 2, 1),
        8: (1, 1, 2, 0),
        28: (1, 1, 3, 1),
        29: (1, 1, 2, 0),
    }
    expected = [
        (date(2024, 1, day), *user_counts) for day, user_counts in counts.items()
    ]
    assert report("rolling_active_users", view_events=views) == Counter(expected)


def test_retention_weeks_start_on_monday(report):
    views = events(
        at("23:59", 7), at("0:00", 8), at("0:00", user_id=2), at("0:00", 8, user_id=3)
    )
    first_week = date(2024, 1, 1)
    second_week = date(2024, 1, 8)
    assert report("weekly_retention", view_events=views) == Counter(
        [
            (first_week, 0, 2, 2, 1.0),
            (first_week, 1, 1, 2, 0.5),
            (second_week, 0, 1, 1, 1.0),
        ]
    )


def test_funnel_requires_episode_order_but_allows_equal_timestamps(report, any_key):
    episodes_by_user = {
        1: [(1, "1:00"), (2, "1:00"), (3, "2:00"), (5, "3:00")],
        2: [(2, "1:10"), (1, "1:20"), (3, "1:30"), (3, "2:10"), (2, "2:20")],
        3: [(2, "1:00"), (3, "2:00")],
    }
    views = [
        at(start_time, user_id=user, event_type=f"Saga Ep {episode}")
        for user, episodes in episodes_by_user.items()
        for episode, start_time in episodes
    ]
    edge_cases = [
        at("1:00", event_type=title) for title in ("Saga Ep 01", " Ep 1", "saga Ep 2")
    ]
    assert report("episode_funnel", view_events=events(*views, *edge_cases)) == Counter(
        [
            ("Saga", 1, 2, 2, 1.0),
            ("Saga", 2, 3, 2, 1.0),
            ("Saga", 3, 3, 1, 0.5),
            ("Saga", 5, 1, 0, 0.0),
            ("saga", 2, 1, 0, None),
        ]
    )


def test_dedup_strategy_changes_user_province(report):
    null_time_view = {"start_watching": None, "province": "west"}
    views = events(
        at("1:00"), at("2:00", province="south"), null_time_view, at("1:00", user_id=2)
    )
    assert report("dedup_effect_on_audience", view_events=views) == Counter(
        [("North", 2, 2, 1), ("South", 1, 0, 0), ("West", 1, 0, 1)]
    )


def test_null_filling_and_clipping_cause_key_collisions(report):
    views = [{"user_id": user} for user in (None, -1, -1, 0, 5, 5)]
    views += [{"session_id": None}, {"session_id": "unknown"}, {"event_type": None}]
    assert report("merged_key_audit", view_events=events(*views)) == Counter(
        [(0, "d1", "News", 3, 4), (1, "unknown", "News", 2, 2)]
    )


def test_only_distinct_rows_at_latest_timestamp_are_ambiguous(report):
    views = [at("2:00"), at("2:00"), at("2:00", city=None), at("1:00", city="hill")]
    views += [
        *[at("2:00", user_id=2)] * 2,
        at("1:00", user_id=2),
        at("1:00", user_id=2, city="x"),
    ]
    actual = report("ambiguous_latest_views", view_events=events(*views))
    assert actual == {(1, "d1", "News", time(2), 3, 2): 1}


def test_households_span_provinces_and_ignore_placeholder_devices(report):
    devices = [
        (1, "tv", "north"),
        (2, "tv", "south"),
        (2, "pad", "south"),
        (3, "pad", "north"),
    ]
    devices += [(4, "unknown", "north"), (5, "unknown", "north")]
    views = [
        dict(zip(("user_id", "session_id", "province"), values)) for values in devices
    ]
    actual = report("households_by_province", view_events=events(*views))
    assert actual == Counter([("North", 4, 3), ("South", 1, 1)])


def test_lateness_thresholds_are_inclusive(report):
    arrivals = [
        time(9, 59),
        time(10),
        time(11),
        time(11, 1),
        time(10, day=2),
        time(10, 1, day=4),
    ]
    views = feed({}, *[{"event_time": time(10), "received_at": ts} for ts in arrivals])
    actual = report("feed_lateness_profile", view_feed=views)
    assert actual == {(date(2024, 1, 1), 6, 1, 2, 3, 4, 4): 1}


def test_null_timestamps_rank_first_and_duplicates_get_distinct_row_numbers(
    report, any_key
):
    expected_order = [
        (None, 7),
        (None, 5),
        (time(2), None),
        (time(2), 9),
        (time(1), 9),
        (time(1), 9),
    ]
    views = feed(
        *[{"event_time": ts, "play_time_ms": ms} for ts, ms in reversed(expected_order)]
    )
    actual = report(
        "rank_events", "event_time", "play_time_ms", "row_num", view_feed=views
    )
    assert actual == Counter(
        (*view, row_num) for row_num, view in enumerate(expected_order, 1)
    )


def test_skewed_key_with_null_timestamps_is_ranked_in_balanced_ranges(
    spark, monkeypatch
):
    checkpoints = []
    monkeypatch.setattr(
        dedup,
        "checkpoint",
        lambda df: checkpoints.append(checkpoint(df)) or checkpoints[0],
    )
    views = spark.range(10**6).withColumns(
        {"k": lit(1), "t": lit(None).cast("timestamp_ntz")}
    )
    ranked = dedup.rank_events(views, ["k"], "t")
    assert ranked.filter(col("row_num") == 10**6 - col("id")).count() == 10**6
    assert (
        max(size for _, size in checkpoints[0].groupBy("_range").count().collect())
        < 10**6 / 5
    )


PACKED_RECORDS = {
    1: '5,t,d,p,c,"A, B",7,Live,TV',
    2: "5,t,,p,c,T,7,NA,TV",
    3: "5,t,d,p,c,T,7,Live,TV,more",
    4: "5",
    5: None,
}
MALFORMED_ROWS = pa.table(
    {"row_id": list(PACKED_RECORDS)}
    | dict.fromkeys(VIEW_COLUMNS, pa.nulls(len(PACKED_RECORDS), pa.string()))
    | {"user_id": list(PACKED_RECORDS.values())}
)


def test_unpacking_requires_at_least_nine_tokens(report):
    unpacked = dict.fromkeys(PACKED_RECORDS, (None,) * 9) | {
        1: ("5", "t", "d", "p", "c", '"A, B"', "7", "Live", "TV"),
        3: ("5", "t", "d", "p", "c", "T", "7", "Live", "TV"),
    }
    actual = report("unpack_records", damaged_rows=MALFORMED_ROWS)
    assert actual == Counter((row_id, *tokens) for row_id, tokens in unpacked.items())
    actual = report("expand_record")
    assert actual == Counter(
        (row_id, PACKED_RECORDS[row_id], *tokens) for row_id, tokens in unpacked.items()
    )
    assert report("rejected_records", "row_id", "token_count", "reason") == Counter(
        [(2, 8, "short_record"), (4, 1, "plain_id"), (5, 0, "missing")]
    )


def test_positional_repair_accepts_empty_fields_and_rejects_extra_fields(report):
    assert report("repair_packed_by_position", damaged_rows=MALFORMED_ROWS) == Counter(
        [
            (1, "5", "t", "d", "p", "c", "A, B", "7", "Live", "TV", 0),
            (2, "5", "t", None, "p", "c", "T", "7", None, "TV", 2),
        ]
    )


def test_headers_are_compared_exactly(report):
    expected_columns = tuple(HEADER_MAPPING)
    drifted_header = HEADER.replace("City", "city") + ",x,x"
    export = files(
        [HEADER, "1", " ", '"'],
        [",".join(expected_columns[::-1])],
        [drifted_header, "1"],
        ['"Iduser'],
    )
    assert report("csv_header_check", export_lines=export) == Counter(
        [
            (1, (), (), True, 2),
            (2, (), (), False, 0),
            (3, ("City",), ("city", "x", "x"), False, 1),
            (4, expected_columns, (), False, 0),
        ]
    )


def test_non_numeric_value_infers_text_unless_record_is_malformed(report):
    export = files(["a,b,c,d", "1,1,1,NA", "-2,1e3,12d", "x,x,x,x,too wide"])
    assert report("column_type_profile", export_lines=export) == Counter(
        [
            (1, "a", 2, 2, 2, "integer"),
            (1, "b", 2, 1, 2, "number"),
            (1, "c", 2, 1, 1, "text"),
            (1, "d", 0, 0, 0, "empty"),
        ]
    )


def test_quality_gate_checks_all_columns_of_each_file(report):
    timestamped_lines = [
        "7,1/1/2024 1:00,a",
        '007,1/1/2024 1:00,"a"',
        "7,1/1/2024 1:00,b",
        "-1,1/1/2024 1:00",
    ]
    export = files(
        ["Iduser,start watching,Build", *timestamped_lines, "-1,soon,a", "x"],
        ["City", "NA"],
        [""],
    )
    assert report("export_quality_gate", export_lines=export) == Counter(
        [(1, 5, 1, 1, 1, 1, 3), (2, 1, 0, 1, 0, 0, 1), (3, 0, 0, 0, 0, 0, 0)]
    )
