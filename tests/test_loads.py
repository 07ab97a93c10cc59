"""Test full loads on small files against hand-computed results. The dirty rows are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from tests.helpers import (
    HEADER,
    make_events_df,
    make_df,
    collect_as_dict,
    rows,
    write_files,
)
from viewlytics.functions.times import AM_PM_FORMAT, ISO_T_FORMAT
from viewlytics.operators.quality import EmptyInputError
from viewlytics.plans import loads
from viewlytics.plans.strict_load import RECORDS, load_whole_files
from viewlytics.sinks.store import TableStore, table_scan
from viewlytics.sources import archive, inspection, tables

DIRTY_CSV = f"""{HEADER}
1,5/1/2023 9:05,d1,east,old town,News,1000,Live,Android
1,5/1/2023 9:05,d1,east,old town,News,1000,Live,Android
1,5/2/2023 21:30,d1,far west,ST.MARY,News,2000,Catchup,Android
2,5/3/2023 8:00,d2,far west,hill,"Red, Green",-50,Movie,iOS
-7,5/3/2023 8:10,d3,,two-rivers,Drama,300,Series,Web
,5/3/2023 8:20,d3,isle,port,Drama,,Series,Web
1300000000,5/4/2023 0:00,,N/A,two-rivers,Drama,400,,TV
3,5/5/2023 7:00,d4,isle,cove,Sport,20,Live,TV
3,5/5/2023 7:00,d4,isle,cove,Sport,10,Live,TV
4,5/6/2023 7:00,d5,isle,cove,Sport,30,Live,TV
4,not a date,d5,north,cape,Sport,40,Live,TV
"""
MALFORMED_CSV = rf"""{HEADER}
1,5/1/2023 9:05,d1,isle,cove,News,12.7,Live,TV
1,5/1/2023 9:05,d1,isle,cove,News,12.7,Live,TV
"2,5/2/2023 10:00,d2,north,cape,""Red, Green"",500,Movie,iOS",,,,,,,,
"3,5/2/2023 11:00,,north,cape,Drama,600,Series,Web"
-4,2023-05-03,d\,4,isle,,"The \"Best\" Show",1e1,Live,TV
5,5/1/2023 9:05,d1,isle,cove,News,1e30,Live,TV
6,"unclosed
"""


def read_fact_lines(spark, target):
    fact = table_scan(spark, target, loads.FACT)
    assert sorted(rows(fact, "id").elements()) == [
        (i + 1,) for i in range(fact.count())
    ]
    return sorted("|".join(map(str, row)) for row in rows(fact.drop("id")).elements())


def summary(spark, target, column):
    return collect_as_dict(
        table_scan(spark, target, f"users_by_{column}"), column, "user_count"
    )


def test_audience_report_then_first_views_load_into_same_target(
    spark, tmp_path, target, caplog
):
    source = write_files(tmp_path / "in", views=DIRTY_CSV)
    report = loads.load_audience_report(spark, source, target)
    assert report == loads.LoadReport(11, 0, 6, {"invalid_times": 1})
    assert "1 records have no valid time" in caplog.text
    assert read_fact_lines(spark, target) == [
        "0|d3|Drama|2023-05-03 08:20:00|Series|Web|Isle|Port|Isle, Port|0",
        "1300000000|unknown|Drama|2023-05-04 00:00:00|unknown|TV|Unknown|Two-Rivers"
        "|Unknown, Two-Rivers|400",
        "1|d1|News|2023-05-02 21:30:00|Catchup|Android|Far West|St.Mary|Far West, St.Mary|2000",
        "2|d2|Red, Green|2023-05-03 08:00:00|Movie|iOS|Far West|Hill|Far West, Hill|0",
        "3|d4|Sport|2023-05-05 07:00:00|Live|TV|Isle|Cove|Isle, Cove|10",
        "4|d5|Sport|None|Live|TV|North|Cape|North, Cape|40",
    ]
    by_province = {"North": 1, "Isle": 2, "Far West": 2, "Unknown": 1}
    assert summary(spark, target, "province") == by_province
    by_type = {"Catchup": 1, "Live": 2, "Movie": 1, "Series": 1, "unknown": 1}
    assert summary(spark, target, "content_type") == by_type

    report = loads.load_first_views(spark, source, target)
    quality_metrics = {
        "duplicate_rows": 1,
        "missing_cells": 6,
        "invalid_times": 1,
        "ids_out_of_range": 2,
    }
    assert report == loads.LoadReport(
        11, 0, 6, {"rows_in": 11, "rows_out": 9} | quality_metrics
    )
    assert (
        TableStore(spark, target).snapshot().notes["load"]["findings"]
        == report.findings
    )
    assert read_fact_lines(spark, target) == [
        "0|d3|Drama|2023-05-03 08:10:00",
        "1200000000|0|Drama|2023-05-04 00:00:00",
        "1|d1|News|2023-05-01 09:05:00",
        "2|d2|Red, Green|2023-05-03 08:00:00",
        "3|d4|Sport|2023-05-05 07:00:00",
        "4|d5|Sport|2023-05-06 07:00:00",
    ]
    assert not TableStore(spark, target).snapshot().has("users_by_province")


def test_quarantine_stores_reason_for_each_rejected_record(spark, tmp_path, target):
    source = write_files(
        tmp_path / "in",
        good=f'{HEADER}\n1,1/1/2024 1:00,d,,,T\n\n1,1/2/2024 1:00,d,,,T,2147483648\nx\n"\n',
        drifted=HEADER.replace("City", "Town") + "\n2\n",
    )
    report = loads.load_latest_views(spark, source, target)
    assert (report.records, report.quarantined, report.stored) == (5, 4, 1)
    quarantine = rows(table_scan(spark, target, loads.QUARANTINE))
    assert {(path.rpartition("/")[2], *rest) for path, *rest in quarantine} == {
        ("good.csv", 4, "over_limit: play_time_ms", "1,1/2/2024 1:00,d,,,T,2147483648"),
        ("good.csv", 5, "bad_number", "x"),
        ("good.csv", 6, "bad_quotes", '"'),
        ("drifted.csv", 2, "missing_header: City", "2"),
    }
    fact = table_scan(spark, target, loads.FACT)
    assert list(rows(fact, "event_time")) == [(datetime(2024, 1, 1, 1),)]


def test_only_first_views_load_rejects_empty_input(spark, tmp_path):
    source = write_files(tmp_path / "in", views=HEADER)
    target = tmp_path / "target"
    with pytest.raises(EmptyInputError):
        loads.load_first_views(spark, source, str(target))
    assert not target.exists()
    assert loads.load_audience_report(spark, source, str(target)).stored == 0
    assert summary(spark, str(target), "province") == {}


def test_load_interrupted_after_fact_write_preserves_previous_output(
    spark, target, monkeypatch
):
    def raise_interrupt(_fact):
        raise KeyboardInterrupt

    loads.load_audience_fact(make_events_df(spark, [{}]), target, summarize=True)
    before = read_fact_lines(spark, target)
    monkeypatch.setattr(loads, "audience_summaries", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        loads.load_audience_fact(
            make_events_df(spark, [{"province": "south"}]), target, summarize=True
        )
    assert read_fact_lines(spark, target) == before
    assert summary(spark, target, "province") == {"North": 1}


def test_missing_column_error_includes_column_name(spark, target):
    with pytest.raises(ValueError, match="columns: city"):
        loads.load_audience_fact(make_events_df(spark, [{}]).drop("city"), target)


def test_damaged_export_without_and_with_recovery(spark, tmp_path, target):
    source = write_files(tmp_path / "in", views=MALFORMED_CSV)
    report = loads.load_damaged_export(spark, source, target, summarize=True)
    unrecovered_row = "0|None|None|1970-01-01 00:00:00|None|None|None|None|None|0"
    parsed_rows = [
        '-4|d,4|The "Best" Show|1970-01-01 00:00:00|Live|TV|Isle|None|None|10',
        *["1|d1|News|2023-05-01 09:05:00|Live|TV|Isle|Cove|Isle, Cove|12"] * 2,
    ]
    assert read_fact_lines(spark, target) == sorted(
        [*parsed_rows, unrecovered_row, unrecovered_row]
    )
    assert summary(spark, target, "province") == {"Isle": 2, None: 1}
    assert (report.records, report.quarantined, report.stored) == (7, 2, 5)
    column_profiles = report.findings.pop("columns")
    assert report.findings == {"incomplete_records": 3, "quoted_ids": 1, "recovered": 0}
    assert column_profiles["user_id"] == {"inferred_type": "text", "missing": 0}
    assert column_profiles["play_time_ms"] == {"inferred_type": "number", "missing": 2}
    suspect_records = table_scan(spark, target, loads.SUSPECTS)
    assert collect_as_dict(suspect_records, "line_no", "quoted_id") == {
        4: True,
        5: False,
        6: False,
    }
    assert collect_as_dict(suspect_records, "line_no", "missing_columns")[6] == "city"
    reasons = collect_as_dict(
        table_scan(spark, target, loads.QUARANTINE), "line_no", "reason"
    )
    assert reasons == {7: "over_limit: play_time_ms", 8: "bad_quotes"}

    report = loads.load_damaged_export(spark, source, target, recover=True)
    recovered_row = (
        "2|d2|Red, Green|2023-05-02 10:00:00|Movie|iOS|North|Cape|North, Cape|500"
    )
    assert read_fact_lines(spark, target) == sorted(
        [*parsed_rows, unrecovered_row, recovered_row]
    )
    assert report.findings["recovered"] == 1


@pytest.mark.parametrize("recover", [False, True])
def test_damaged_rows_report_matches_output_tables(spark, awkward_dir, target, recover):
    malformed_df = tables.damaged_rows(spark, awkward_dir)
    report = loads.load_damaged_rows(malformed_df, target, recover)
    fact, quarantine = (
        table_scan(spark, target, name) for name in (loads.FACT, loads.QUARANTINE)
    )
    assert rows(fact, "row_id") + rows(quarantine, "row_id") == rows(
        malformed_df, "row_id"
    )
    assert (report.stored, report.quarantined) == (fact.count(), quarantine.count())
    assert report.findings["recovered"] == fact.filter("recovered").count()
    assert (report.findings["recovered"] > 0) == recover


def test_whole_file_load_is_atomic_and_idempotent(spark, tmp_path, target):
    source = write_files(
        tmp_path / "in", good=f"{HEADER}\n-1\n-1\n", bad=f"{HEADER}\n2\nx\n"
    )
    for _ in range(2):
        file_statuses = load_whole_files(spark, source, target)
    assert set(rows(file_statuses.drop("file_id"))) == {
        ("loaded", 2, 2),
        ("bad_record", 2, 0),
    }
    assert rows(table_scan(spark, target, RECORDS), "user_id", "city") == {
        (-1, None): 2
    }


def test_loose_headers_accept_name_variants_but_prefer_exact_match(
    spark, tmp_path, target
):
    variant_header = HEADER.replace("Iduser", "ID_USER").replace(
        "Device Id", "deviceid"
    )
    source = write_files(
        tmp_path / "in",
        respelled=f"city,{variant_header}\nwrong,7,,d,north,right\n",
        renamed=HEADER.replace("City", "Town") + "\n8\n",
    )
    report = loads.load_latest_views(spark, source, target, loose_headers=True)
    assert (report.records, report.quarantined, report.stored) == (2, 1, 1)
    fact_rows = rows(
        table_scan(spark, target, loads.FACT), "user_id", "session_id", "location"
    )
    assert fact_rows == {(7, "d", "North, Right"): 1}


def test_over_limit_rows_are_quarantined_and_excluded_from_deduplication(spark, target):
    over_limit_view = {"start_watching": None, "play_time_ms": 2**31}
    invalid_time_view = {"user_id": 2, "start_watching": "soon"}
    events = make_events_df(
        spark, [{}, {}, *[over_limit_view] * 3, *[invalid_time_view] * 4]
    )
    report = loads.load_audience_fact(events, target)
    assert report == loads.LoadReport(9, 3, 2, {"invalid_times": 4})
    fact = table_scan(spark, target, loads.FACT)
    assert collect_as_dict(fact, "user_id", "play_time_ms") == {1: 1000, 2: 1000}
    quarantine = table_scan(spark, target, loads.QUARANTINE)
    assert rows(quarantine, "reason") == {("over_limit: play_time_ms",): 3}


def test_loads_support_multiline_records_and_custom_time_formats(
    spark, tmp_path, target
):
    source = write_files(
        tmp_path / "in",
        a=f'{HEADER}\n1,4/5/2024 12:05:09 AM,d,north,port,"Top,\n10, best",5,Live,TV\n',
        b=f"{HEADER}\n2,4/5/2024 9:05 PM,d,,,T\n3,2024-04-05T21:05:09,d,,,T\n4,soon,d,,,T\n",
    )
    options = {"line_breaks": True, "time_formats": [AM_PM_FORMAT, ISO_T_FORMAT]}
    report = loads.load_first_views(spark, source, target, **options)
    assert (report.records, report.quarantined, report.findings["invalid_times"]) == (
        4,
        0,
        1,
    )
    expected = [
        "1|d|Top,\n10, best|2024-04-05 00:05:09",
        "2|d|T|2024-04-05 21:05:00",
        "3|d|T|2024-04-05 21:05:09",
    ]
    assert read_fact_lines(spark, target) == expected
    loads.load_latest_views(spark, source, target, **options)
    keys_and_times = [line.rsplit("|", 4)[0] for line in read_fact_lines(spark, target)]
    assert keys_and_times == [*expected, "4|d|T|None"]


def test_duplicate_and_missing_cell_counts_include_unmapped_columns(
    spark, tmp_path, target
):
    line_template = "1,1/1/2024 1:00,d,p,c,{},5,Live,TV,{}"
    lines = [line_template.format("T", build) for build in ("a", "a", "b", "NA")]
    lines += [line_template.format("T" * 256, "a")] * 2
    source = write_files(tmp_path / "in", views="\n".join([f"{HEADER},Build", *lines]))
    quality_metrics = {
        "duplicate_rows": 2,
        "missing_cells": 1,
        "invalid_times": 0,
        "ids_out_of_range": 0,
    }
    report = loads.load_first_views(spark, source, target)
    assert report == loads.LoadReport(
        6, 2, 1, {"rows_in": 6, "rows_out": 4} | quality_metrics
    )


def test_zero_byte_file_is_rejected_and_reported_by_path(spark, tmp_path, target):
    source = write_files(tmp_path / "in box", good=f"{HEADER}\n1\n", nothing="")
    file_statuses = collect_as_dict(
        load_whole_files(spark, source, target), "file_id", "status"
    )
    (valid_path,) = [path for path in file_statuses if "good" in path]
    assert file_statuses == {
        valid_path: "loaded",
        valid_path.replace("good", "nothing"): "missing_header",
    }


def test_header_check_and_load_both_reject_archived_byte_order_mark(spark, target):
    lines = make_df(
        spark, file_id=[1, 1], line_no=[1, 2], line=["\ufeff" + HEADER, "1"]
    )
    assert inspection.check_headers(archive.load_archived_export(lines)).first()[1] == [
        "Iduser"
    ]
    file_statuses = load_whole_files(spark, archive.restore_files(lines), target)
    assert file_statuses.first().status == "missing_header"


def test_load_writes_only_output_tables(spark, target, monkeypatch):
    written_paths = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda w, p: written_paths.append(p) or original_write(w, p),
    )
    loads.load_audience_fact(make_events_df(spark, [{}]), target)
    assert sorted(path.split("/")[-2] for path in written_paths) == [
        loads.QUARANTINE,
        loads.FACT,
    ]
