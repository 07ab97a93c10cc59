"""Test that CLI commands run their jobs and print the reports."""

import json
from datetime import datetime

import pytest

from tests.helpers import HEADER, make_events_df, make_feed_df, rows, write_files
from viewlytics.cli import main
from viewlytics.sinks.database import Database, jdbc_scan


def test_audience_report_publishes_to_database(spark, tmp_path, target, capsys):
    source = write_files(
        tmp_path / "in", views=f"{HEADER}\n1,1/1/2024 1:00,d,north\n2,,d,NORTH\n"
    )
    database = Database.embedded(spark)
    main(
        [
            "audience-report",
            source,
            target,
            "--jdbc-url",
            database.url,
            "--table",
            "latest",
        ]
    )
    report = json.loads(capsys.readouterr().out)
    assert report["stored"] == report["database_rows"]["latest"] == 2
    assert list(rows(jdbc_scan(spark, database, "users_by_province"))) == [("North", 2)]
    main(["show", target, "users_by_province"])
    assert "North" in capsys.readouterr().out


def test_load_accepts_multiline_records_and_custom_time_formats(
    spark, tmp_path, target, capsys
):
    csv_text = f'{HEADER}\n1,1/1/2024 1:00,d,,,"a\nb"\n2,02.01.2024 01:00\n'
    options = ["--line-breaks", "--time-format", "dd.MM.yyyy HH:mm"]
    main(
        ["latest-views", write_files(tmp_path / "in", views=csv_text), target, *options]
    )
    expected = {
        "records": 2,
        "quarantined": 0,
        "stored": 2,
        "findings": {"invalid_times": 0},
    }
    assert json.loads(capsys.readouterr().out) == expected


def test_daily_load_and_stream_commands(spark, tmp_path, target, capsys):
    feed_path = str(tmp_path / "feed")
    make_feed_df(
        spark, [{"event_time": datetime(2024, 4, day)} for day in (1, 2)]
    ).write.parquet(feed_path)
    main(["daily-load", feed_path, target, "--up-to", "2024-04-01"])
    assert json.loads(capsys.readouterr().out) == {"loaded_days": ["2024-04-01"]}
    main(["stream", "hourly-quality", feed_path, target])
    main(["show", target, "hourly_quality"])
    assert "2024-04-02 00:00:00" in capsys.readouterr().out


def test_lists_and_runs_queries(spark, awkward_dir, target, capsys):
    main(["list"])
    assert "null_profile" in capsys.readouterr().out
    main(["query", "null_profile", awkward_dir, "--output", target])
    assert spark.read.parquet(target).count() == 9


def test_missing_source_path_raises(spark, tmp_path, target):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        main(["latest-views", str(tmp_path / "absent"), target])


def test_recover_flag_enables_malformed_row_recovery(
    spark, awkward_dir, target, capsys
):
    for flags in ([], ["--recover"]):
        main(["damaged-rows", f"{awkward_dir}/damaged_rows.parquet", target, *flags])
        report = json.loads(capsys.readouterr().out)
        assert (report["findings"]["recovered"] > 0) == bool(flags)
    main(["unused", target, "views"])
    (stale_path,) = capsys.readouterr().out.split()
    assert spark.read.parquet(stale_path).filter("recovered").isEmpty()


def test_database_and_sql_commands_on_events_table(spark, tmp_path, target, capsys):
    source = str(tmp_path / "events")
    database = Database.embedded(spark)
    make_events_df(spark, [{}, {"user_id": 2**31}]).write.parquet(source)
    main(["database-load", source, target, "--jdbc-url", database.url])
    assert json.loads(capsys.readouterr().out)["quarantined"] == 1
    assert jdbc_scan(spark, database, "views").count() == 1
    main(["publish-summaries", source, "--jdbc-url", database.url])
    assert list(rows(jdbc_scan(spark, database, "users_by_content_type"))) == [
        ("Live", 2)
    ]
    main(["sql", source, "SELECT DISTINCT city || year(event_time) FROM views"])
    assert "Port2024" in capsys.readouterr().out
