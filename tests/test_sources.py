"""Tests for reading CSV files from disk. All malformed lines are synthetic test data."""

import csv
import gzip
import random
import re
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import StructType

from tests.helpers import make_events_df, make_df, collect_as_dict, rows, write_files
from viewlytics.operators.quality import EmptyInputError
from viewlytics.schema import VIEW_COLUMNS
from viewlytics.session import temporary_settings
from viewlytics.sources import archive, csv_files, exports, tables
from viewlytics.sources.records import parse_records_by_header, skip_invalid_records

NUMBER_TEXT_SCHEMA = StructType().add("n", "long").add("text", "string")


def test_line_numbers_span_splits_and_are_stable_after_config_change(spark, tmp_path):
    lines = [f"line {number}" if number % 9 else "" for number in range(1, 3000)]
    folder = write_files(tmp_path, long="\r\n".join(lines))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        export = exports.read_export(spark, folder)
    assert export.lines.select(spark_partition_id()).distinct().count() > 10
    assert export.lines.sparkSession is spark
    assert collect_as_dict(export.lines, "line_no", "line") == dict(enumerate(lines, 1))
    assert list(rows(export.headers, "header")) == [("line 1",)]


def test_file_restored_in_chunks_matches_archived_records(spark, awkward_dir):
    lines = tables.export_lines(spark, awkward_dir)
    columns = ["file_id", "line", "reason"]
    chunked_export = exports.read_export(
        spark, archive.restore_files(lines, lines_per_piece=40)
    )
    restored = parse_records_by_header(chunked_export).withColumn(
        "file_id", archive.restored_file_id(col("file_id"))
    )
    archived = parse_records_by_header(archive.load_archived_export(lines))
    assert rows(restored, *columns, *VIEW_COLUMNS) == rows(
        archived, *columns, *VIEW_COLUMNS
    )


def test_custom_header_mapping_is_applied_and_invalid_records_are_reported(
    spark, caplog
):
    lines = make_df(
        spark,
        file_id=[1] * 4,
        line_no=[1, 2, 3, 4],
        line=["x,Kunde", "a,5", "a,b", '"'],
    )
    result = skip_invalid_records(
        parse_records_by_header(
            archive.load_archived_export(lines), {"Kunde": "user_id"}
        )
    )
    assert list(rows(result.records)) == [(1, 2, 5)]
    assert result.faulty_count == 2
    assert "left out 2 records" in caplog.text


def test_schema_is_inferred_across_files_with_different_layouts(spark, tmp_path):
    folder = write_files(tmp_path, a="﻿id,a.b,line,none\n1,2,3,\n2,NA,4\n")
    (tmp_path / "b c.csv.gz").write_bytes(
        gzip.compress(b'line,id,a.b\n"x,""y""",3,2.5\n')
    )
    df = csv_files.csv_scan(spark, folder)
    expected_dtypes = {
        "id": "bigint",
        "a.b": "double",
        "line": "string",
        "none": "string",
    }
    assert dict(df.dtypes) == expected_dtypes
    assert set(rows(df)) == {
        (1, 2, "3", None),
        (2, None, "4", None),
        (3, 2.5, 'x,"y"', None),
    }


@pytest.mark.parametrize(
    ("line", "reason"),
    [("1,a,", "too_many_fields"), ('1,"a"b', "bad_quotes"), ("x,a", "bad_number")],
)
def test_malformed_line_fails_scan_with_file_and_line_number(
    spark, tmp_path, line, reason
):
    folder = write_files(tmp_path, a=f"n,text\n1,a\n\n{line}\n")
    with pytest.raises(Exception, match=f"a.csv, line 4: {reason}"):
        csv_files.csv_scan(spark, folder, NUMBER_TEXT_SCHEMA).count()


def test_schema_inference_raises_on_empty_directory(spark, tmp_path):
    with pytest.raises(EmptyInputError):
        csv_files.csv_scan(spark, str(tmp_path))


def test_multiline_csv_round_trip(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices('a, "\\\n\r\t#😀', k=rng.randint(1, 6)))
        for _ in range(3000)
    ]
    views = [{"event_type": text, "device_type": text[::-1]} for text in texts]
    events = make_events_df(
        spark, [*views, *[dict.fromkeys(VIEW_COLUMNS)] * 2]
    ).repartition(3)
    folder = str(tmp_path / "export")
    csv_files.write_csv(events, folder)
    assert len(list(Path(folder).glob("*.csv"))) == 3
    df = csv_files.csv_scan_multiline(
        spark, folder, csv_files.build_export_schema(), line_end="\n"
    )
    assert rows(df) == rows(events)


def test_multiline_scan_maps_columns_by_each_file_header(spark, tmp_path):
    files = {
        "a": 'n,text\n1,"a\nb"\n',
        "b": 'text,x,n\r\n"c",x,2\r\nNA\r\n',
        "c": "n\n3",
    }
    folder = write_files(tmp_path, **files)
    df = csv_files.csv_scan_multiline(spark, folder, NUMBER_TEXT_SCHEMA)
    assert rows(df) == Counter([(1, "a\nb"), (2, "c"), (None, None), (3, None)])


@pytest.mark.parametrize(
    ("line", "error"), [("1,a,b", "more fields"), ("x,a", "bad value")]
)
def test_malformed_record_fails_multiline_scan(spark, tmp_path, line, error):
    folder = write_files(tmp_path, a=f"n,text\n{line}\n")
    with pytest.raises(Exception, match=error):
        csv_files.csv_scan_multiline(spark, folder, NUMBER_TEXT_SCHEMA).collect()


def test_large_unsplittable_file_is_repartitioned(spark, tmp_path, monkeypatch):
    lines = [f"line {number}" for number in range(1, 500)]
    (tmp_path / "all.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    monkeypatch.setattr(exports, "LARGEST_SPLIT", 100)
    export = exports.read_export(spark, str(tmp_path))
    assert export.lines.select(spark_partition_id()).distinct().count() == 8
    assert collect_as_dict(export.lines, "line_no", "line") == dict(enumerate(lines, 1))


def test_file_with_embedded_newlines_is_read_across_splits(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices('a, "\\\n\n😀', k=rng.randint(1, 9))) for _ in range(2000)
    ]
    records = [*enumerate(texts), (-1, "\n" * 500), (None, None), (None, None)]
    with (tmp_path / "all.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([NUMBER_TEXT_SCHEMA.names, *records])
    monkeypatch.setattr(exports, "CHUNK_LINES", 70)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = csv_files.csv_scan(
            spark, str(tmp_path), NUMBER_TEXT_SCHEMA, line_breaks=True
        )
    assert rows(df) == Counter(records)


def test_schema_inference_merges_columns_and_preserves_integer_precision(
    spark, tmp_path
):
    ids = [1234567890123456789, 1234567890123456788]
    files = {
        "a": f"x\n{ids[0]}\n",
        "b": f"y,x,z,w\n{10**30},{ids[1]},{ids[0]},0.30000000000000004\n1,,0.5,1e3\n",
    }
    df = csv_files.csv_scan(spark, write_files(tmp_path, **files))
    assert df.dtypes == list(
        zip("xyzw", ["bigint", "decimal(38,0)", "string", "double"])
    )
    assert set(rows(df)) == {
        (ids[0], None, None, None),
        (ids[1], Decimal(10**30), str(ids[0]), 0.3),
        (None, 1, "0.5", 1000),
    }


def test_invalid_values_are_skipped_and_counted_for_each_declared_type(
    spark, tmp_path, caplog
):
    schema = StructType.fromDDL("d double, i int, t timestamp_ntz, day date, b boolean")
    valid_lines = ["1.5,7,5/7/2023 9:05,2024-02-29,true", ",,2024-01-05T10:00:00"]
    invalid_lines = [
        "abc",
        "12d",
        ",3000000000",
        ",1.5",
        ",,soon",
        ",,,2023-02-29",
        ",,,,maybe",
    ]
    folder = write_files(
        tmp_path, a="\n".join(["d,i,t,day,b", *valid_lines, *invalid_lines])
    )
    assert set(
        rows(csv_files.csv_scan(spark, folder, schema, skip_bad_lines=True))
    ) == {
        (1.5, 7, datetime(2023, 5, 7, 9, 5), date(2024, 2, 29), True),
        (None, None, datetime(2024, 1, 5, 10), None, None),
    }
    assert "left out 7 records" in caplog.text
    with pytest.raises(Exception, match="a.csv, line 4: bad_number: d"):
        csv_files.csv_scan(spark, folder, schema).collect()


def test_unbalanced_quote_does_not_affect_other_records(spark, tmp_path, caplog):
    lines = [
        "n,text",
        '1,12" single',
        "2,b",
        '3,"never closed',
        "4,d",
        '5,"two\r',
        'lines"',
        '6,"',
    ]
    folder = write_files(tmp_path, a="\n".join([*lines, "7,g"]))
    df = csv_files.csv_scan(
        spark, folder, NUMBER_TEXT_SCHEMA, skip_bad_lines=True, line_breaks=True
    )
    expected = {1: '12" single', 2: "b", 4: "d", 5: "two\r\nlines", 7: "g"}
    assert collect_as_dict(df, "n", "text") == expected
    assert "left out 2 records" in caplog.text


def test_merge_multiline_records_matches_sequential_parser(
    spark, tmp_path, monkeypatch
):
    field = r'(?:"(?:[^"]|"")*+"|(?!")[^,]*)'
    unclosed_pattern = rf'({field},)*"([^"]|"")*'
    complete_pattern = rf"({field},)*{field}"
    rng, max_lines = random.Random(0), 4
    lines = [
        "h",
        *("".join(rng.choices('a,""', k=rng.randrange(5))) for _ in range(3000)),
        "end",
    ]
    expected, start = dict(enumerate(lines, 1)), 1
    while start < len(lines):
        text, end = lines[start], start + 1
        while re.fullmatch(unclosed_pattern, text) and end < len(lines):
            text, end = f"{text}\n{lines[end]}", end + 1
        if not re.fullmatch(complete_pattern, text):
            end = max(end - 1, start + 1)
        elif end - start <= max_lines:
            expected[start + 1] = text
            for continuation_line_no in range(start + 2, end + 1):
                del expected[continuation_line_no]
        start = end

    monkeypatch.setattr(exports, "CHUNK_LINES", 70)
    export = exports.read_export(spark, write_files(tmp_path, a="\n".join(lines)))
    assert (
        collect_as_dict(
            exports.merge_multiline_records(export, max_lines).lines, "line_no", "line"
        )
        == expected
    )
