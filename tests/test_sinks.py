"""Tests that writes to the table store and database sinks are atomic and consistent."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.readwriter import DataFrameWriter

from tests.helpers import make_df, collect_as_dict, get_physical_plan, rows
from viewlytics.filesystem import Folder
from viewlytics.scratch import lookup_side
from viewlytics.session import temporary_settings
from viewlytics.sinks import store
from viewlytics.sinks.database import Database, jdbc_load, jdbc_scan
from viewlytics.sinks.staging import query_temp_view
from viewlytics.sinks.store import TableStore, replace_table, table_scan


def make_failing_df(spark):
    value = when(col("id") == 90, raise_error("disk on fire")).otherwise(col("id"))
    return spark.range(0, 100, numPartitions=4).select(value.alias("n"))


def test_replace_table_allows_schema_change_without_affecting_existing_readers(
    spark, target
):
    original_df = replace_table(make_df(spark, n=[1, 2]), target, "t")
    replace_table(make_df(spark, text=["a"]), target, "t")
    assert table_scan(spark, target, "t").toArrow().to_pylist() == [{"text": "a"}]
    assert original_df.count() == 2
    (unused_folder,) = TableStore(spark, target).unused_folders("t")
    assert spark.read.parquet(unused_folder).columns == ["n"]


def test_failed_commit_leaves_tables_unchanged(spark, target):
    replace_table(make_df(spark, n=[1]), target, "a")
    table_store = TableStore(spark, target)
    with pytest.raises(Exception, match="disk on fire"), table_store.commit() as commit:
        commit.replace_all({"a": make_df(spark, n=[2]), "b": make_failing_df(spark)})
    assert list(rows(table_scan(spark, target, "a"))) == [(1,)]
    with pytest.raises(LookupError, match="no table 'b'"):
        table_scan(spark, target, "b")


def test_second_concurrent_commit_fails(spark, target):
    with pytest.raises(FileExistsError), TableStore(
        spark, target
    ).commit() as stale_commit:
        stale_commit.replace("t", make_df(spark, n=[1]))
        replace_table(make_df(spark, n=[2]), target, "t")
    assert list(rows(table_scan(spark, target, "t"))) == [(2,)]


def test_replace_table_preserves_unrelated_files(spark, tmp_path):
    Path(tmp_path, "t").mkdir()
    Path(tmp_path, "t", "notes.txt").write_text("keep")
    replace_table(make_df(spark, n=[1]), str(tmp_path), "t")
    assert Path(tmp_path, "t", "notes.txt").read_text() == "keep"
    assert TableStore(spark, str(tmp_path)).unused_folders("t") == []


def test_append_rejects_schema_mismatch(spark, target):
    replace_table(make_df(spark, n=[1]), target, "t")
    with pytest.raises(ValueError, match="columns"), TableStore(
        spark, target
    ).commit() as commit:
        commit.append("t", make_df(spark, n=["1"]))


@pytest.mark.parametrize("size", [5, 20_000])
def test_upserts_match_dict_semantics_across_compactions(
    spark, target, monkeypatch, size
):
    monkeypatch.setattr(store, "MOST_CHANGE_FOLDERS", 2)
    expected, table_store = {key: key for key in range(size)}, TableStore(spark, target)
    replace_table(make_df(spark, key=list(expected), value=list(expected)), target, "t")
    initial_folders = table_store.snapshot().folders()
    for changes in (
        {1: 10, None: 5},
        {2: -1, -7: 3},
        {1: -1, None: 6},
        {2: 8},
        {None: -1, 3: 9},
    ):
        with table_store.commit() as commit:
            batch = make_df(spark, key=list(changes), value=list(changes.values()))
            commit.upsert("t", batch, ["key"], removed=col("value") < 0)
        expected = {
            key: value for key, value in (expected | changes).items() if value >= 0
        }
        assert collect_as_dict(table_store.read("t"), "key", "value") == expected
        matches = table_store.snapshot().read_matching(
            "t", make_df(spark, key=[1, 2]), col("value") < 10
        )
        expected_matches = {
            key: expected[key] for key in (1, 2) if expected.get(key, 10) < 10
        }
        assert collect_as_dict(matches, "key", "value") == expected_matches
    assert len(table_store.snapshot().folders()) <= 3
    assert (initial_folders <= table_store.snapshot().folders()) == (size > 5)


def test_key_lookup_shuffles_only_matching_rows(spark, target):
    replace_table(make_df(spark, key=[1, 2], value=[1, 2]), target, "t")
    no_auto_broadcast = temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with no_auto_broadcast, TableStore(spark, target).commit() as commit:
        commit.upsert("t", make_df(spark, key=[2], value=[3]), ["key"])
        plan = get_physical_plan(
            commit.read_matching("t", lookup_side(make_df(spark, key=[2])))
        )
    after_shuffle, before_shuffle = plan.split("Exchange hashpartitioning")
    assert "Join" not in after_shuffle and "BroadcastHashJoin" in before_shuffle


def test_repeated_appends_are_compacted_without_changing_rows(spark, target):
    for number in range(200):
        with TableStore(spark, target).commit() as commit:
            appended = commit.append(
                "t", spark.range(number, number + 1, numPartitions=1)
            )
    assert list(rows(appended)) == [(199,)]
    assert len(TableStore(spark, target).snapshot().folders()) == 4
    assert rows(table_scan(spark, target, "t")) == {
        (number,): 1 for number in range(200)
    }


def test_latest_manifest_lookup_tolerates_invalid_hint_and_avoids_listing_on_stale_hint(
    spark, target, monkeypatch
):
    table_store = TableStore(spark, target)
    folder = Folder(spark, target)
    for _ in range(5):
        with table_store.commit():
            pass
    for invalid_hint in ("", "9"):
        folder.write_text("_manifests/newest", invalid_hint)
        assert table_store.snapshot().version == 5
    monkeypatch.delattr(Folder, "last_name")
    folder.write_text("_manifests/newest", "2")
    assert table_store.snapshot().version == 5


def test_temp_view_is_session_scoped(spark):
    statement = "SELECT sum(n) FROM staged_numbers WHERE n > :least"
    result = query_temp_view(
        make_df(spark, n=[1, 2, 3]), "staged_numbers", statement, {"least": 1}
    )
    assert result.first()[0] == 5
    assert not spark.newSession().catalog.tableExists("staged_numbers")


def list_database_tables(spark, database):
    subquery = "(SELECT TABLENAME FROM SYS.SYSTABLES WHERE TABLETYPE = 'T') listing"
    return {name for (name,) in jdbc_scan(spark, database, subquery).collect()}


def test_failed_jdbc_load_raises_and_preserves_existing_tables(spark):
    database = Database.embedded(spark)
    jdbc_load({"a": make_df(spark, n=[1])}, database)
    with pytest.raises(Exception, match="disk on fire"):
        jdbc_load({"a": make_df(spark, n=[2]), "b": make_failing_df(spark)}, database)
    assert list(rows(jdbc_scan(spark, database, "a"))) == [(1,)]
    assert list_database_tables(spark, database) == {"A"}


def test_jdbc_load_does_not_publish_duplicates_from_task_retry(spark, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    pending_retries = [True]

    def write_twice_on_first_call(writer, *args, **options):
        original_jdbc(writer, *args, **options)
        if pending_retries and pending_retries.pop():
            original_jdbc(writer.mode("append"), *args, **options)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice_on_first_call)
    database = Database.embedded(spark)
    assert jdbc_load({"a": make_df(spark, n=[1, 2])}, database) == {"a": 2}
    assert rows(jdbc_scan(spark, database, "a")) == Counter([(1,), (2,)])


def test_credentials_are_read_from_environment_and_hidden_in_repr(monkeypatch):
    # Dummy password used only in this test.
    monkeypatch.setenv("VIEWLYTICS_DB_PASSWORD", "not-a-real-password")
    database = Database.from_environment("jdbc:postgresql://db.example/views")
    assert database.properties["password"] == "not-a-real-password"
    assert "not-a-real-password" not in repr(database)
