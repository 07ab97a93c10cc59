"""Parquet table store with atomic replace, append and upsert operations.

``mode("overwrite")`` deletes a table before writing the new one, so a failed run loses the data.
This store sends every write to a new folder, then publishes a small JSON manifest listing the
folders that make up each table::

    <root>/_manifests/00000002.json
    <root>/views/00000001-6f1c2a9e/part-....parquet
    <root>/views/00000002-03b7d4c1/part-....parquet

Commits are atomic across tables. No files are deleted, so concurrent readers are unaffected;
:meth:`TableStore.unused_folders` lists the folders a retention job may remove. A store supports
only one writer at a time.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from itertools import count
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, lit
from pyspark.sql.types import StructType

from viewlytics.filesystem import Folder
from viewlytics.operators.columns import project_columns
from viewlytics.operators.dedup import first_per_key
from viewlytics.operators.joins import join_null_safe
from viewlytics.operators.summaries import SUMMARY_TABLES, count_users_by
from viewlytics.session import create_empty_df

_MANIFESTS = "_manifests"
# Version hint file pointing to a recent manifest, so readers need not list all manifests.
_HINT = f"{_MANIFESTS}/newest"
_MARKS = StructType().add("_removed", "boolean").add("_version", "long")
MOST_CHANGE_FOLDERS = 16
# Number of small folders in a tier that triggers compaction. Large folders are not compacted.
FOLDERS_PER_FOLD = 8
LARGE_FOLDER_BYTES = 8 * 2**30


class Snapshot:
    """The store's tables and job metadata (``notes``) as of one commit.

    A table consists of base ``rows`` folders and ``changes`` folders from later upserts. Each change
    record also carries its commit ``_version`` and a ``_removed`` tombstone flag.
    """

    def __init__(self, spark: SparkSession, folder: Folder, version: int):
        self._spark = spark
        self._folder = folder
        self.version = version
        manifest = (
            json.loads(folder.read_text(_manifest_path(version))) if version else {}
        )
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})
        self.notes: dict[str, Any] = manifest.get("notes", {})

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return name in self._tables

    def folders(self) -> set[str]:
        """Return the data folders referenced by this snapshot, relative to the store root."""
        return {
            f
            for table in self._tables.values()
            for f in table["rows"] + table["changes"]
        }

    def read(self, name: str) -> DataFrame:
        """Read a table, applying its upserts and deletes (merge-on-read)."""
        table = self._table(name)
        base_df = self._scan(table, table["rows"]).drop(*_MARKS.names)
        if not table["changes"]:
            return base_df
        changes_df = self._scan(table, table["changes"])
        latest_df = (
            _get_latest_versions(changes_df, table)
            if len(table["changes"]) > 1
            else changes_df
        )
        if not table["rows"]:
            return _drop_tombstones(latest_df)
        unchanged_df = join_null_safe(
            base_df, changes_df.select(*table["keys"]), table["keys"], "anti"
        )
        return unchanged_df.unionByName(_drop_tombstones(latest_df))

    def read_or_empty(self, name: str, template_df: DataFrame) -> DataFrame:
        """Read a table if it exists, else return an empty DataFrame with ``template_df``'s schema."""
        return self.read(name) if self.has(name) else template_df.limit(0)

    def read_matching(
        self, name: str, keys_df: DataFrame, where: Column | None = None
    ) -> DataFrame:
        """Read rows matching ``where`` and ``keys_df``, a lookup table of some or all key columns.

        Other rows are filtered out before changes are applied, so they are never shuffled as long
        as ``keys_df`` can be broadcast.
        """
        table = self._table(name)
        where = lit(True) if where is None else where
        base_df = self._scan(table, table["rows"])
        changes_df = self._scan(table, table["changes"])
        matched_df = (
            base_df.filter(where)
            .union(changes_df)
            .join(keys_df, keys_df.columns, "semi")
        )
        latest_df = (
            _get_latest_versions(matched_df, table) if table["changes"] else matched_df
        )
        return _drop_tombstones(latest_df).filter(where)

    def _table(self, name: str) -> dict[str, Any]:
        if not self.has(name):
            raise LookupError(f"{self._folder.path} has no table {name!r}")
        return self._tables[name]

    def _scan(self, table: dict[str, Any], folders: Sequence[str]) -> DataFrame:
        """Read a table's folders with the change metadata columns, which are null for base rows."""
        schema = StructType([*StructType.fromJson(table["schema"]), *_MARKS])
        if not folders:
            return create_empty_df(self._spark, schema)
        paths = [f"{self._folder.path}/{folder}" for folder in folders]
        return self._spark.read.schema(schema).parquet(*paths)


class Commit(Snapshot):
    """A pending snapshot. It reads its own writes, which are hidden from others until published."""

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table's data and schema, and return the stored rows."""
        self._tables[name] = _build_table_metadata(df, rows=[self._write(name, df)])
        return self.read(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several independent tables, running their Spark jobs concurrently."""
        with ThreadPoolExecutor(len(tables)) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self._spark)(self.replace), name, df
                )
                for name, df in tables.items()
            ]
        for future in futures:
            future.result()

    def drop(self, *names: str) -> None:
        """Drop tables if they exist, without deleting their data files."""
        for name in names:
            self._tables.pop(name, None)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table and return them as stored.

        Small folders are compacted in tiers, so the folder count and write amplification grow only
        logarithmically with the number of appends.
        """
        table = self._tables.setdefault(name, _build_table_metadata(df, rows=[]))
        appended_folder = folder = self._write(name, _align_to_table_schema(table, df))
        for tier in count():
            table["rows"].append(folder)
            small_folders = table.setdefault("tiers", {}).setdefault(str(tier), [])
            if self._size([folder]) < LARGE_FOLDER_BYTES:
                small_folders.append(folder)
            if len(small_folders) < FOLDERS_PER_FOLD:
                return self._scan(table, [appended_folder]).drop(*_MARKS.names)
            compacted_df = self._scan(table, small_folders).drop(*_MARKS.names)
            folder = self._write(name, compacted_df.hint("rebalance"))
            table["rows"] = [
                path for path in table["rows"] if path not in small_folders
            ]
            small_folders.clear()

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        removed: Column | None = None,
    ) -> None:
        """Upsert ``df``, which must have one row per key, deleting keys where ``removed`` is true.

        Only the changes are written. They are compacted periodically and merged into the base data
        once comparable in size, so a small batch does not require rewriting a large table.
        """
        table = self._tables.setdefault(name, _build_table_metadata(df, rows=[]))
        metadata_columns = {
            "_removed": lit(False) if removed is None else removed,
            "_version": lit(self.version + 1).cast("long"),
        }
        table["keys"] = list(keys)
        table["changes"].append(
            self._write(
                name, _align_to_table_schema(table, df).withColumns(metadata_columns)
            )
        )
        if len(table["changes"]) <= MOST_CHANGE_FOLDERS:
            return
        if 2 * self._size(table["changes"]) >= self._size(table["rows"]):
            self.replace(name, self.read(name))
        else:
            compacted_df = _get_latest_versions(
                self._scan(table, table["changes"]), table
            )
            table["changes"] = [self._write(name, compacted_df)]

    def publish(self) -> None:
        """Make the writes visible. Fails if another commit was published in the meantime."""
        manifest = json.dumps({"tables": self._tables, "notes": self.notes}, indent=1)
        self._folder.publish_text(_manifest_path(self.version + 1), manifest)
        with suppress(Py4JJavaError):
            self._folder.write_text(_HINT, str(self.version + 1))

    def _size(self, folders: Sequence[str]) -> int:
        return sum(map(self._folder.size, folders))

    def _write(self, name: str, df: DataFrame) -> str:
        folder = f"{name}/{self.version + 1:08d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(f"{self._folder.path}/{folder}")
        return folder


class TableStore:
    """A collection of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._folder = Folder(spark, root)

    def _version(self) -> int:
        """Return the latest manifest version. The hint may be missing, partially written or stale."""
        with suppress(Py4JJavaError, ValueError):
            version = int(self._folder.read_text(_HINT))
            if self._folder.exists(_manifest_path(version)):
                while self._folder.exists(_manifest_path(version + 1)):
                    version += 1
                return version
        latest_manifest = self._folder.last_name(f"{_MANIFESTS}/*.json")
        return int(latest_manifest.removesuffix(".json")) if latest_manifest else 0

    def snapshot(self) -> Snapshot:
        """Return a consistent snapshot of the current tables, isolated from later commits."""
        return Snapshot(self._spark, self._folder, self._version())

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.snapshot().read(name)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Open a multi-table commit that is published atomically if the block exits without error."""
        commit = Commit(self._spark, self._folder, self._version())
        yield commit
        commit.publish()

    def unused_folders(self, name: str) -> list[str]:
        """List a table's folders that were superseded, or orphaned by a failed run."""
        snapshot = self.snapshot()
        folders = {
            f"{name}/{entry}"
            for entry in self._folder.names(name)
            if entry[:8].isdigit() and int(entry[:8]) <= snapshot.version
        }
        return [
            f"{self._folder.path}/{folder}"
            for folder in sorted(folders - snapshot.folders())
        ]


def replace_table(df: DataFrame, target: str, name: str) -> DataFrame:
    """Replace a table in the store at ``target`` and return the stored rows."""
    with TableStore(df.sparkSession, target).commit() as commit:
        return commit.replace(name, df)


def materialize_summary(fact_df: DataFrame, target: str, name: str) -> DataFrame:
    """Replace the summary table ``name`` with per-group user counts from ``fact_df``."""
    return replace_table(count_users_by(fact_df, SUMMARY_TABLES[name]), target, name)


def table_scan(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Read a table from the store at ``target``."""
    return TableStore(spark, target).read(name)


def _manifest_path(version: int) -> str:
    return f"{_MANIFESTS}/{version:08d}.json"


def _get_latest_versions(versions_df: DataFrame, table: dict[str, Any]) -> DataFrame:
    return first_per_key(versions_df, table["keys"], [desc_nulls_last("_version")])


def _drop_tombstones(newest: DataFrame) -> DataFrame:
    return newest.filter(~col("_removed").eqNullSafe(True)).drop(*_MARKS.names)


def _build_table_metadata(df: DataFrame, rows: list[str]) -> dict[str, Any]:
    return {"schema": df.schema.jsonValue(), "rows": rows, "changes": []}


def _align_to_table_schema(table: dict[str, Any], df: DataFrame) -> DataFrame:
    table_dtypes = {
        f.name: f.dataType.simpleString() for f in StructType.fromJson(table["schema"])
    }
    if table_dtypes != dict(df.dtypes):
        raise ValueError(
            f"the table has the columns {table_dtypes}, the new rows {dict(df.dtypes)}"
        )
    return project_columns(df, list(table_dtypes))
