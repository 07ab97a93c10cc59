"""Helpers for building small test inputs and comparing results regardless of row order."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from viewlytics.schema import FEED, HEADER_MAPPING, NUMERIC_COLUMNS, VIEW_COLUMNS
from viewlytics.sources.tables import TABLES

HEADER = ",".join(HEADER_MAPPING)

_TYPES = dict.fromkeys(NUMERIC_COLUMNS, pa.int64())
_TYPES |= dict.fromkeys(("event_time", "received_at"), pa.timestamp("us"))
EVENT_SCHEMA = pa.schema(
    [(name, _TYPES.get(name, pa.string())) for name in VIEW_COLUMNS]
)
FEED_SCHEMA = pa.schema([(name, _TYPES.get(name, pa.string())) for name in FEED.names])

DEFAULT_VIEW = {
    "user_id": 1,
    "start_watching": "1/1/2024 10:00",
    "session_id": "d1",
    "province": "north",
    "city": "port",
    "event_type": "News",
    "play_time_ms": 1000,
    "content_type": "Live",
    "device_type": "TV",
}


def make_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Build a DataFrame from column values; naive ``datetime`` values become ``timestamp_ntz``."""
    return from_arrow(spark, pa.table(columns))


def from_arrow(spark: SparkSession, table: pa.Table) -> DataFrame:
    spark_types = {"int64": "long", "timestamp[us]": "timestamp_ntz"}
    schema = ", ".join(
        f"`{f.name}` {spark_types.get(str(f.type), f.type)}" for f in table.schema
    )
    return spark.createDataFrame(table, schema)


def make_events_df(spark: SparkSession, views: Iterable[Mapping]) -> DataFrame:
    """Build an events DataFrame, filling unspecified fields from ``DEFAULT_VIEW``."""
    return from_arrow(
        spark, pa.Table.from_pylist([DEFAULT_VIEW | v for v in views], EVENT_SCHEMA)
    )


def make_feed_df(spark: SparkSession, views: Iterable[Mapping]) -> DataFrame:
    """Build a feed DataFrame, filling unspecified fields from ``DEFAULT_VIEW``.

    ``received_at`` defaults to ``event_time``.
    """
    records = [DEFAULT_VIEW | {"received_at": v.get("event_time")} | v for v in views]
    return from_arrow(spark, pa.Table.from_pylist(records, FEED_SCHEMA))


def write_files(output_dir: Path, **files: str) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (output_dir / f"{name}.csv").write_bytes(text.encode())
    return str(output_dir)


def _hashable(value):
    if isinstance(value, list):
        return tuple(value)
    return float(f"{value:.12g}") if isinstance(value, float) else value


def rows(result: DataFrame | pa.Table, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = [
        map(_hashable, table[name].to_pylist())
        for name in columns or table.column_names
    ]
    return Counter(zip(*values, strict=True))


def collect_as_dict(result: DataFrame | pa.Table, key: str, value: str) -> dict:
    pairs = list(rows(result, key, value).elements())
    assert len(dict(pairs)) == len(pairs), f"{key} is not unique"
    return dict(pairs)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(statement).to_arrow_table()


def assert_same_result(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same rows and columns, ignoring order.

    An ``id`` column omitted from the expected SQL result must be consecutive, starting at 1.
    """
    if "id" in actual.column_names and "id" not in expected.column_names:
        assert sorted(actual["id"].to_pylist()) == list(range(1, len(actual) + 1))
        actual = actual.drop_columns("id")
    assert sorted(actual.column_names) == sorted(expected.column_names)
    actual_rows = rows(actual, *expected.column_names)
    expected_rows = rows(expected)
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
