"""Small test corpora and brute-force reference implementations. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "group",
    "node",
    "id",
    "count",
    "host",
    "_fields",
    "_hits",
    "_copies",
    "a.b",
)


def corpus(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build a two-partition DataFrame with ``doc_id``, ``text`` and ``CONFLICTING_COLUMNS``."""
    ids = range(len(texts)) if ids is None else ids
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.array(["mine"] * len(texts), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def records(df: DataFrame, order_by: str = "doc_id") -> list[dict]:
    """Collect sorted rows (nulls last), asserting that any conflicting columns are unchanged."""
    rows = df.toArrow().sort_by(order_by).to_pylist()
    assert all(
        row[name] == "mine"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name in row
    )
    return rows


def column(df: DataFrame, name: str) -> list:
    return [row[name] for row in records(df)]


def random_words(count: int, seed: int) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghé", k=rng.randint(4, 11))) for _ in range(count)
    ]


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(statement).to_arrow_table()
