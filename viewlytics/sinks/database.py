"""JDBC sink that atomically replaces tables in a relational database."""

import logging
import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from viewlytics.functions.text import quote_identifier
from viewlytics.session import is_local

log = logging.getLogger(__name__)

URL_SETTING = "spark.viewlytics.jdbc.url"
# Maps JDBC connection properties to the environment variables that supply them.
CONNECTION_VARIABLES = {
    "user": "VIEWLYTICS_DB_USER",
    "password": "VIEWLYTICS_DB_PASSWORD",
    "driver": "VIEWLYTICS_DB_JDBC_CLASS",
}
BATCH_SIZE = 10_000
MAX_LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """JDBC configuration: URL, ``properties`` such as user and password, and connection limit."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def from_environment(cls, url: str) -> "Database":
        """Configure the database at ``url`` with properties from environment variables."""
        env_values = {
            key: os.environ.get(env_var)
            for key, env_var in CONNECTION_VARIABLES.items()
        }
        return cls(
            url, {key: value for key, value in env_values.items() if value is not None}
        )

    @classmethod
    def for_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured by ``URL_SETTING``, or an embedded one if it is unset."""
        url = spark.conf.get(URL_SETTING, None)
        return cls.from_environment(url) if url else cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Return a new in-memory Derby database. It is process-local, so it requires local mode."""
        if not is_local(spark):
            raise RuntimeError(
                "executors cannot reach an embedded database; give a JDBC URL"
            )
        url = f"jdbc:derby:memory:viewlytics_{uuid.uuid4().hex};create=true"
        # Additional writers would only block each other.
        return cls(url, max_connections=2)


def jdbc_load(
    tables: Mapping[str, DataFrame],
    database: Database,
    varchar_length: int | None = None,
    primary_keys: Mapping[str, str] | None = None,
) -> dict[str, int]:
    """Replace database tables with the given DataFrames and return the loaded row counts.

    Executors write staging tables in parallel batches, then a single transaction swaps them all in.
    On failure, the error is raised and the existing tables are unchanged. The database must support
    transactional DDL, as PostgreSQL and Derby do. ``varchar_length`` declares string columns as
    ``VARCHAR`` of that length, except on Derby. ``primary_keys`` maps tables to their primary key
    column, which is indexed once, after the rows are loaded.
    """
    spark = next(iter(tables.values())).sparkSession
    staging_tables = {table: f"{table}_{uuid.uuid4().hex[:8]}" for table in tables}
    try:
        row_counts = {
            table: _write_staging_table(
                df, database, staging_tables[table], varchar_length
            )
            for table, df in tables.items()
        }
        with _transaction(spark, database) as connection:
            for table, key in (primary_keys or {}).items():
                for clause in (
                    f'ALTER COLUMN "{key}" SET NOT NULL',
                    f'ADD PRIMARY KEY ("{key}")',
                ):
                    connection.createStatement().execute(
                        f"ALTER TABLE {staging_tables[table]} {clause}"
                    )
            for table, staging_table in staging_tables.items():
                _drop_table_if_exists(connection, table)
                connection.createStatement().execute(
                    _build_rename_statement(database, staging_table, table)
                )
    except Exception:
        _drop_staging_tables(spark, database, list(staging_tables.values()))
        raise
    log.info("rows found in the database: %s", row_counts)
    return row_counts


def jdbc_scan(
    spark: SparkSession,
    database: Database,
    table: str,
    split_by: str | None = None,
    *,
    key: str | None = None,
) -> DataFrame:
    """Read a database table, in parallel if an integer partition column is given.

    With a dense, indexed ``key``, each connection reads one key range. A table without such a key
    can be partitioned by ``split_by`` modulo the connection count, at the cost of a full table scan
    per connection.
    """
    reader = spark.read.option("preferTimestampNTZ", True).option(
        "fetchsize", BATCH_SIZE
    )
    partition_options = {}
    if key is not None:
        bounds_query = (
            f'(SELECT MIN("{key}") AS low, MAX("{key}") AS high FROM {table}) extremes'
        )
        low, high = (
            value or 0 for value in jdbc_scan(spark, database, bounds_query).first()
        )
        partition_options = {"column": key, "lowerBound": low, "upperBound": high}
        partition_options["numPartitions"] = database.max_connections
    elif split_by is not None:
        bucket_expr = f'ABS(MOD(COALESCE("{split_by}", 0), {database.max_connections}))'
        partition_options["predicates"] = [
            f"{bucket_expr} = {i}" for i in range(database.max_connections)
        ]
    return reader.jdbc(
        database.url, table, properties=dict(database.properties), **partition_options
    )


def _is_derby(database: Database) -> bool:
    return database.url.startswith("jdbc:derby:")


def _write_staging_table(
    df: DataFrame, database: Database, staging_table: str, varchar_length: int | None
) -> int:
    """Write a staging table and return its row count, retrying the load on a count mismatch.

    A task that fails just after committing is rerun, which inserts duplicate rows.
    """
    options = {"batchsize": BATCH_SIZE, "numPartitions": database.max_connections}
    text_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    # Spark sends strings to Derby as CLOB, and Derby rejects a CLOB null in a VARCHAR column.
    if varchar_length and text_columns and not _is_derby(database):
        column_types = [
            f"{quote_identifier(name)} VARCHAR({varchar_length})"
            for name in text_columns
        ]
        options["createTableColumnTypes"] = ", ".join(column_types)
    expected_count = df.count()
    for _ in range(MAX_LOAD_ATTEMPTS):
        writer = df.write.options(**options).mode("overwrite")
        writer.jdbc(database.url, staging_table, properties=dict(database.properties))
        count_query = f"(SELECT COUNT(*) AS row_count FROM {staging_table}) counted"
        actual_count = int(jdbc_scan(df.sparkSession, database, count_query).first()[0])
        if actual_count == expected_count:
            return actual_count
        log.warning(
            "sent %d rows to %s, but it holds %d",
            expected_count,
            staging_table,
            actual_count,
        )
    raise RuntimeError(
        f"{staging_table} did not hold the rows sent to it in {MAX_LOAD_ATTEMPTS} attempts"
    )


@contextmanager
def _transaction(spark: SparkSession, database: Database) -> Iterator:
    jvm = spark.sparkContext._jvm
    properties = jvm.java.util.Properties()
    for key, value in database.properties.items():
        properties.setProperty(key, value)
    connection = jvm.java.sql.DriverManager.getConnection(database.url, properties)
    try:
        connection.setAutoCommit(False)
        yield connection
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.close()


def _drop_table_if_exists(connection, table: str) -> None:
    savepoint = connection.setSavepoint()
    try:
        connection.createStatement().executeQuery(
            f"SELECT 1 FROM {table} WHERE 1 = 0"
        ).close()
    except Py4JJavaError:
        connection.rollback(savepoint)
    else:
        connection.createStatement().execute(f"DROP TABLE {table}")


def _build_rename_statement(database: Database, staging_table: str, table: str) -> str:
    unqualified_name = table.rpartition(".")[2]
    if _is_derby(database):
        return f"RENAME TABLE {staging_table} TO {unqualified_name}"
    return f"ALTER TABLE {staging_table} RENAME TO {unqualified_name}"


def _drop_staging_tables(
    spark: SparkSession, database: Database, staging_tables: list[str]
) -> None:
    try:
        with _transaction(spark, database) as connection:
            for staging_table in staging_tables:
                _drop_table_if_exists(connection, staging_table)
    except Py4JJavaError:
        log.warning("could not drop the staging tables %s", staging_tables)
