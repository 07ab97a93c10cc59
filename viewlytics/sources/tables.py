"""Readers for the raw Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "view_events",
    "view_feed",
    "damaged_rows",
    "export_lines",
    "damaged_lines",
    "erasure_requests",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def view_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parsed main export. Numeric columns are typed; the timestamp is still a string."""
    return read_table(spark, data_dir, "view_events")


def view_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read views as received by the collector, with ``event_time`` and ``received_at``."""
    return read_table(spark, data_dir, "view_feed")


def damaged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parsed damaged export: ``row_id`` and nine string columns."""
    return read_table(spark, data_dir, "damaged_rows")


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the main export's archived CSV lines: ``file_id``, ``line_no`` and ``line``."""
    return read_table(spark, data_dir, "export_lines")


def damaged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the damaged export's archived CSV lines: ``file_id``, ``line_no`` and ``line``."""
    return read_table(spark, data_dir, "damaged_lines")


def erasure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read requests to erase a user's views: ``request_id``, ``user_id``, ``requested_at``."""
    return read_table(spark, data_dir, "erasure_requests")
