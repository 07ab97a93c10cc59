"""All-or-nothing loading of each file in an export."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    bool_or,
    col,
    count,
    lit,
    when,
)

from viewlytics.operators.limits import conform_schema, is_within_limits, target_schema
from viewlytics.schema import HEADER_MAPPING
from viewlytics.scratch import lookup_side, materialize
from viewlytics.sinks.store import TableStore
from viewlytics.sources.exports import find_empty_files, read_export
from viewlytics.sources.records import parse_header_names, parse_records_by_header

RECORDS = "records"
FILE_STATUS = "file_status"


def load_whole_files(
    spark: SparkSession,
    source: str,
    target: str,
    mapping: Mapping[str, str] = HEADER_MAPPING,
    file_id: Callable[[Column], Column] = lambda path: path,
) -> DataFrame:
    """Load records as-is from files that pass validation, and return the status of every file.

    A rejected file gets the first status that applies: ``missing_header``, ``empty``,
    ``bad_record`` or ``over_limit``. Zero-byte files count as ``missing_header``. ``file_id`` maps
    a path to a file id; paths that share an id are accepted or rejected together. The ``records``
    and ``file_status`` tables are overwritten on every run.
    """
    export = read_export(spark, source)
    records = parse_records_by_header(export, mapping).withColumn(
        "file_id", file_id(col("file_id"))
    )
    schema = target_schema(records, list(mapping.values()))
    staged = materialize(
        records.select(
            "file_id",
            *schema.names,
            col("reason").isNotNull().alias("unsound"),
            (~is_within_limits(schema)).alias("too_large"),
        )
    )
    empty_files = find_empty_files(spark, source, export).withColumn("names", array())
    files = parse_header_names(export).unionByName(empty_files)
    header_checks = files.select(
        file_id(col("file_id")).alias("file_id"),
        (array_size(array_except(lit(list(mapping)), "names")) > 0).alias(
            "lacks_header"
        ),
    )
    status = (
        when(bool_or("lacks_header"), "missing_header")
        .when(count("unsound") == 0, "empty")
        .when(bool_or("unsound"), "bad_record")
        .when(bool_or("too_large"), "over_limit")
        .otherwise("loaded")
    )
    file_statuses = lookup_side(
        staged.unionByName(header_checks, allowMissingColumns=True)
        .groupBy("file_id")
        .agg(status.alias("status"), count("unsound").alias("record_count"))
    )
    accepted = staged.join(
        file_statuses.filter(col("status") == "loaded"), "file_id", "semi"
    )

    with TableStore(spark, target).commit() as commit:
        conformed = conform_schema(accepted, schema.add(staged.schema["file_id"]))
        stored = commit.replace(RECORDS, conformed)
        stored_counts = stored.groupBy("file_id").agg(count("*").alias("stored_rows"))
        report = file_statuses.join(stored_counts, "file_id", "left").fillna(
            0, ["stored_rows"]
        )
        return commit.replace(FILE_STATUS, report)
