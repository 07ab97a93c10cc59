"""Read export files as numbered lines, so that errors can report their file and line number."""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from viewlytics.functions.csv_fields import ends_inside_quotes, is_well_quoted
from viewlytics.operators.timeline import with_running_aggregate
from viewlytics.scratch import (
    broadcast_if_small,
    checkpoint,
    checkpoint_with_metrics,
    lookup_side,
    weight,
)
from viewlytics.session import create_empty_df, get_shuffle_partitions

# Maximum lines that one task should parse, and lines per chunk for running aggregates.
LARGEST_SPLIT = 10_000_000
CHUNK_LINES = 100_000
# A quote left open for more lines than this is treated as malformed, not as a multiline field.
LONGEST_RECORD_LINES = 10_000
_BYTES_PARSED_WHILE_OPENING_A_FILE = 64 * 1024


@dataclass(frozen=True)
class Export:
    """The lines and headers of an export's files.

    ``lines`` has ``file_id``, ``line_no`` (1-based) and ``line``, plus a ``crlf`` line-ending flag
    when read directly from files. ``headers`` has ``file_id`` and the file's first line as
    ``header``, prepared as the lookup side of a join.
    """

    lines: DataFrame
    headers: DataFrame


def read_export(spark: SparkSession, source: str, line_breaks: bool = False) -> Export:
    """Read a UTF-8 export from a file, directory tree or glob, using file paths as ``file_id``.

    Large files are read in parallel splits. Zero-byte files produce no lines; see
    :func:`find_empty_files`. With ``line_breaks``, quoted fields may span multiple lines, as
    described in :func:`merge_multiline_records`.
    """
    scan_df = scan_lines(_session_with_fixed_splits(spark).read, source)
    # A union uses the session of its first DataFrame, while the scan keeps its own settings.
    export = number_lines(create_empty_df(spark, scan_df.schema).union(scan_df))
    return merge_multiline_records(export) if line_breaks else export


def find_empty_files(spark: SparkSession, source: str, export: Export) -> DataFrame:
    """Return the ``file_id`` of each zero-byte file in ``source``, given its ``export``."""

    def normalize_file_ids(files: DataFrame) -> DataFrame:
        return files.select(
            regexp_replace("file_id", r"\A(\w+):///", "$1:/").alias("file_id")
        )

    paths = pa.array(scan_lines(spark.read, source).inputFiles(), pa.string())
    input_files = spark.createDataFrame(pa.table({"file_id": paths}))
    return normalize_file_ids(input_files).join(
        normalize_file_ids(export.headers), "file_id", "anti"
    )


def fixed_split_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that make file splits deterministic, as :func:`number_lines` requires.

    By default, splits depend on the number of active executors, which can change between passes.
    """
    return {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism),
        "spark.sql.files.openCostInBytes": str(_BYTES_PARSED_WHILE_OPENING_A_FILE),
    }


def _session_with_fixed_splits(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in (fixed_split_settings(spark) | spark.conf.getAll).items():
        is_file_system_setting = not key.startswith("spark.")
        if inherited_conf.get(key) != value and (
            is_file_system_setting or session.conf.isModifiable(key)
        ):
            session.conf.set(key, value)
    return session


def scan_lines(reader: DataFrameReader | DataStreamReader, source: str) -> DataFrame:
    """Read each ``line`` without its LF or CRLF, with ``file_id``, ``split_start`` and ``crlf``."""
    text = col("value")
    is_crlf = text.endswith("\r")
    line = when(is_crlf, left(text, length(text) - 1)).otherwise(text)
    return reader.text(str(source), lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("split_start"),
        line.alias("line"),
        is_crlf.alias("crlf"),
    )


def number_lines(scan_df: DataFrame) -> Export:
    """Assign per-file line numbers to the output of :func:`scan_lines` without shuffling it.

    A first pass computes each split's line count and first line. This small summary provides the
    headers and each split's offset from monotonically increasing IDs to line numbers. Lines are
    repartitioned afterwards only if a very large file is not splittable, such as a gzip file.
    """
    indexed_df = scan_df.withColumn("serial", monotonically_increasing_id())
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("split_start")
    )
    split_stats = (
        indexed_df.withColumn("line", when(col("split_start") == 0, col("line")))
        .groupBy("file_id", "split_start")
        .agg(
            count("*").alias("lines"),
            F.min("serial").alias("first"),
            F.max("serial").alias("last"),
            min_by("line", "serial").alias("header"),
        )
        .withColumn("shift", cumulative_lines - col("last"))
    )
    checkpointed_df, metrics = checkpoint_with_metrics(
        split_stats,
        size=weight(*split_stats.columns),
        huge=count_if(col("lines") > LARGEST_SPLIT),
    )
    splits = broadcast_if_small(checkpointed_df, metrics["size"])
    in_split_range = col("serial").between(col("first"), col("last"))
    line_no = when(in_split_range, col("serial") + col("shift")).otherwise(
        raise_error(concat("file_id", lit(" changed while it was being read")))
    )
    joined_df = indexed_df.join(splits, ["file_id", "split_start"], "left")
    lines = joined_df.select("file_id", line_no.alias("line_no"), "line", "crlf")
    if metrics["huge"]:
        lines = lines.repartition(
            get_shuffle_partitions(scan_df.sparkSession), "file_id", "line_no"
        )
    return Export(
        lines, splits.filter(col("split_start") == 0).select("file_id", "header")
    )


def merge_multiline_records(
    export: Export, max_record_lines: int = LONGEST_RECORD_LINES
) -> Export:
    """Merge each record with quoted line breaks into one row, keeping its first line number.

    A quote opens a field only at the start of that field. If it is not closed properly within
    ``max_record_lines`` lines, nothing is merged: the opening line is malformed, and the following
    lines are separate records. Even a single large file is processed in parallel, and only the
    merged lines are shuffled, provided their line numbers can be broadcast.
    """
    first, last = col("first"), col("last")
    span_lines = (
        _find_multiline_spans(export.lines)
        .filter(last - first < max_record_lines)
        .select("file_id", first, last, explode(sequence(first, last)).alias("line_no"))
    )
    joined_df = export.lines.join(
        lookup_side(span_lines), ["file_id", "line_no"], "left"
    )
    line_end = (
        when(col("line_no") == last, "").when(col("crlf"), "\r\n").otherwise("\n")
    )
    fragment = struct("line_no", concat("line", line_end).alias("text"))
    multiline_df = (
        joined_df.filter(first.isNotNull())
        .groupBy("file_id", first)
        .agg(array_join(sort_array(collect_list(fragment))["text"], ""))
    )
    single_line_df = joined_df.filter(first.isNull()).select(
        "file_id", "line_no", "line"
    )
    return Export(single_line_df.union(multiline_df), export.headers)


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return the ``file_id`` and the ``first`` and ``last`` line numbers of each multiline record.

    A line starts either inside or outside quotes, and preserves, toggles or unconditionally sets
    that state. The state before a line can therefore be derived from two running aggregates: the
    last line that set it, and the number of toggles.
    """

    def aggregate_preceding(
        df: DataFrame, name: str, agg_func: Callable, value: Column
    ) -> DataFrame:
        options = {
            "include_current": False,
            "chunk": floor(col("line_no") / CHUNK_LINES),
        }
        aggregated_df = with_running_aggregate(
            df, ["file_id"], ["line_no"], name, agg_func, value, split=True, **options
        )
        return checkpoint(aggregated_df.fillna(0, [name]))

    line, line_no = col("line"), col("line_no")
    opens = col("opens")
    stays_open = col("stays")
    closes = col("closes")
    continuation_line = concat(lit('"'), line)
    states = checkpoint(
        lines.filter(line.contains('"') & (line_no > 1)).select(
            "file_id",
            line_no,
            ends_inside_quotes(line).alias("opens"),
            ends_inside_quotes(continuation_line).alias("stays"),
            is_well_quoted(continuation_line).alias("closes"),
        )
    )
    # A line that can neither continue nor close an open field is parsed as a new record.
    ends_quoted_if_inside = stays_open | (~closes & opens)
    states = aggregate_preceding(
        states, "swaps", F.sum, (opens & ~ends_quoted_if_inside).cast("long")
    )
    encoded_state = 2 * line_no + (opens.cast("long") + col("swaps")) % 2
    states = aggregate_preceding(
        states,
        "last_setting",
        F.max,
        when(opens == ends_quoted_if_inside, encoded_state),
    )
    in_quotes = (col("last_setting") + col("swaps")) % 2 == 1
    starts_span = opens & ~(in_quotes & (stays_open | closes))
    states = aggregate_preceding(
        states.filter(starts_span | (in_quotes & closes)),
        "first",
        F.max,
        when(starts_span, line_no),
    )
    return states.filter(~starts_span).select("file_id", "first", line_no.alias("last"))
