"""Full-refresh loads from an export into a fact table, a quarantine table and summary tables.

Each load overwrites its tables in the store at ``target`` in a single commit. A rerun never
appends, and a failed or interrupted run raises its error and leaves the existing tables unchanged.

The fact table is named ``views``. ``quarantine`` holds every rejected record with its source
position, rejection reason and raw line: records from files missing a required header, malformed
records, and records with a number that exceeds 32 bits or a string over 255 characters.

``mapping`` maps CSV headers to column names. Headers must match exactly unless ``loose_headers``
is set, which accepts variants such as ``iduser`` or ``Device_ID``. Each line is one record unless
``line_breaks`` enables multiline quoted fields. ``time_formats`` lists the Spark datetime patterns
used to parse timestamps.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from viewlytics.functions.numbers import total
from viewlytics.functions.text import concat_matching_names
from viewlytics.functions.times import EXPORT_FORMATS, parse_time
from viewlytics.operators.cleaning import (
    clip_range,
    coerce_integer,
    derive_location,
    fill_constant,
    parse_timestamp_or_default,
)
from viewlytics.operators.columns import (
    add_codegen_barrier,
    require_columns,
    with_column_no_inline,
)
from viewlytics.operators.dedup import count_duplicates, latest_row
from viewlytics.operators.limits import conform_schema
from viewlytics.operators.packed import recover_records
from viewlytics.operators.quality import (
    EmptyInputError,
    quality_gate_metrics,
    narrowest_type,
    count_null_cells,
    type_width,
)
from viewlytics.operators.summaries import SUMMARY_TABLES, audience_summaries
from viewlytics.operators.views import fill_view_defaults, with_event_time
from viewlytics.plans.screening import (
    Screened,
    as_records,
    is_accepted,
    mark_faults,
    screen,
)
from viewlytics.schema import (
    AUDIENCE_FACT_SCHEMA,
    FIRST_VIEW_FACT_SCHEMA,
    HEADER_MAPPING,
    LATEST_VIEW_FACT_SCHEMA,
    LONG_MAX,
    MAX_USER_ID,
    NUMERIC_COLUMNS,
    VIEW_COLUMNS,
    VIEW_KEY,
)
from viewlytics.scratch import observe_metrics
from viewlytics.sinks.store import TableStore
from viewlytics.sources.exports import read_export
from viewlytics.sources.records import (
    LINE_KEY,
    parse_escaped_records,
    count_missing_other_fields,
    parse_records_by_header,
)

log = logging.getLogger(__name__)

FACT = "views"
QUARANTINE = "quarantine"
SUSPECTS = "suspect_records"


@dataclass(frozen=True)
class LoadReport:
    """Input, quarantined and stored row counts for a load, plus its data quality metrics.

    The store saves the most recent report in its notes under the ``load`` key.
    """

    records: int
    quarantined: int
    stored: int
    findings: dict[str, Any]


def load_first_views(
    spark: SparkSession,
    source: str,
    target: str,
    mapping: Mapping[str, str] = HEADER_MAPPING,
    loose_headers: bool = False,
    line_breaks: bool = False,
    time_formats: Sequence[str] = EXPORT_FORMATS,
) -> LoadReport:
    """Run quality checks on a CSV export and load the first view per user, device and title.

    Only the user, time, device and title headers are required. Records without a valid timestamp
    are dropped, null keys are filled with 0, and ids are clipped to their valid range. The report
    contains the :func:`~viewlytics.operators.quality.quality_gate` metrics for all source columns,
    including unmapped ones. An export with no well-formed records fails before anything is written.
    """
    records = parse_records_by_header(
        read_export(spark, source, line_breaks),
        mapping,
        required=(*VIEW_KEY, "start_watching"),
        loose_headers=loose_headers,
        other_fields=True,
    )
    columns = list(mapping.values())
    event_time = col("event_time")
    parsed_time = parse_time(col("start_watching"), time_formats)
    deduplicated = with_column_no_inline(
        _deduplicate_records(records, columns), "event_time", parsed_time
    )
    null_count = count_null_cells(columns) + count_missing_other_fields()
    metrics = quality_gate_metrics(col("copies"), null_count, event_time.isNotNull())
    with_metrics = deduplicated.withColumns(
        {name: when(is_accepted(), expr) for name, expr in metrics.items()}
    )
    metric_totals = {name: total(col(name)) for name in metrics}
    first_views = (
        clip_range(fill_constant(with_metrics, 0, VIEW_KEY), "user_id", 0, MAX_USER_ID)
        .groupBy(*VIEW_KEY, "fault")
        .agg(
            F.min(when(~col("only_checked"), event_time)).alias("event_time"),
            F.sum(when(~col("only_checked"), col("copies"))).alias("records"),
            *[expr.alias(name) for name, expr in metric_totals.items()],
        )
    )
    with screen(
        first_views, with_ids=True, storable=event_time.isNotNull(), **metric_totals
    ) as screened:
        if not screened.counts["rows_in"]:
            raise EmptyInputError(str(source))
        fact = conform_schema(
            screened.accepted, _prepend_id_field(FIRST_VIEW_FACT_SCHEMA)
        )
        return _publish(target, fact, screened)


def load_latest_views(
    spark: SparkSession,
    source: str,
    target: str,
    mapping: Mapping[str, str] = HEADER_MAPPING,
    loose_headers: bool = False,
    line_breaks: bool = False,
    time_formats: Sequence[str] = EXPORT_FORMATS,
) -> LoadReport:
    """Clean a CSV export and load the latest view per user, device and title.

    Null strings become ``unknown``, null or negative numbers become 0, and province and city are
    title-cased and combined into ``location``. Invalid timestamps stay null, trigger a warning and
    sort as the latest. Ties are broken by the remaining columns, ascending from left to right.
    """
    export = read_export(spark, source, line_breaks)
    records = parse_records_by_header(
        export, mapping, required=VIEW_COLUMNS, loose_headers=loose_headers
    )
    return load_latest_records(
        records, LATEST_VIEW_FACT_SCHEMA, target, time_formats=time_formats
    )


def load_audience_report(
    spark: SparkSession,
    source: str,
    target: str,
    mapping: Mapping[str, str] = HEADER_MAPPING,
    loose_headers: bool = False,
    line_breaks: bool = False,
    time_formats: Sequence[str] = EXPORT_FORMATS,
) -> LoadReport:
    """Run the main job: load the latest views from a CSV export and aggregate user counts.

    Applies the same rules as :func:`load_latest_views`, but keeps province and city alongside
    location. ``users_by_province`` and ``users_by_content_type`` are built from the stored fact
    table, so they reflect each user's latest views rather than their full viewing history.
    """
    export = read_export(spark, source, line_breaks)
    records = parse_records_by_header(
        export, mapping, required=VIEW_COLUMNS, loose_headers=loose_headers
    )
    return load_latest_records(
        records, AUDIENCE_FACT_SCHEMA, target, summarize=True, time_formats=time_formats
    )


def load_audience_fact(
    events: DataFrame, target: str, summarize: bool = False
) -> LoadReport:
    """Load the main job's fact table from a DataFrame of events.

    Raises ``ValueError`` with the column name if any of the nine required columns is missing.
    """
    records = as_records(events, VIEW_COLUMNS)
    return load_latest_records(
        records, AUDIENCE_FACT_SCHEMA, target, place=(), summarize=summarize
    )


def load_damaged_export(
    spark: SparkSession,
    source: str,
    target: str,
    recover: bool = False,
    summarize: bool = False,
) -> LoadReport:
    """Load every parseable record from a malformed CSV export, coercing values to the target types.

    Numbers are truncated toward zero, or default to 0 if invalid. Timestamps not in the default
    format become 1970-01-01. Null strings and duplicates are preserved. A packed record loads as
    user 0 unless ``recover`` is set. The report includes each column's inferred type and null
    count, and ``suspect_records`` lists records that are incomplete or have a quote in their id.
    """
    records = parse_escaped_records(read_export(spark, source).lines)
    is_parseable = col("reason").isNull()
    missing_columns = concat_matching_names(
        {name: col(name).isNull() for name in VIEW_COLUMNS}
    )
    quality_flags = {
        "missing_columns": when(is_parseable, missing_columns),
        "quoted_id": when(is_parseable & col("user_id").contains('"'), True).otherwise(
            False
        ),
    }
    type_widths = when(
        is_parseable, array(*[type_width(col(name)) for name in VIEW_COLUMNS])
    )
    cleaned = _coerce_types(
        records.withColumns({**quality_flags, "widths": type_widths}), recover
    )

    is_incomplete = col("missing_columns") != ""
    column_profiles = [
        _profile_column(col("widths")[i]).alias(name)
        for i, name in enumerate(VIEW_COLUMNS)
    ]
    with screen(
        mark_faults(
            cleaned,
            AUDIENCE_FACT_SCHEMA,
            LINE_KEY,
            extra=[*LINE_KEY, *quality_flags, "widths", "recovered"],
        ),
        with_ids=True,
        incomplete_records=count_if(is_incomplete),
        quoted_ids=count_if("quoted_id"),
        recovered=count_if(is_accepted() & col("recovered")),
        columns=struct(*column_profiles),
    ) as screened:
        suspect_records = screened.rows.filter(is_incomplete | col("quoted_id")).select(
            *LINE_KEY, *quality_flags
        )
        fact = conform_schema(
            screened.accepted, _prepend_id_field(AUDIENCE_FACT_SCHEMA)
        )
        return _publish(
            target,
            fact,
            screened,
            summarize,
            {SUSPECTS: suspect_records.hint("rebalance")},
        )


def load_damaged_rows(
    rows: DataFrame, target: str, recover: bool = False, summarize: bool = False
) -> LoadReport:
    """Load a malformed export from a DataFrame, keyed by ``row_id``.

    Types are coerced as in :func:`load_damaged_export`. If ``recover`` is set, packed records are
    unpacked to their original values and flagged as ``recovered``.
    """
    row_id_field = require_columns(rows, ["row_id"]).schema["row_id"]
    schema = StructType(
        [row_id_field, *AUDIENCE_FACT_SCHEMA, StructField("recovered", BooleanType())]
    )
    cleaned = _coerce_types(as_records(rows, VIEW_COLUMNS), recover)
    recovered_count = count_if(is_accepted() & col("recovered"))
    flagged = mark_faults(cleaned, schema, ["row_id"])
    with screen(flagged, with_ids=False, recovered=recovered_count) as screened:
        return _publish(
            target, conform_schema(screened.accepted, schema), screened, summarize
        )


def load_latest_records(
    records: DataFrame,
    schema: StructType,
    target: str,
    *,
    place: Sequence[str] = LINE_KEY,
    lineage: Sequence[str] = (),
    summarize: bool = False,
    time_formats: Sequence[str] = EXPORT_FORMATS,
) -> LoadReport:
    """Clean records and load the latest per user, device and title, conformed to ``schema``.

    ``place`` lists the source position columns written to the quarantine table. The ``lineage``
    columns are added to the fact table and act as the final tiebreakers.
    """
    cleaned = clean_records(records, time_formats)
    tiebreakers = [
        name
        for name in (*schema.names, *lineage)
        if name not in (*VIEW_KEY, "event_time")
    ]
    # Group by fault too, so invalid records survive deduplication and reach the quarantine table.
    latest = (
        mark_faults(cleaned, schema, place, extra=lineage)
        .groupBy(*VIEW_KEY, "fault")
        .agg(
            latest_row("event_time", tiebreakers).alias("latest"),
            F.sum("records").alias("records"),
            count_if(col("event_time").isNull()).alias("untimed"),
        )
        .select(*VIEW_KEY, "latest.*", "fault", "records", "untimed")
    )
    invalid_times = total(when(is_accepted(), col("untimed")))
    with screen(latest, with_ids=True, invalid_times=invalid_times) as screened:
        if invalid_time_count := screened.counts["invalid_times"]:
            log.warning(
                "%d records have no valid time; it stays null", invalid_time_count
            )
        fact = conform_schema(
            screened.accepted, _prepend_id_field(schema), unchecked=lineage
        )
        return _publish(target, fact, screened, summarize)


def clean_records(
    records: DataFrame, time_formats: Sequence[str] = EXPORT_FORMATS
) -> DataFrame:
    """Parse timestamps, fill nulls, title-case province and city, and derive ``location``."""
    return derive_location(
        fill_view_defaults(with_event_time(add_codegen_barrier(records), time_formats))
    )


def _prepend_id_field(schema: StructType) -> StructType:
    return StructType([StructField("id", LongType()), *schema])


def _deduplicate_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return invalid records, plus deduplicated well-formed records with a ``copies`` count.

    A well-formed record with an oversized string appears as both. Its fault-free row is flagged
    ``only_checked`` and contributes only to the quality metrics.
    """
    # Ids are clipped later, so only the two string columns can exceed their limits.
    string_schema = StructType(
        [FIRST_VIEW_FACT_SCHEMA["session_id"], FIRST_VIEW_FACT_SCHEMA["event_type"]]
    )
    value_columns = [*columns, "other_fields"]
    flagged = records.withColumn("sound", col("reason").isNull())
    is_oversized = col("sound") & ~is_accepted()
    return count_duplicates(
        mark_faults(flagged, string_schema, LINE_KEY, extra=[*value_columns, "sound"])
        .withColumn(
            "only_checked", explode(array_distinct(array(lit(False), is_oversized)))
        )
        .withColumn("fault", when(~col("only_checked"), col("fault")))
        .drop("sound", "records")
    )


def _coerce_types(records: DataFrame, recover: bool) -> DataFrame:
    rows = (
        recover_records(records)
        if recover
        else records.withColumn("recovered", lit(False))
    )
    # Map 64-bit overflow to LONG_MAX so the record is quarantined instead of loaded with a 0.
    with_integers = coerce_integer(
        add_codegen_barrier(rows), NUMERIC_COLUMNS, overflow=LONG_MAX
    )
    with_timestamps = parse_timestamp_or_default(
        add_codegen_barrier(with_integers), "start_watching"
    )
    return derive_location(
        with_timestamps.withColumnRenamed("start_watching", "event_time")
    )


def _profile_column(width: Column) -> Column:
    """Aggregate per-value type widths into a column's inferred type and null count."""
    null_count = count_if(width == 0)
    return struct(
        narrowest_type(width).alias("inferred_type"), null_count.alias("missing")
    )


def _publish(
    target: str,
    fact: DataFrame,
    screened: Screened,
    summarize: bool = False,
    extra_tables: Mapping[str, DataFrame] | None = None,
) -> LoadReport:
    metrics = Row(**screened.counts).asDict(recursive=True)
    record_count, quarantined_count, accepted_count = map(
        metrics.pop, ("records", "quarantined", "accepted")
    )
    observed_fact, observation = observe_metrics(fact, rows=count("*"))
    with TableStore(fact.sparkSession, target).commit() as commit:
        # Drop stale tables that other load types may have derived from the previous fact table.
        commit.drop(SUSPECTS, *SUMMARY_TABLES)
        tables = {
            FACT: observed_fact,
            QUARANTINE: screened.quarantine,
            **(extra_tables or {}),
        }
        commit.replace_all(tables)
        if (stored_count := observation.get["rows"]) != accepted_count:
            raise RuntimeError(
                f"{accepted_count} rows were accepted, but {stored_count} were written"
            )
        if summarize:
            commit.replace_all(audience_summaries(commit.read(FACT)))
        report = LoadReport(record_count, quarantined_count, stored_count, metrics)
        commit.notes["load"] = asdict(report)
    log.info("loaded %s: %s", target, report)
    return report
