"""Append-only ingestion jobs for damaged CSV files and the deduplicated feed."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    current_timestamp,
    greatest,
    lit,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from viewlytics.functions.times import epoch, hour_start, seconds, to_instant
from viewlytics.operators.cleaning import coerce_integer, parse_timestamp_or_default
from viewlytics.plans.loads import FACT, QUARANTINE
from viewlytics.schema import FEED, FEED_VIEW_COLUMNS, NUMERIC_COLUMNS
from viewlytics.scratch import checkpoint, observe_metrics
from viewlytics.sinks.store import Commit
from viewlytics.sources.exports import number_lines, scan_lines
from viewlytics.sources.records import (
    parse_escaped_records,
    faulty,
    filter_valid_records,
)
from viewlytics.streaming.runtime import Stream

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "set_aside"
MAX_LATENESS_HOURS = 24
# An hour's state is evicted once it falls this far behind the latest event hour.
STATE_RETENTION_HOURS = MAX_LATENESS_HOURS + 1


def is_early() -> Column:
    """Return whether a feed row was received before its event time."""
    return col("received_at") < col("event_time")


def is_late() -> Column:
    """Return whether a feed row was received over ``MAX_LATENESS_HOURS`` after its event time."""
    return col("received_at") > col("event_time") + seconds(MAX_LATENESS_HOURS * 3600)


def _is_on_time() -> Column:
    return coalesce(~is_early() & ~is_late(), lit(False))


def process_deduplicated_stream(
    stream: Stream,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
    batch_handler: Callable[[Commit, DataFrame], None],
) -> StreamingQuery:
    """Apply ``transform`` to on-time views and pass each distinct row to ``batch_handler`` once.

    ``transform`` must preserve the ``hour`` column. Lateness depends only on each row's event and
    arrival times, so batch boundaries cannot affect results and the watermark only evicts state.
    If files arrive in ``received_at`` order, no on-time row can fall behind the watermark.

    All other rows are quarantined in ``set_aside`` in the same commit, with a ``reason``: ``early``,
    ``late``, ``no_time``, or ``out_of_order`` if their file arrived after their hour's state expired.
    """
    # The watermark starts at 1970-01-01, so clamp earlier hours to keep them ahead of it.
    hour = to_instant(greatest(hour_start("event_time"), epoch() + seconds(3600)))
    feed = stream.feed().withColumn("hour", hour)
    views = feed.filter(_is_on_time()).drop("received_at")
    deduplicated_df = deduplicate_stream(
        transform(views.withWatermark("hour", f"{STATE_RETENTION_HOURS} hours"))
    )
    # Spark drops rows behind the watermark, so a copy of every row bypasses the stateful operator.
    hour_epoch_seconds = unix_seconds("hour")
    new_rows = deduplicated_df.select(
        hour_epoch_seconds.alias("second"),
        struct(*deduplicated_df.drop("hour").columns).alias("new"),
    )
    raw_rows = feed.select(
        *FEED.names, when(_is_on_time(), hour_epoch_seconds).alias("second")
    )
    latest_hour_key = f"newest_hour.{name}"

    def route_batch(commit: Commit, batch_df: DataFrame) -> None:
        # The cutoff never lags Spark's watermark, which is based on a subset of the same hours.
        cutoff = commit.notes.get(latest_hour_key, 0) - STATE_RETENTION_HOURS * 3600
        within_retention = coalesce(col("second") > cutoff, lit(False))
        is_new = col("new").isNotNull()
        observed_df, observation = observe_metrics(
            batch_df,
            newest=F.max("second"),
            out_of_order=count_if(~is_new & (col("second") <= cutoff)),
        )
        rows = checkpoint(observed_df.filter(is_new == within_retention))
        batch_handler(commit, rows.filter(is_new).select("new.*"))
        commit.append(
            QUARANTINE_TABLE,
            rows.filter(~is_new).select(
                *FEED.names, _quarantine_reason().alias("reason")
            ),
        )
        commit.notes[latest_hour_key] = max(
            commit.notes.get(latest_hour_key, 0), observation.get["newest"] or 0
        )
        if observation.get["out_of_order"]:
            log.warning(
                "set aside %(out_of_order)d rows whose files came out of order",
                observation.get,
            )

    combined_df = new_rows.unionByName(raw_rows, allowMissingColumns=True)
    return stream.apply_batches(name, combined_df, route_batch)


def _quarantine_reason() -> Column:
    timing_reason = when(is_early(), "early").when(is_late(), "late")
    return timing_reason.when(_is_on_time(), "out_of_order").otherwise("no_time")


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a watermarked stream, emitting each row in the batch where it first occurs.

    ``dropDuplicates`` would send every duplicate to the same task, whereas an aggregation combines
    duplicates before the shuffle. In a stream, ``current_timestamp`` is the batch timestamp, even
    on replay, so a row is new if its minimum and maximum batch timestamps are equal.
    """
    return (
        df.withColumn("batch", current_timestamp())
        .groupBy(*df.columns)
        .agg((F.min("batch") == F.max("batch")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def drop_repeats(stream: Stream) -> list[StreamingQuery]:
    """Deduplicate on-time views and append them to the ``views`` table.

    Rows are duplicates if they differ only in ``received_at``. A view's state is evicted once a
    duplicate could no longer be on time, so other rows cannot be checked and go to ``set_aside``.
    """

    def append_views(commit: Commit, views: DataFrame) -> None:
        commit.append(FACT, views)

    return [
        process_deduplicated_stream(stream, FACT, lambda views: views, append_views)
    ]


def ingest_damaged_files(stream: Stream) -> list[StreamingQuery]:
    """Append parseable records from damaged CSV files to ``views`` and the rest to ``quarantine``.

    Numbers are truncated toward zero, or default to 0 if invalid. Timestamps not in the standard
    format default to 1970-01-01. Strings, packed records and duplicates are left as they are.
    """

    def append_batch(commit: Commit, lines: DataFrame) -> None:
        parsed_df = parse_escaped_records(number_lines(lines).lines)
        malformed_line = when(col("reason").isNotNull(), col("line"))
        records = checkpoint(parsed_df.withColumn("line", malformed_line))
        coerced_df = coerce_integer(filter_valid_records(records), NUMERIC_COLUMNS)
        typed_df = parse_timestamp_or_default(coerced_df, "start_watching")
        views = typed_df.withColumnRenamed("start_watching", "event_time")
        commit.append(FACT, views.select(*FEED_VIEW_COLUMNS))
        commit.append(QUARANTINE, faulty(records))

    return [
        stream.apply_batches(
            FACT, scan_lines(stream.reader(), stream.source), append_batch
        )
    ]
