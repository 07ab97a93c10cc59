"""Backfill by replaying stored data through a streaming job, one delivery at a time.

The job is stopped after each delivery and resumed from its checkpoints for the next, as a
scheduler would run it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from viewlytics.filesystem import Folder
from viewlytics.functions.times import epoch, seconds
from viewlytics.schema import FEED
from viewlytics.scratch import create_scratch_dir
from viewlytics.sources.archive import restore_files
from viewlytics.streaming.runtime import Stream, await_all

Job = Callable[[Stream], Sequence[StreamingQuery]]

LEAST_ROWS_PER_PARTITION = 10_000
MOST_ROWS_PER_PARTITION = 5_000_000


def split_by_arrival(feed: DataFrame, deliveries: int) -> list[DataFrame]:
    """Split a stored feed into equal ``received_at`` intervals, in chronological order."""
    received_at = col("received_at")
    epoch_seconds = (received_at - epoch()).cast("long")
    start, end = (
        value or 0
        for value in feed.agg(F.min(epoch_seconds), F.max(epoch_seconds)).first()
    )
    splits, remaining_df = [], feed
    for index in range(1, deliveries):
        cutoff = epoch() + seconds(start + (end - start) * index // deliveries)
        splits.append(remaining_df.filter(received_at <= cutoff))
        remaining_df = feed.filter(received_at > cutoff)
    return [*splits, remaining_df]


def replay_feed(feed: DataFrame, job: Job, target: str, deliveries: int = 2) -> Stream:
    """Replay a stored feed through a job in arrival order and return the stream with its tables."""
    stream = _create_stream(feed, target)
    for delivery in split_by_arrival(feed.to(FEED), deliveries):
        delivery.write.mode("append").parquet(stream.source)
        await_all(job(stream))
    return stream


def replay_export(
    lines: DataFrame, job: Job, target: str, deliveries: int = 2
) -> Stream:
    """Replay an archived export's CSV files through a job in ``deliveries`` groups."""
    stream = _create_stream(lines, target)
    for index in range(deliveries):
        delivery_lines = lines.filter(pmod("file_id", lit(deliveries)) == index)
        restore_files(delivery_lines, f"{stream.source}/delivery-{index}")
        await_all(job(stream))
    return stream


def _create_stream(df: DataFrame, target: str) -> Stream:
    spark = df.sparkSession
    landing_dir = f"{create_scratch_dir(spark, 'replay')}/inbox"
    Folder(spark, landing_dir).create()
    row_count = df.count()
    parallelism = min(
        row_count // LEAST_ROWS_PER_PARTITION, spark.sparkContext.defaultParallelism
    )
    num_partitions = max(2, parallelism, row_count // MOST_ROWS_PER_PARTITION)
    return Stream(spark, landing_dir, target, state_partitions=num_partitions)
