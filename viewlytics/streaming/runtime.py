"""Shared runtime for streaming jobs: sources, sinks and query lifecycle.

A job stores its checkpoints under ``<target>/_checkpoints``, so restarting it with the same
target resumes processing without losing or duplicating rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from viewlytics.schema import FEED
from viewlytics.session import temporary_settings, get_unset_defaults
from viewlytics.sinks.store import Commit, TableStore
from viewlytics.sources.exports import fixed_split_settings

_STREAM_DEFAULTS = {
    # State grows with the number of users, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No output waits for the watermark, so state eviction can wait for the next non-empty batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class Stream:
    """A streaming job's ``source`` directory, ``target`` directory and trigger settings.

    Without an ``interval`` such as ``"1 minute"``, the job processes all available files and
    stops. ``state_partitions`` is fixed by a target's first run.
    """

    spark: SparkSession
    source: str
    target: str
    interval: str | None = None
    files_per_batch: int | None = None
    state_partitions: int | None = None

    @property
    def store(self) -> TableStore:
        """The table store that the job writes to."""
        return TableStore(self.spark, self.target)

    def reader(self) -> DataStreamReader:
        reader = self.spark.readStream
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader

    def feed(self) -> DataFrame:
        """Read the live feed's Parquet files as a streaming DataFrame."""
        return self.reader().schema(FEED).parquet(self.source)

    def apply_batches(
        self,
        name: str,
        stream_df: DataFrame,
        batch_handler: Callable[[Commit, DataFrame], None],
    ) -> StreamingQuery:
        """Pass each micro-batch of new or changed rows to ``batch_handler`` in a single commit.

        The commit also records the batch ID for idempotency, so a batch replayed after a restart
        is not applied twice.
        """
        store = self.store
        metadata_key = f"last_batch.{name}"

        def apply_once(batch_df: DataFrame, batch_id: int) -> None:
            batch_key = [
                self.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                batch_id,
            ]
            if store.snapshot().notes.get(metadata_key) == batch_key:
                # Stateful operators save their state only when the batch is computed.
                batch_df.write.format("noop").mode("append").save()
                return
            with store.commit() as commit:
                batch_handler(commit, batch_df)
                commit.notes[metadata_key] = batch_key

        return self._start(
            name, stream_df.writeStream.outputMode("update").foreachBatch(apply_once)
        )

    def upsert_into(
        self, name: str, stream_df: DataFrame, keys: Sequence[str]
    ) -> StreamingQuery:
        """Upsert an aggregation's changed rows into a table by ``keys`` after each micro-batch."""
        return self.apply_batches(
            name, stream_df, lambda commit, df: commit.upsert(name, df, keys)
        )

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        settings = get_unset_defaults(
            self.spark, _STREAM_DEFAULTS | fixed_split_settings(self.spark)
        )
        if self.state_partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with temporary_settings(self.spark, settings):
            checkpoint_dir = f"{self.target}/_checkpoints/{name}"
            return (
                writer.trigger(**trigger_options)
                .option("checkpointLocation", checkpoint_dir)
                .start()
            )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop them all and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
