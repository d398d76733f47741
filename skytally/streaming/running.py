"""Helpers for starting and stopping streaming queries and identifying their micro-batches."""

from collections.abc import Callable, Mapping
from concurrent.futures import Future
from dataclasses import dataclass, replace
from datetime import timedelta
from threading import Event
from time import monotonic
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skytally.schema import EVENT_LOG_SCHEMA
from skytally.session import session_settings
from skytally.sources.datasets import stream_parquet
from skytally.sources.files import Folder
from skytally.sources.ordered import stored_ranges
from skytally.sources.outputs import Batch, BatchLog, VersionedOutput
from skytally.sources.stored import KeyedTable

# Settings for a stream whose state never expires, and so cannot be kept in memory.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_POLL_SECONDS = 0.2
# Spark counts a batch's files and partitions in 32-bit integers, which also caps its range count.
_MAX_INT = 2**31 - 1


@dataclass(frozen=True)
class RunPolicy:
    """Trigger, termination and retention settings for a streaming query.

    If ``every`` is set, the query runs indefinitely with that trigger interval; otherwise it
    processes the available input and exits. Either way, it stops early after ``time_limit`` or
    once ``stop`` is set. A live query also invokes the ``meanwhile`` callback at the trigger
    interval, concurrently with its batches and even when idle. If ``retention`` is set, it deletes
    files it wrote once they have been superseded for that long.
    """

    every: timedelta | None = None
    time_limit: timedelta | None = None
    stop: Event | None = None
    meanwhile: Callable[[], None] | None = None
    retention: timedelta | None = None

    @property
    def is_live(self) -> bool:
        """Whether the stream waits for more input."""
        return self.every is not None

    def trigger(self) -> dict[str, str | bool]:
        """Return the keyword arguments for ``DataStreamWriter.trigger``."""
        if self.every is None:
            return {"availableNow": True}
        return {
            "processingTime": f"{self.every // timedelta(milliseconds=1)} milliseconds"
        }

    def reclaiming(self, *tables: VersionedOutput) -> Self:
        """Return a policy whose periodic callback also applies ``retention`` to ``tables``."""

        def run_callback_and_cleanup() -> None:
            if self.meanwhile is not None:
                self.meanwhile()
            for table in tables:
                table.reclaim(self.retention)

        return (
            self
            if self.retention is None
            else replace(self, meanwhile=run_callback_and_cleanup)
        )

    def is_over(self, elapsed: timedelta) -> bool:
        """Return whether the time limit has been reached or a stop was requested."""
        timed_out = self.time_limit is not None and elapsed >= self.time_limit
        return timed_out or (self.stop is not None and self.stop.is_set())


AVAILABLE_NOW = RunPolicy()


def run_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, Batch], object],
    progress: str,
    pace: RunPolicy = AVAILABLE_NOW,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> None:
    """Call ``write_batch`` on each micro-batch until the run policy ``pace`` stops the query.

    Spark commits a batch to the checkpoint at ``progress`` only after ``write_batch`` returns. An
    interrupted batch is replayed after a restart with the same ``Batch`` ID. ``settings`` apply
    only to this query. Query failures propagate to the caller.
    """
    stream_id: Future[str] = Future()
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        lambda batch_df, batch_id: write_batch(
            batch_df, Batch(stream_id.result(), batch_id)
        )
    )
    with session_settings(stream.sparkSession, settings or {}):
        query = writer.trigger(**pace.trigger()).start(checkpointLocation=progress)
    stream_id.set_result(str(query.id))
    _await_termination(query, pace)


def run_ordered_stream(
    spark: SparkSession,
    source: str,
    prepare: Callable[[DataFrame], DataFrame],
    write_batch: Callable[[DataFrame, Batch], object],
    progress: str,
    pace: RunPolicy = AVAILABLE_NOW,
    events_per_batch: int | None = None,
) -> None:
    """Like ``run_stream``, but with one batch per ``event_seq`` range in the files at ``source``.

    Spark's file source orders files by modification time, so this reads all pending files at once,
    applies ``prepare`` and sorts the events. After a restart, all ranges from unfinished files
    are replayed with the same ``Batch`` IDs.
    """
    ranges_dir = Folder(spark, f"{progress.rstrip('/')}/ranges")

    def write_in_order(events: DataFrame, batch: Batch) -> None:
        ranges = stored_ranges(
            events, prepare, ranges_dir, str(batch), events_per_batch
        )
        for batch_id, range_df in enumerate(ranges, batch.number * _MAX_INT):
            write_batch(range_df, Batch(batch.stream, batch_id))

    stream = stream_parquet(spark, source, EVENT_LOG_SCHEMA, files_per_batch=_MAX_INT)
    run_stream(stream, write_in_order, progress, pace)


def run_parquet_sink(
    stream: DataFrame, output: str, progress: str, pace: RunPolicy = AVAILABLE_NOW
) -> None:
    """Append a stream's rows to a Parquet directory exactly once, using Spark's file sink."""
    writer = stream.writeStream.format("parquet").trigger(**pace.trigger())
    _await_termination(writer.start(output, checkpointLocation=progress), pace)


def run_aggregation(
    aggregated: DataFrame,
    table: BatchLog | KeyedTable,
    progress: str,
    pace: RunPolicy = AVAILABLE_NOW,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Run a streaming aggregation in update mode, writing each batch's updates to ``table``."""

    def write_batch(updates: DataFrame, batch: Batch) -> None:
        if table.holds(batch):
            # The batch is already committed, but must still be evaluated to update the state store.
            updates.write.format("noop").mode("append").save()
        else:
            table.add(updates, batch)

    table.ensure()
    run_stream(aggregated, write_batch, progress, pace, "update", settings)


def _await_termination(query: StreamingQuery, pace: RunPolicy) -> None:
    started_at = next_callback_at = monotonic()
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            if pace.is_over(timedelta(seconds=monotonic() - started_at)):
                break
            if (
                pace.is_live
                and pace.meanwhile is not None
                and monotonic() >= next_callback_at
            ):
                next_callback_at = monotonic() + pace.every.total_seconds()
                pace.meanwhile()
    finally:
        query.stop()
