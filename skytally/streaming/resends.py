"""Streaming deduplication of resent events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.constraints import is_valid
from skytally.schema import EVENT_FIELDS, EVENT_SCHEMA
from skytally.sources.outputs import BatchLog
from skytally.streaming.running import (
    AVAILABLE_NOW,
    ROCKSDB_STATE_SETTINGS,
    RunPolicy,
    run_aggregation,
)


class DistinctEvents(BatchLog):
    """Deduplicated valid events with their original values."""

    schema = EVENT_SCHEMA


def deduplicate_events(events: DataFrame) -> DataFrame:
    """In update mode, emit each distinct valid event only in the first batch that contains it.

    ``dropDuplicates`` would shuffle all duplicates of an event to one task, whereas an aggregation
    combines them before the shuffle. An event is new if all its occurrences have the same batch
    timestamp.
    """
    return (
        events.filter(is_valid())
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*EVENT_FIELDS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def run_deduplication(
    events: DataFrame,
    output: DistinctEvents,
    checkpoint_dir: str,
    policy: RunPolicy = AVAILABLE_NOW,
) -> None:
    """Append each event to ``output`` when it is first seen.

    Duplicates can arrive arbitrarily late, so the deduplication state never expires.
    """
    run_aggregation(
        deduplicate_events(events),
        output,
        checkpoint_dir,
        policy,
        ROCKSDB_STATE_SETTINGS,
    )
