"""Streaming jobs that publish typed events to a topic and consume them from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skytally.jobs.transfers import publish
from skytally.operators.events import parse_messages
from skytally.schema import EVENT_SCHEMA, MESSAGE_SCHEMA
from skytally.sources.topics import Topic
from skytally.streaming.running import (
    AVAILABLE_NOW,
    RunPolicy,
    run_stream,
    run_parquet_sink,
)

CONSUMED_SCHEMA = StructType(
    [field for field in MESSAGE_SCHEMA if field.name != "msg_value"]
    + EVENT_SCHEMA.fields
)


def run_publisher(
    events: DataFrame,
    topic: Topic,
    checkpoint_dir: str,
    policy: RunPolicy = AVAILABLE_NOW,
) -> None:
    """Publish a stream of typed events with at-least-once delivery.

    An interrupted batch is resent in full and in order before any later batch, so ingestion
    still ends up with the latest event for each flight.
    """
    run_stream(
        events, lambda batch_df, _: publish(batch_df, topic), checkpoint_dir, policy
    )


def run_consumer(
    spark: SparkSession,
    topic: Topic,
    output_path: str,
    checkpoint_dir: str,
    policy: RunPolicy = AVAILABLE_NOW,
) -> None:
    """Decode every message to Parquet with the ingestion parser, without validation or clamping."""
    events = parse_messages(topic.read_stream(spark)).select(*CONSUMED_SCHEMA.names)
    run_parquet_sink(events, output_path, checkpoint_dir, policy)
