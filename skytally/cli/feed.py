"""Commands that publish, consume, archive and quarantine events and messages."""

from pyspark.sql import SparkSession

from skytally import schema
from skytally.cli.locations import (
    open_flights_table,
    read_events,
    get_display_rows,
    show,
    stream_events,
)
from skytally.jobs import transfers
from skytally.jobs.dashboard import Dashboard
from skytally.operators.events import parse_messages
from skytally.operators.recovery import recover_events
from skytally.sources.datasets import read_parquet, read_manual_input
from skytally.sources.topics import open_topic
from skytally.streaming import ingest, relay
from skytally.streaming.inspectors import (
    IngestLedger,
    quarantine_in,
    stop_at_unfit_event,
)
from skytally.streaming.running import RunPolicy


def ingest_command(
    spark: SparkSession,
    topic: str,
    table: str,
    progress: str,
    pace: RunPolicy,
    batch_size: int | None = None,
    quarantine: str | None = None,
    ledger: str | None = None,
    strict: bool = False,
    dashboard: str | None = None,
    catalog_name: str = "dashboard",
    test_mode: bool = False,
) -> None:
    """Stream the topic into the flights table and optionally refresh the dashboard."""
    source = open_topic(topic, batch_size)
    flights_table = open_flights_table(spark, table)
    inspectors = [stop_at_unfit_event] if strict else []
    if quarantine is not None:
        inspectors.append(quarantine_in(quarantine))
    if ledger is not None:
        inspectors.append(IngestLedger(spark, ledger).record)
    if dashboard is None or test_mode:
        display_rows = get_display_rows(spark)
        ingest.run_ingest(
            source,
            flights_table,
            progress,
            pace,
            inspectors,
            None,
            test_mode,
            display_rows,
        )
    else:
        dashboard_sink = Dashboard(spark, dashboard, catalog_name)
        ingest.run_live_dashboard(
            source, flights_table, dashboard_sink, progress, pace, inspectors=inspectors
        )


def publish_command(spark: SparkSession, events: str, topic: str) -> None:
    """Publish typed events as JSON messages keyed by flight."""
    transfers.publish(read_events(spark, events), open_topic(topic))


def relay_command(
    spark: SparkSession, events: str, topic: str, progress: str, pace: RunPolicy
) -> None:
    """Stream typed events to the topic as their files arrive."""
    relay.run_publisher(stream_events(spark, events), open_topic(topic), progress, pace)


def consume_command(
    spark: SparkSession, topic: str, output: str, progress: str, pace: RunPolicy
) -> None:
    """Decode the topic's messages into typed Parquet files, without validating them."""
    relay.run_consumer(spark, open_topic(topic), output, progress, pace)


def shorten_command(spark: SparkSession, topic: str, output: str) -> None:
    """Compact the topic into a new file-based topic with only the messages needed for replay."""
    transfers.compact_topic(parse_messages(open_topic(topic).read(spark)), output)


def archive_command(spark: SparkSession, events: str, output: str) -> None:
    """Archive classified events, partitioned by day."""
    transfers.archive(read_events(spark, events), output)


def quarantine_command(spark: SparkSession, topic: str, output: str) -> None:
    """Quarantine all messages that fail validation for the flights table."""
    transfers.quarantine(parse_messages(open_topic(topic).read(spark)), output)


def recover_command(
    spark: SparkSession, quarantine: str, carriers: str, output: str | None = None
) -> None:
    """Recover quarantined messages whose missing fields can be imputed, and flag estimates."""
    quarantined = read_parquet(spark, quarantine, schema.MESSAGE_SCHEMA)
    show(
        recover_events(
            quarantined, read_manual_input(spark, carriers, schema.CARRIER_SCHEMA)
        ),
        output,
    )
