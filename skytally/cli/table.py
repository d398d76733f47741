"""Commands that load, modify and maintain the flights table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from skytally import schema
from skytally.analytics.changes import compute_merge_impact
from skytally.cli.locations import (
    open_flights_table,
    open_file_table,
    read_events,
    show,
)
from skytally.jobs import edits, maintenance, transfers
from skytally.jobs.health import report_health
from skytally.sources.datasets import read_parquet, read_manual_input
from skytally.sources.topics import open_topic


def load_command(
    spark: SparkSession, flights: str, table: str, buckets: int | None = None
) -> None:
    """Create the flights table from existing rows, provided they satisfy its constraints."""
    flights_table = open_flights_table(spark, table, buckets)
    if flights_table.exists():
        raise SystemExit("the flights table exists already")
    edits.load(flights_table, read_parquet(spark, flights, schema.FLIGHT_SCHEMA))


def rebuild_command(spark: SparkSession, events: str, table: str) -> None:
    """Overwrite the flights table with the result of replaying an event log."""
    edits.rebuild(open_file_table(spark, table), read_events(spark, events))


def merge_command(
    spark: SparkSession, events: str, table: str, dry_run: bool = False
) -> None:
    """Upsert typed events into the flights table."""
    flights_table = open_flights_table(spark, table)
    updates = read_events(spark, events)
    if dry_run:
        show(compute_merge_impact(flights_table.read(), updates))
    else:
        edits.merge(flights_table, updates)


def insert_command(
    spark: SparkSession, entries: str, table: str, output: str | None = None
) -> None:
    """Insert manual entries and report the outcome of each."""
    manual_entries = read_manual_input(spark, entries, schema.ENTRY_SCHEMA)
    show(edits.insert(open_file_table(spark, table), manual_entries), output)


def correct_command(spark: SparkSession, entries: str, table: str) -> None:
    """Apply manual corrections to status, delay and category."""
    edits.correct(
        open_flights_table(spark, table),
        read_manual_input(spark, entries, schema.ENTRY_SCHEMA),
    )


def delete_command(spark: SparkSession, removals: str, table: str) -> None:
    """Delete a list of flights."""
    edits.delete(
        open_flights_table(spark, table),
        read_manual_input(spark, removals, schema.REQUEST_SCHEMA),
    )


def repair_command(spark: SparkSession, table: str, output: str | None = None) -> None:
    """Repair invalid statuses and categories, and report the changes."""
    show(edits.repair(open_file_table(spark, table)), output)


def expire_command(
    spark: SparkSession, table: str, output: str, before: datetime
) -> None:
    """Move flights whose last event is older than a cutoff into an archive."""
    edits.expire(open_file_table(spark, table), output, before)


def compact_command(
    spark: SparkSession, table: str, by: Sequence[str] = schema.FILTER_COLUMNS
) -> None:
    """Compact the flights table to reclaim space and optimize it for filtered reads."""
    open_flights_table(spark, table).compact(by)


def share_command(
    spark: SparkSession, table: str, catalog_name: str = "flights"
) -> None:
    """Register the flights table as a Spark catalog view that reflects all later changes."""
    open_file_table(spark, table).share(catalog_name)


def unused_command(spark: SparkSession, table: str) -> None:
    """List directories the flights table no longer needs, for cleanup by a retention policy."""
    for directory in open_file_table(spark, table).unused_folders():
        print(directory)


def export_command(spark: SparkSession, table: str, output: str) -> None:
    """Export the flights table to a new directory of plain Parquet files."""
    transfers.export(open_flights_table(spark, table), output)


def maintenance_command(
    spark: SparkSession,
    table: str,
    log: str,
    as_of: datetime | None = None,
    catalog_name: str | None = None,
) -> None:
    """Run daily maintenance: compact the table, refresh its statistics and log a report."""
    show(
        maintenance.run_daily_maintenance(
            open_flights_table(spark, table), log, as_of, catalog_name
        )
    )


def backfill_command(
    spark: SparkSession, events: str, log: str, first: datetime, last: datetime
) -> None:
    """Backfill missed daily reports from the event log."""
    show(
        maintenance.backfill_daily_reports(read_events(spark, events), log, first, last)
    )


def health_command(
    spark: SparkSession, topic: str, table: str, log: str, as_of: datetime | None = None
) -> None:
    """Run the hourly health check on the topic and the table, and log a status line."""
    show(
        report_health(
            open_topic(topic), open_flights_table(spark, table).read(), log, as_of
        )
    )
