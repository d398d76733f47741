"""Daily maintenance of the flights table and its statistics log."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from skytally.analytics.replay import TimeGrid, compute_totals_history
from skytally.analytics.statistics import (
    compute_column_statistics,
    build_daily_report,
    aggregate_flight_totals,
)
from skytally.functions.times import DAY, utc_now
from skytally.schema import FLIGHT_COLUMNS
from skytally.sources.database import DatabaseFlights
from skytally.sources.flights import FlightTable
from skytally.sources.logs import append_run
from skytally.sources.outputs import SnapshotOutput

log = logging.getLogger(__name__)


class ColumnStatistics(SnapshotOutput):
    """A table's latest column statistics, stored in a directory alongside its data."""

    schema = """
        column_name string, row_count bigint, null_count bigint, distinct_count bigint,
        min_number bigint, max_number bigint, min_time timestamp_ntz, max_time timestamp_ntz,
        max_length int
    """

    def __init__(self, table: FlightTable):
        super().__init__(table.spark, table.folder / "statistics")


def refresh_statistics(table: FlightTable) -> DataFrame:
    """Return the table's column statistics, recomputing and storing them if missing or stale."""
    statistics = ColumnStatistics(table)
    version = table.existing_version()
    if not statistics.exists() or statistics.notes() != version.folders:
        flights = table.rows(version).select(*FLIGHT_COLUMNS)
        statistics.replace(compute_column_statistics(flights), notes=version.folders)
    return statistics.read()


def run_daily_maintenance(
    table: FlightTable | DatabaseFlights,
    log_path: str,
    as_of: datetime | None = None,
    catalog_name: str | None = None,
    retention: timedelta | None = None,
) -> DataFrame:
    """Compact the table and refresh its statistics. On success, log and return the daily report.

    The report covers the whole table: flights per category and the mean delay per airline.

    Args:
        table: Table to maintain. No rows are modified. A database maintains its own statistics.
        log_path: Directory of the statistics log that the report is appended to.
        as_of: Report timestamp. Defaults to now.
        catalog_name: If set, register a ``FlightTable`` as a Spark catalog view with this name,
            and its statistics as ``NAME_statistics``.
        retention: If set, delete superseded files that ``table`` wrote in this run once they have
            been unused for this long. Files from other runs are only counted.
    """
    table.compact()
    if isinstance(table, FlightTable):
        refresh_statistics(table)
        if catalog_name is not None:
            table.share(catalog_name)
            ColumnStatistics(table).offer(f"{catalog_name}_statistics")
        if retention is not None:
            table.reclaim(retention)
        log.info(
            "compacted; %d folders are no longer in use", len(table.unused_folders())
        )
    return append_run(
        build_daily_report(aggregate_flight_totals(table.read(), as_of or utc_now())),
        log_path,
    )


def backfill_daily_reports(
    events: DataFrame, log_path: str, start: datetime, end: datetime
) -> DataFrame:
    """Backfill the statistics log with daily reports from ``start`` to ``end`` and return them."""
    reports = build_daily_report(
        compute_totals_history(events, TimeGrid(start, end, DAY))
    )
    return append_run(reports, log_path)
