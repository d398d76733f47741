"""Scheduled jobs: maintenance, statistics, health checks and archiving."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from skytally.functions.times import DAY
from skytally.jobs import maintenance, transfers
from skytally.jobs.health import report_health
from skytally.plans import shared_sql as sql
from skytally.plans.dashboard import AVG_DELAY_BY_AIRLINE_SQL, CATEGORY_DISTRIBUTION_SQL
from skytally.plans.inputs import copy_flights_table, message_topic
from skytally.plans.period import WEEK_END, WEEK_START
from skytally.session import new_scratch_path
from skytally.sources.datasets import read_table


def daily_maintenance(
    spark: SparkSession, data_dir: str, as_of: datetime = WEEK_START
) -> DataFrame:
    """Run maintenance on a flights table copy, then log and return category and airline metrics.

    The table is compacted and its statistics are refreshed first; if that fails, nothing is logged.
    The metrics cover the whole table and are timestamped with ``as_of``.
    """
    table = copy_flights_table(spark, data_dir)
    statistics_log = new_scratch_path(spark, "statistics-log")
    # This copy has no other readers, so superseded files can be deleted immediately.
    return maintenance.run_daily_maintenance(
        table, statistics_log, as_of, retention=timedelta(0)
    )


DAILY_MAINTENANCE_SQL = f"""
    SELECT {sql.START} AS as_of, 'category' AS section, place, delay_category AS label,
        flights::DOUBLE AS amount, printf('%s: %d', delay_category, flights) AS line
    FROM ({CATEGORY_DISTRIBUTION_SQL})
    UNION ALL
    SELECT {sql.START}, 'airline', place, airline, avg_delay,
        printf('%s: %.1f min', airline, avg_delay)
    FROM ({AVG_DELAY_BY_AIRLINE_SQL})
"""


def daily_statistics_backfill(
    spark: SparkSession,
    data_dir: str,
    start: datetime = WEEK_START,
    end: datetime = WEEK_END,
) -> DataFrame:
    """Compute statistics as of each midnight from the event log, then log and return them.

    Backfills the days on which the daily job did not run, in a single pass over the event log.
    """
    events = read_table(spark, data_dir, "flight_events")
    statistics_log = new_scratch_path(spark, "statistics-log")
    reports = maintenance.backfill_daily_reports(
        events, statistics_log, start + DAY, end
    )
    return reports.select("as_of", "section", "label", "amount")


DAILY_STATISTICS_BACKFILL_SQL = f"""
    WITH states AS (
        SELECT as_of, flight_id, {sql.upsert_aggregates("event_seq")}
        FROM generate_series({sql.START} + INTERVAL 1 DAY, {sql.END}, INTERVAL 1 DAY) days(as_of)
        JOIN {sql.ACCEPTED_EVENTS} ON received_at < as_of
        GROUP BY as_of, flight_id
    )
    SELECT as_of, 'category' AS section, delay_category AS label, count(*)::DOUBLE AS amount
    FROM states GROUP BY as_of, delay_category
    UNION ALL
    SELECT as_of, 'airline', airline, {sql.MEAN_DELAY}
    FROM states WHERE {sql.OPERATED} GROUP BY as_of, airline
"""


def flights_column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return null counts, distinct counts and ranges for a copy of the flights table.

    Returns one row per column. Distinct counts are approximate; all other statistics are exact.
    """
    return maintenance.refresh_statistics(copy_flights_table(spark, data_dir))


def hourly_health_report(
    spark: SparkSession, data_dir: str, as_of: datetime = WEEK_START
) -> DataFrame:
    """Check that the messages and flights are readable, then log and return a status line.

    If either read fails, the job fails and logs nothing, so a missing line indicates a failure.
    """
    flights = read_table(spark, data_dir, "flights")
    return report_health(
        message_topic(data_dir), flights, new_scratch_path(spark, "health"), as_of
    )


def archive_events_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the classified events partitioned by date, and return a summary of the archive.

    The archive preserves the history that upserts overwrite. Late-arriving events are written to
    the partition for their event date, and reruns do not create duplicates.
    """
    events = read_table(spark, data_dir, "flight_events")
    return transfers.archive_summary(
        transfers.archive(events, new_scratch_path(spark, "archive"))
    )


ARCHIVE_EVENTS_BY_DAY_SQL = f"""
    SELECT event_timestamp::DATE AS event_date, delay_category, count(*) AS events,
        count(DISTINCT flight_id) AS flights, sum(delay_minutes)::BIGINT AS delay_sum,
        count(*) FILTER (received_at::DATE > event_timestamp::DATE) AS received_later
    FROM {sql.VALID_EVENTS} GROUP BY event_date, delay_category
"""
