"""Event log queries that reconstruct history not retained in the current-state table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skytally.analytics import changes, history
from skytally.analytics.replay import TimeGrid, compute_headline_history
from skytally.functions.times import HOUR
from skytally.plans import shared_sql as sql
from skytally.plans.period import WEEK_END, WEEK_START
from skytally.sources.datasets import read_table

_ARRIVAL_WINDOW = "WINDOW arrival AS (PARTITION BY flight_id ORDER BY event_seq)"


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order events that overwrite newer data.

    The upsert uses arrival order rather than event time. ``is_final`` marks flights whose stored
    row remains stale because no further event arrived.
    """
    return history.find_stale_overwrites(read_table(spark, data_dir, "flight_events"))


STALE_OVERWRITES_SQL = f"""
    SELECT event_seq, flight_id, event_timestamp,
        max(event_timestamp) OVER arrival AS newest_before,
        lead(event_seq) OVER arrival IS NULL AS is_final
    FROM {sql.ACCEPTED_EVENTS} {_ARRIVAL_WINDOW}
    QUALIFY event_timestamp < newest_before
"""


def flight_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each flight's status and delay.

    Consecutive events with the same values form one version. The latest has a null ``valid_to``.
    """
    return history.build_status_history(read_table(spark, data_dir, "flight_events"))


FLIGHT_STATUS_HISTORY_SQL = f"""
    SELECT flight_id, row_number() OVER versions AS version_no, status, delay_minutes, first_seq,
        valid_from, lead(valid_from) OVER versions AS valid_to, events
    FROM (
        SELECT flight_id, status, delay_minutes, min(event_seq) AS first_seq,
            first(received_at ORDER BY event_seq) AS valid_from, count(*) AS events
        FROM (
            SELECT *, row_number() OVER arrival - row_number() OVER (
                PARTITION BY flight_id, status, delay_minutes ORDER BY event_seq
            ) AS run
            FROM {sql.VALID_EVENTS} {_ARRIVAL_WINDOW}
        )
        GROUP BY flight_id, status, delay_minutes, run
    )
    WINDOW versions AS (PARTITION BY flight_id ORDER BY first_seq)
"""


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delay category transitions between consecutive events for the same flight.

    ``share`` is the transition probability given the current category, including self-transitions.
    """
    return history.count_category_transitions(
        read_table(spark, data_dir, "flight_events")
    )


CATEGORY_TRANSITIONS_SQL = f"""
    SELECT from_category, to_category, count(*) AS transitions,
        count(*) / sum(count(*)) OVER (PARTITION BY from_category) AS share
    FROM (
        SELECT lag(delay_category) OVER arrival AS from_category, delay_category AS to_category
        FROM {sql.VALID_EVENTS} {_ARRIVAL_WINDOW}
    )
    WHERE from_category IS NOT NULL GROUP BY from_category, to_category
"""


def status_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight status as of each lookup request, for investigating complaints.

    Returns one row per flight and request time. ``event_seq`` identifies the source event, or is
    null if the stored row was used. The status columns are null if the flight was not yet known.
    """
    return history.get_status_as_of_requests(
        read_table(spark, data_dir, "flight_lookups"),
        read_table(spark, data_dir, "flights"),
        read_table(spark, data_dir, "flight_events"),
    )


STATUS_AT_REQUEST_TIME_SQL = f"""
    WITH asked AS (
        SELECT flight_id, requested_at, count(*) AS requests FROM flight_lookups
        WHERE flight_id IS NOT NULL AND requested_at IS NOT NULL GROUP BY ALL
    ), news AS (
        FROM flights UNION ALL BY NAME FROM {sql.ACCEPTED_EVENTS}
    )
    SELECT asked.flight_id, requested_at, requests, event_seq, status, delay_minutes, delay_category
    FROM asked LEFT JOIN news ON news.flight_id = asked.flight_id
        AND coalesce(received_at, requested_at) <= requested_at
    QUALIFY 1 = row_number() OVER (
        PARTITION BY asked.flight_id, requested_at ORDER BY event_seq DESC NULLS LAST
    )
"""


def delay_report_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well early reports predict final outcomes, by airline and lead time in hours."""
    return changes.compute_report_accuracy(read_table(spark, data_dir, "flight_events"))


DELAY_REPORT_ACCURACY_SQL = f"""
    SELECT airline, lead_hours, count(*) AS reports,
        100 * count(*) FILTER (is_right) / count(*) AS right_pct,
        avg(miss) AS mean_error, avg(abs(miss)) AS mean_absolute_error
    FROM (
        SELECT d.airline, e.delay_category = d.delay_category AS is_right,
            if('CANCELLED' IN (e.status, d.status), NULL, e.delay_minutes - d.delay_minutes)
                AS miss,
            floor(epoch(scheduled_departure - e.received_at) / 3600) AS ahead,
            (CASE WHEN ahead >= 6 THEN 6 ELSE greatest(least(ahead, 3), -1) END)::INTEGER
                AS lead_hours
        FROM {sql.VALID_EVENTS} e JOIN {sql.DEPARTURES} d USING (flight_id, scheduled_departure)
        WHERE e.event_seq < d.event_seq
    )
    GROUP BY airline, lead_hours
"""


def kpi_history_hourly(
    spark: SparkSession,
    data_dir: str,
    start: datetime = WEEK_START,
    end: datetime = WEEK_END,
) -> DataFrame:
    """Compute hourly point-in-time snapshots of the six dashboard KPIs.

    Each snapshot uses the stored flights and the events received before that hour.
    """
    return compute_headline_history(
        read_table(spark, data_dir, "flights"),
        read_table(spark, data_dir, "flight_events"),
        TimeGrid(start + HOUR, end, HOUR),
    )


KPI_HISTORY_HOURLY_SQL = f"""
    WITH hours(as_of) AS (
        FROM generate_series({sql.START} + INTERVAL 1 HOUR, {sql.END}, INTERVAL 1 HOUR)
    ), news AS (
        SELECT flight_id, event_seq, received_at, status, delay_minutes, delay_category
        FROM {sql.ACCEPTED_EVENTS}
        UNION ALL
        SELECT flight_id, NULL, TIMESTAMP '-infinity', status, delay_minutes, delay_category
        FROM flights
    ), states AS (
        FROM hours JOIN news ON received_at < as_of
        QUALIFY 1 = row_number() OVER (
            PARTITION BY as_of, flight_id ORDER BY event_seq DESC NULLS LAST
        )
    )
    SELECT as_of, {sql.HEADLINE} FROM hours LEFT JOIN states USING (as_of) GROUP BY as_of
"""
