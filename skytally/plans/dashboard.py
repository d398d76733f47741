"""Queries for the individual dashboard panels and a full refresh, based on the flights table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skytally.analytics import panels
from skytally.jobs.dashboard import Dashboard
from skytally.operators.edits import lookup_flight_status
from skytally.plans import shared_sql as sql
from skytally.plans.period import WEEK_START
from skytally.session import new_scratch_path
from skytally.sources.datasets import read_table


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total, delayed, cancelled and on-time counts, on-time percentage and mean delay.

    Delayed and on-time counts use the stored category; the cancelled count uses the status.
    Cancelled flights are included in the percentage's denominator but excluded from the mean.
    """
    return panels.headline(read_table(spark, data_dir, "flights"))


KPI_SUMMARY_SQL = f"SELECT {sql.HEADLINE} FROM flights"


def avg_delay_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all airlines by the mean delay of their operated flights.

    On-time flights count as 0 minutes. Ranking uses the mean rounded to one decimal, with ties
    broken by name.
    """
    return panels.delay_ranking(read_table(spark, data_dir, "flights"), "airline").drop(
        "flights"
    )


AVG_DELAY_BY_AIRLINE_SQL = f"""
    SELECT airline, avg_delay, place FROM {sql.delay_ranking("flights", "airline")}
"""


def avg_delay_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all airports by the mean delay of their operated flights.

    Flights are grouped by reporting airport, which may differ from the origin.
    """
    return panels.delay_ranking(read_table(spark, data_dir, "flights"), "airport").drop(
        "flights"
    )


AVG_DELAY_BY_AIRPORT_SQL = f"""
    SELECT airport, avg_delay, place FROM {sql.delay_ranking("flights", "airport")}
"""


def top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten airports by mean delay, in descending order, as a two-column report."""
    top_airports_df = panels.top_delayed_airports(
        read_table(spark, data_dir, "flights")
    )
    return top_airports_df.select("airport", "avg_delay")


TOP_AIRPORTS_SQL = (
    f"SELECT airport, avg_delay FROM ({AVG_DELAY_BY_AIRPORT_SQL}) WHERE place <= 10"
)


def top_delayed_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten airports by mean delay, with their operated flight counts.

    No minimum flight count is applied; the count gives the sample size for each mean.
    """
    return panels.top_delayed_airports(read_table(spark, data_dir, "flights"))


TOP_DELAYED_AIRPORTS_SQL = f"""
    SELECT airport, avg_delay, flights, place
    FROM {sql.delay_ranking("flights", "airport")}
    WHERE place <= 10
"""


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights in each stored delay category.

    Categories are not recomputed, so invalid values appear as stored.
    """
    return panels.category_distribution(read_table(spark, data_dir, "flights"))


CATEGORY_DISTRIBUTION_SQL = """
    SELECT delay_category, count(*) AS flights,
        (row_number() OVER (ORDER BY count(*) DESC, delay_category))::INTEGER AS place
    FROM flights GROUP BY delay_category
"""


def delay_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = WEEK_START
) -> DataFrame:
    """Compute the mean delay per minute over the last six hours from the current flight state.

    Each flight is bucketed by the minute of its last event. Minutes without operated flights are
    omitted.
    """
    return panels.delay_trend(read_table(spark, data_dir, "flights"), as_of)


DELAY_TREND_SQL = f"""
    SELECT date_trunc('minute', event_timestamp) AS minute_start, avg(delay_minutes) AS avg_delay
    FROM flights WHERE {sql.OPERATED} AND {sql.IN_RANGE} GROUP BY ALL
"""


def delayed_flights_in_range(
    spark: SparkSession, data_dir: str, as_of: datetime = WEEK_START
) -> DataFrame:
    """Return the delayed flights in the dashboard's six-hour window.

    This is a drill-down of the delay trend, filtered on the stored category.
    """
    return panels.delayed_in_range(read_table(spark, data_dir, "flights"), as_of)


DELAYED_FLIGHTS_IN_RANGE_SQL = f"""
    SELECT flight_id, airline, airport, status, delay_minutes, delay_category, event_timestamp
    FROM flights WHERE {sql.DELAYED} AND {sql.IN_RANGE}
"""


def recent_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 flights with the latest event timestamps.

    Cancelled flights and future timestamps are included; the dashboard's window does not apply.
    """
    return panels.recent_flights(read_table(spark, data_dir, "flights"))


RECENT_FLIGHTS_SQL = """
    SELECT (row_number() OVER (ORDER BY event_timestamp DESC, flight_id))::INTEGER AS place,
        flight_number, airline, origin, destination, status, delay_minutes, delay_category,
        event_timestamp
    FROM flights QUALIFY place <= 15
"""


def newest_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently inserted flights.

    Useful as a quick check that ingestion is adding rows.
    """
    return panels.newest_flights(read_table(spark, data_dir, "flights"))


NEWEST_FLIGHTS_SQL = """
    SELECT flight_id, status, delay_category,
        (row_number() OVER (ORDER BY created_at DESC, flight_id))::INTEGER AS place
    FROM flights QUALIFY place <= 5
"""


def lookup_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current status of every requested flight, including unknown flights.

    Requests are aggregated to one row per flight. ``found`` indicates a match in the flights table.
    """
    requests = read_table(spark, data_dir, "flight_lookups")
    return lookup_flight_status(read_table(spark, data_dir, "flights"), requests)


LOOKUP_FLIGHTS_SQL = """
    SELECT flight_id, count(*) AS requests, id IS NOT NULL AS found,
        status, delay_minutes, delay_category, event_timestamp
    FROM flight_lookups LEFT JOIN flights USING (flight_id)
    WHERE flight_id IS NOT NULL GROUP BY ALL
"""


def dashboard_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = WEEK_START
) -> DataFrame:
    """Write all twelve panels from a single table snapshot and return their rows.

    Querying panels separately could give inconsistent results while ingestion is writing. The
    output columns are ``panel``, ``place`` (position within the panel), ``label`` and ``amount``.
    """
    dashboard = Dashboard(spark, new_scratch_path(spark, "dashboard"))
    dashboard.refresh(read_table(spark, data_dir, "flights"), as_of)
    return dashboard.overview()


DASHBOARD_REFRESH_SQL = f"""
    SELECT panel, 1 AS place, NULL::VARCHAR AS label, amount
    FROM (SELECT COLUMNS(*)::DOUBLE FROM ({KPI_SUMMARY_SQL}))
    UNPIVOT INCLUDE NULLS (amount FOR panel IN (
        total_flights, delayed_flights, cancelled_flights, on_time_flights, on_time_pct, avg_delay
    ))
    UNION ALL
    SELECT 'avg_delay_by_airline', place, airline, avg_delay FROM ({AVG_DELAY_BY_AIRLINE_SQL})
    UNION ALL
    SELECT 'avg_delay_by_airport', place, airport, avg_delay FROM ({AVG_DELAY_BY_AIRPORT_SQL})
    UNION ALL
    SELECT 'top_delayed_airports', place, airport, avg_delay FROM ({TOP_DELAYED_AIRPORTS_SQL})
    UNION ALL
    SELECT 'category_distribution', place, delay_category, flights
    FROM ({CATEGORY_DISTRIBUTION_SQL})
    UNION ALL
    SELECT 'recent_flights', place, flight_number, delay_minutes FROM ({RECENT_FLIGHTS_SQL})
    UNION ALL
    SELECT 'delay_trend', (row_number() OVER (ORDER BY minute_start))::INTEGER,
        strftime(minute_start, '%Y-%m-%d %H:%M'), avg_delay
    FROM ({DELAY_TREND_SQL})
"""
