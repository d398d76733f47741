"""Punctuality by route, airline, airport, weather and hour."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skytally.analytics import breakdowns, changes, departures, panels
from skytally.plans import shared_sql as sql
from skytally.plans.period import WEEK_END, WEEK_START
from skytally.sources.datasets import read_table


def route_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six dashboard KPIs for each route.

    Each direction between a pair of airports is a separate route.
    """
    return panels.headline(
        read_table(spark, data_dir, "flights"), "origin", "destination"
    )


ROUTE_PUNCTUALITY_SQL = f"""
    SELECT origin, destination, {sql.HEADLINE} FROM flights GROUP BY origin, destination
"""


def airline_ranking_by_known_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines after mapping variants of known names to their canonical name.

    Matching ignores case, trailing spaces and Unicode normalization form.
    """
    carriers = read_table(spark, data_dir, "carriers")
    return breakdowns.rank_airlines_by_canonical_name(
        read_table(spark, data_dir, "flights"), carriers
    )


AIRLINE_RANKING_BY_KNOWN_NAME_SQL = f"""
    SELECT *, (row_number() OVER (ORDER BY avg_delay DESC, airline))::INTEGER AS place
    FROM (
        SELECT coalesce(c.airline, f.airline) AS airline, c.airline IS NOT NULL AS known,
            count(DISTINCT f.airline) AS spellings, count(*) AS flights,
            {sql.MEAN_DELAY} AS avg_delay
        FROM flights f LEFT JOIN carriers c
            ON lower(nfc_normalize(rtrim(f.airline, ' '))) = lower(nfc_normalize(c.airline))
        WHERE {sql.OPERATED} GROUP BY 1, 2
    )
"""


def airline_daily_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by daily on-time percentage, with the day-over-day change in rank."""
    return changes.compute_daily_rankings(read_table(spark, data_dir, "flight_events"))


AIRLINE_DAILY_STANDINGS_SQL = f"""
    WITH figures AS (
        SELECT scheduled_departure::DATE AS service_date, airline, count(*) AS departures,
            {sql.ON_TIME_PCT} AS on_time_pct, {sql.MEAN_DELAY} AS avg_delay
        FROM {sql.DEPARTURES} WHERE airline IS NOT NULL GROUP BY service_date, airline
    ), standings AS (
        SELECT *, (
            row_number() OVER (PARTITION BY service_date ORDER BY on_time_pct DESC, airline)
        )::INTEGER AS place
        FROM figures
    )
    SELECT today.*, earlier.place - today.place AS places_gained
    FROM standings today LEFT JOIN standings earlier
        ON earlier.airline = today.airline AND earlier.service_date = today.service_date - 1
"""


def punctuality_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flight counts and mean delay by airline, airport and category, with all subtotals.

    A null marks the total across that dimension, so any drill-down is a filter on this result.
    """
    return breakdowns.build_punctuality_cube(read_table(spark, data_dir, "flights"))


PUNCTUALITY_CUBE_SQL = f"""
    SELECT airline, airport, delay_category, count(*) AS flights,
        count(*) FILTER ({sql.OPERATED}) AS operated, {sql.MEAN_DELAY} AS avg_delay
    FROM flights GROUP BY CUBE (airline, airport, delay_category) HAVING count(*) > 0
"""


def worst_flights_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's ten most delayed flights, with their share of its total delay minutes.

    This shows whether a high mean is caused by a few outliers or by widespread delays.
    """
    return breakdowns.get_most_delayed_flights_per_airport(
        read_table(spark, data_dir, "flights")
    )


WORST_FLIGHTS_PER_AIRPORT_SQL = f"""
    SELECT airport,
        (row_number() OVER (PARTITION BY airport ORDER BY delay_minutes DESC, flight_id))::INTEGER
            AS place,
        flight_id, airline, delay_minutes,
        delay_minutes / sum(delay_minutes) OVER (PARTITION BY airport) AS delay_share
    FROM flights WHERE {sql.OPERATED} AND delay_minutes > 0 QUALIFY place <= 10
"""


def delay_percentiles_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail delay percentiles per airline.

    Unlike the mean, percentiles are robust to outliers. Each is an observed delay value.
    """
    return breakdowns.compute_delay_percentiles(read_table(spark, data_dir, "flights"))


DELAY_PERCENTILES_BY_AIRLINE_SQL = f"""
    SELECT airline, n AS flights, delays[(50 * n + 99) // 100] AS p50,
        delays[(90 * n + 99) // 100] AS p90, delays[(99 * n + 99) // 100] AS p99,
        delays[n] AS max_delay
    FROM (
        SELECT airline, count(*) AS n, list(delay_minutes ORDER BY delay_minutes) AS delays
        FROM flights WHERE {sql.OPERATED} GROUP BY airline
    )
"""


def weather_delay_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delays and cancellations by weather condition, with a baseline for the same airports.

    Uses the latest event per departure. Any excess of ``avg_delay`` over the ``usual_delay``
    baseline is attributed to the weather rather than the airport.
    """
    return departures.compute_weather_impact(
        read_table(spark, data_dir, "flight_events")
    )


WEATHER_DELAY_IMPACT_SQL = f"""
    SELECT weather_condition, count(*) AS departures,
        100 * count(*) FILTER (status = 'CANCELLED') / count(*) AS cancelled_pct,
        avg(delay_minutes) FILTER ({sql.OPERATED}) AS avg_delay,
        avg(norm) FILTER ({sql.OPERATED}) AS usual_delay
    FROM (
        SELECT *, avg(delay_minutes) FILTER ({sql.OPERATED}) OVER (PARTITION BY origin) AS norm
        FROM {sql.DEPARTURES}
    )
    GROUP BY weather_condition
"""


def departure_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute departure punctuality by airport and hour of day.

    Uses the latest event per departure, grouped by scheduled departure hour.
    """
    return departures.compute_hourly_punctuality(
        read_table(spark, data_dir, "flight_events")
    )


DEPARTURE_HOUR_PROFILE_SQL = f"""
    SELECT origin, hour(scheduled_departure)::INTEGER AS hour_of_day, count(*) AS departures,
        {sql.rounded_ratio("100 * count(*) FILTER (status = 'CANCELLED')", "count(*)")} AS cancelled_pct,
        {sql.ON_TIME_PCT} AS on_time_pct, {sql.MEAN_DELAY} AS avg_delay
    FROM {sql.DEPARTURES} GROUP BY origin, hour_of_day
"""


def airport_rolling_delay(
    spark: SparkSession,
    data_dir: str,
    start: datetime = WEEK_START,
    end: datetime = WEEK_END,
) -> DataFrame:
    """Build a gap-filled hourly delay series for each known airport, with a six-hour rolling mean.

    The rolling mean is weighted by departure count, so low-traffic hours do not distort it.
    """
    events = read_table(spark, data_dir, "flight_events")
    return departures.compute_rolling_delay(
        events, read_table(spark, data_dir, "airports"), start, end
    )


AIRPORT_ROLLING_DELAY_SQL = f"""
    SELECT grid.airport, grid.hour_start,
        count(*) FILTER (d.hour_start = grid.hour_start) AS departures,
        avg(delay_minutes) FILTER (d.hour_start = grid.hour_start) AS avg_delay,
        count(d.hour_start) AS departures_6h, avg(delay_minutes) AS avg_delay_6h
    FROM (
        SELECT airport, unnest(range({sql.START}, {sql.END}, INTERVAL 1 HOUR)) AS hour_start
        FROM airports
    ) grid
    LEFT JOIN (FROM {sql.DEPARTURES} WHERE {sql.OPERATED}) d ON d.origin = grid.airport
        AND d.hour_start BETWEEN grid.hour_start - INTERVAL 5 HOUR AND grid.hour_start
    GROUP BY grid.airport, grid.hour_start
"""


def airport_disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each airport's consecutive disrupted hours into episodes.

    An hour is disrupted if more than half of its departures were cancelled or had a major delay.
    An episode ends at the first hour that is not disrupted or has no departures.
    """
    return departures.find_disruption_episodes(
        read_table(spark, data_dir, "flight_events")
    )


AIRPORT_DISRUPTION_EPISODES_SQL = f"""
    WITH bad_hours AS (
        SELECT origin, hour_start, count(*) AS departures,
            count(*) FILTER (status = 'CANCELLED' OR delay_minutes >= 31) AS disrupted
        FROM {sql.DEPARTURES} GROUP BY origin, hour_start HAVING 2 * disrupted > departures
    )
    SELECT origin, min(hour_start) AS episode_start,
        max(hour_start) + INTERVAL 1 HOUR AS episode_end,
        sum(departures)::BIGINT AS departures, sum(disrupted)::BIGINT AS disrupted
    FROM (
        SELECT *,
            hour_start - to_hours(row_number() OVER (PARTITION BY origin ORDER BY hour_start))
                AS run
        FROM bad_hours
    )
    GROUP BY origin, run
"""


def airline_disruption_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how early each airline announced cancellations and major delays.

    A disruption counts as announced if it was reported before the scheduled departure.
    """
    return departures.compute_disruption_notice(
        read_table(spark, data_dir, "flight_events")
    )


AIRLINE_DISRUPTION_NOTICE_SQL = f"""
    SELECT airline, delay_category, count(*) AS departures, count(notice) AS announced,
        avg(notice) AS avg_notice_minutes
    FROM (
        SELECT airline, delay_category, (
            SELECT max(epoch(d.scheduled_departure - e.received_at)) / 60 FROM {sql.VALID_EVENTS} e
            WHERE e.flight_id = d.flight_id AND e.scheduled_departure = d.scheduled_departure
                AND e.delay_category IN ('CANCELLED', 'MAJOR_DELAY')
                AND e.received_at < d.scheduled_departure
        ) AS notice
        FROM {sql.DEPARTURES} d WHERE delay_category IN ('CANCELLED', 'MAJOR_DELAY')
    )
    GROUP BY airline, delay_category
"""
