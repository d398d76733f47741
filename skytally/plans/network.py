"""Queries for airport connectivity and delay propagation across the flight network."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skytally.analytics import knock_on, network, passengers
from skytally.functions.times import DAY
from skytally.plans import shared_sql as sql
from skytally.plans.period import WEEK_START
from skytally.sources.datasets import read_table


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the network of operated flights.

    ``hub_rank`` is the fraction of time that a random walk over flights spends at the airport.
    Delays propagate furthest from the highest-ranked airports.
    """
    airports = read_table(spark, data_dir, "airports")
    return network.compute_airport_pagerank(
        read_table(spark, data_dir, "flights"), airports
    )


def fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of legs between each pair of airports using operated flights.

    The graph is directed and ignores flight times. Unreachable pairs are omitted.
    """
    return network.compute_min_legs(read_table(spark, data_dir, "flights"))


def earliest_arrivals(
    spark: SparkSession, data_dir: str, start: datetime = WEEK_START - DAY
) -> DataFrame:
    """Compute the earliest feasible arrival time for each origin and destination pair.

    Journeys begin at or after ``start``, use actual times and need 30 minutes per connection.
    """
    return network.compute_earliest_arrivals(
        read_table(spark, data_dir, "flights"), start
    )


def inbound_delay_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean inbound delay at each flight's origin in the hour before its departure.

    Late arrivals hold up aircraft, crews and gates, so this measures propagated delay.
    """
    return knock_on.compute_inbound_traffic(read_table(spark, data_dir, "flights"))


INBOUND_DELAY_PRESSURE_SQL = f"""
    WITH operated AS (FROM flights WHERE {sql.OPERATED})
    SELECT f.flight_id, f.origin, f.delay_minutes, count(i.flight_id) AS inbound,
        avg(i.delay_minutes) AS inbound_avg_delay
    FROM operated f LEFT JOIN operated i ON i.destination = f.origin AND i.flight_id <> f.flight_id
        AND i.actual_arrival BETWEEN f.actual_departure - INTERVAL 60 MINUTE AND f.actual_departure
    WHERE f.actual_departure IS NOT NULL GROUP BY ALL
"""


def delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each delayed flight through its feeder flights to the root of its delay chain.

    A feeder is the same airline's latest delayed arrival at the origin in the two hours before
    departure. ``root_id`` is the chain's first flight and ``depth`` is the number of hops to it.
    """
    return knock_on.trace_delay_chains(read_table(spark, data_dir, "flights"))


DELAY_CHAINS_SQL = f"""
    WITH RECURSIVE late AS (
        FROM flights
        WHERE {sql.OPERATED} AND delay_minutes > 0 AND actual_departure < actual_arrival
    ), fed AS (
        SELECT f.flight_id,
            first(i.flight_id ORDER BY i.actual_arrival DESC, i.flight_id) AS feeder_id
        FROM late f LEFT JOIN late i ON i.airline = f.airline AND i.destination = f.origin
            AND i.actual_arrival BETWEEN f.actual_departure - INTERVAL 2 HOUR AND f.actual_departure
        GROUP BY f.flight_id
    ), chains AS (
        SELECT flight_id, feeder_id, flight_id AS root_id, 0 AS depth
        FROM fed WHERE feeder_id IS NULL
        UNION ALL
        SELECT fed.flight_id, fed.feeder_id, root_id, depth + 1
        FROM fed JOIN chains ON fed.feeder_id = chains.flight_id
    )
    SELECT * FROM chains
"""


def rebook_cancelled_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the next operated flight on each cancelled departure's route, with the wait time.

    Any airline qualifies and there is no maximum wait. Ties are broken by the lowest flight ID.
    """
    return passengers.find_rebookings(read_table(spark, data_dir, "flight_events"))


REBOOK_CANCELLED_DEPARTURES_SQL = f"""
    WITH legs AS {sql.DEPARTURES}
    SELECT c.flight_id, c.scheduled_departure, c.origin, c.destination,
        n.flight_id AS next_flight_id, n.actual_departure AS next_departure,
        date_diff('microsecond', c.scheduled_departure, n.actual_departure) / 6e7 AS wait_minutes
    FROM legs c LEFT JOIN (FROM legs WHERE {sql.OPERATED}) n
        ON n.origin = c.origin AND n.destination = c.destination
        AND n.actual_departure >= c.scheduled_departure
    WHERE c.status = 'CANCELLED'
    QUALIFY row_number() OVER (PARTITION BY c.event_seq ORDER BY next_departure, next_flight_id) = 1
"""


def broken_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled connections and their outcomes per airline and transfer airport.

    A connection is two flights of the same airline with a scheduled layover of 30 to 120 minutes.
    It is cancelled if either flight is cancelled, undecided if either actual time is null, and
    missed if the actual layover is under 30 minutes.
    """
    return passengers.count_connection_outcomes(
        read_table(spark, data_dir, "flight_events")
    )


BROKEN_CONNECTIONS_SQL = f"""
    WITH legs AS {sql.DEPARTURES}, pairs AS (
        SELECT a.airline, a.destination AS transfer_airport, CASE
            WHEN 'CANCELLED' IN (a.status, b.status) THEN 'cancelled'
            WHEN a.actual_arrival IS NULL OR b.actual_departure IS NULL THEN 'undecided'
            WHEN b.actual_departure < a.actual_arrival + INTERVAL 30 MINUTE THEN 'missed'
            ELSE 'made'
        END AS outcome
        FROM legs a JOIN legs b ON a.airline = b.airline AND a.destination = b.origin
            AND a.event_seq <> b.event_seq
            AND b.scheduled_departure >= a.scheduled_arrival + INTERVAL 30 MINUTE
            AND b.scheduled_departure <= a.scheduled_arrival + INTERVAL 120 MINUTE
    )
    SELECT airline, transfer_airport, count(*) AS connections,
        count(*) FILTER (outcome = 'cancelled') AS cancelled,
        count(*) FILTER (outcome = 'undecided') AS undecided,
        count(*) FILTER (outcome = 'missed') AS missed, count(*) FILTER (outcome = 'made') AS made
    FROM pairs GROUP BY ALL
"""
