"""Queries based on sketches and fitted models.

The reference SQL covers only the exact parts of each result, or the ground truth being estimated.
The estimates themselves are covered by accuracy tests.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.analytics import sketches
from skytally.functions.times import timestamp_lit
from skytally.jobs.summaries import FlightSketches
from skytally.models import anomalies, effects, forecast, outcomes, peers
from skytally.plans import shared_sql as sql
from skytally.plans.period import TRAINING_END
from skytally.session import new_scratch_path
from skytally.sources.datasets import read_table, stream_table
from skytally.streaming.risks import RISK_SCHEMA, run_cancellation_scoring

_IN_TEST_PERIOD = f"scheduled_departure >= TIMESTAMP '{TRAINING_END}'"
_CAPPED_DELAY = "least(delay_minutes, 120)"


def approx_airport_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delay percentiles per airport over the full event log.

    A fixed-size sketch per airport avoids sorting its events. Each estimate is a delay observed at
    that airport, with a rank error of at most 0.05%.
    """
    return sketches.estimate_delay_quantiles(
        read_table(spark, data_dir, "flight_events")
    )


SORTED_AIRPORT_DELAYS_SQL = f"""
    SELECT airport, list(delay_minutes ORDER BY delay_minutes) AS delays
    FROM {sql.VALID_EVENTS} WHERE airport IS NOT NULL AND {sql.OPERATED} GROUP BY airport
"""


def approx_distinct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per airport and day, and estimate distinct flights at every grouping level.

    Distinct counts are not additive, but sketches can be merged. A null airport or date marks
    the total across that dimension.
    """
    sketch_store = FlightSketches(spark, new_scratch_path(spark, "sketches"))
    sketch_store.add_events(read_table(spark, data_dir, "flight_events"))
    return sketch_store.estimates()


EXACT_DISTINCT_FLIGHTS_SQL = f"""
    SELECT airport, received_date, count(*) AS events, count(DISTINCT flight_id) AS flights
    FROM (SELECT *, received_at::DATE AS received_date FROM {sql.VALID_EVENTS})
    WHERE airport IS NOT NULL GROUP BY CUBE (airport, received_date) HAVING events > 0
"""


def approx_busiest_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the flights, airlines and airports that account for at least 1% of events.

    These hot keys overload a topic partition or a task. Detection uses a fixed number of counters,
    regardless of the number of flights.
    """
    return sketches.find_hot_keys(read_table(spark, data_dir, "flight_events"))


def adjusted_airline_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each airline's delay, controlling for airport effects.

    The unadjusted ranking is biased against airlines that fly from delay-prone airports.
    """
    return effects.adjusted_airline_delay(read_table(spark, data_dir, "flights"))


UNADJUSTED_AIRLINE_DELAY_SQL = f"""
    SELECT airline, count(*) AS flights, avg(delay_minutes) AS avg_delay
    FROM flights WHERE {sql.OPERATED} GROUP BY airline
"""


def cluster_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airports into four peer groups by delay category distribution.

    An airport's peer group is a better benchmark than the whole network.
    """
    return peers.airport_peer_groups(read_table(spark, data_dir, "flights"))


def predict_delay_minutes(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Train on earlier departures and return predicted and actual delays for the test period.

    Features are airline, origin, hour and weather. Outcomes from ``cutoff`` onward are excluded
    from training. Delays are capped at two hours.
    """
    return outcomes.predict_delays(read_table(spark, data_dir, "flight_events"), cutoff)


LATER_DELAYS_SQL = f"""
    SELECT flight_id, scheduled_departure, {_CAPPED_DELAY} AS actual_delay
    FROM {sql.DEPARTURES} WHERE {_IN_TEST_PERIOD} AND {sql.OPERATED}
"""

# Training set means, used as the baseline for model evaluation.
TRAINING_MEANS_SQL = f"""
    SELECT avg({_CAPPED_DELAY}) FILTER ({sql.OPERATED}) AS delay,
        avg((status = 'CANCELLED')::INTEGER) AS cancelled
    FROM {sql.DEPARTURES} WHERE NOT {_IN_TEST_PERIOD}
"""


def predict_cancellation(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Train on earlier departures and return cancellation risks and outcomes for the test period.

    ``risk`` is a probability, so its sum is the expected number of cancellations.
    """
    return outcomes.predict_cancellations(
        read_table(spark, data_dir, "flight_events"), cutoff
    )


LATER_CANCELLATIONS_SQL = f"""
    SELECT flight_id, scheduled_departure, status = 'CANCELLED' AS cancelled
    FROM {sql.DEPARTURES} WHERE {_IN_TEST_PERIOD}
"""


def stream_cancellation_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Save a model trained on earlier departures, then score streaming events for later ones.

    Each event for a departure that is not yet cancelled gets a ``risk`` score, which changes with
    the reported weather.
    """
    model_path = new_scratch_path(spark, "model")
    output_path = new_scratch_path(spark, "risks")
    event_log = read_table(spark, data_dir, "flight_events")
    outcomes.fit_cancellations(event_log, cutoff).save(spark, model_path)
    event_stream = stream_table(spark, data_dir, "flight_events")
    test_events = event_stream.filter(
        F.col("scheduled_departure") >= timestamp_lit(cutoff)
    )
    run_cancellation_scoring(
        test_events, model_path, output_path, new_scratch_path(spark, "progress")
    )
    return spark.read.schema(RISK_SCHEMA).parquet(output_path)


LATER_REPORTS_SQL = f"""
    SELECT event_seq, flight_id, scheduled_departure
    FROM {sql.VALID_EVENTS} WHERE {_IN_TEST_PERIOD} AND {sql.OPERATED}
"""


def forecast_airport_delay(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Return the forecast and actual mean delay per airport and hour.

    Each forecast uses only events received by the start of its hour, so the rows from ``cutoff``
    onward form a backtest without data leakage.
    """
    return forecast.forecast_airport_delay(
        read_table(spark, data_dir, "flight_events"), cutoff
    )


LATER_AIRPORT_HOURS_SQL = f"""
    SELECT origin, hour_start, count(*) AS departures, avg({_CAPPED_DELAY}) AS actual_avg_delay
    FROM {sql.DEPARTURES} WHERE {_IN_TEST_PERIOD} AND {sql.OPERATED} GROUP BY ALL
"""


def detect_unusual_airport_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each airport and hour for anomalies in traffic, delays and cancellations.

    The baseline accounts for hour of day and weather, so an ordinary storm is not flagged.
    Rows flagged as ``unusual`` include a ``reason``.
    """
    return anomalies.score_airport_hours(read_table(spark, data_dir, "flight_events"))
