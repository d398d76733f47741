"""Streaming jobs over typed events, each run until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from skytally.plans import shared_sql as sql
from skytally.plans.state import FLIGHT_DAY_STATE_SQL, MERGE_EVENTS_SQL
from skytally.session import new_scratch_path
from skytally.sources.datasets import read_table, stream_table, table_path
from skytally.streaming import activity, resends, status, trends, trips, watched


def stream_delay_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays per minute of event time without dropping late events.

    The dashboard trend removes a flight from its previous minute on each update. This trend counts
    events instead, so counts for past minutes never decrease.
    """
    events = stream_table(spark, data_dir, "flight_events")
    trend = trends.MinuteTrend(spark, new_scratch_path(spark, "trend"))
    trends.run_minute_trend(events, trend, new_scratch_path(spark, "progress"))
    return trend.read()


STREAM_DELAY_BY_MINUTE_SQL = f"""
    SELECT date_trunc('minute', event_timestamp) AS minute_start, count(*) AS events,
        count(*) FILTER (status = 'CANCELLED') AS cancelled,
        avg(delay_minutes) FILTER ({sql.OPERATED}) AS avg_delay
    FROM {sql.VALID_EVENTS} GROUP BY minute_start
"""


def stream_airport_sliding_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's mean delay over a one-hour sliding window.

    The slide interval is 15 minutes. Events received more than six hours after their event time
    are routed to a side output.
    """
    events = stream_table(spark, data_dir, "flight_events")
    windows = trends.AirportWindows(spark, new_scratch_path(spark, "windows"))
    late_events = trends.LateEvents(spark, new_scratch_path(spark, "late-events"))
    trends.run_sliding_delay(
        events, windows, late_events, new_scratch_path(spark, "progress")
    )
    return windows.read()


STREAM_AIRPORT_SLIDING_DELAY_SQL = f"""
    SELECT airport, window_start, count(*) AS events, avg(delay_minutes) AS avg_delay
    FROM (
        SELECT airport, delay_minutes, time_bucket(INTERVAL 15 MINUTE, event_timestamp)
            - to_minutes(unnest([0, 15, 30, 45])) AS window_start
        FROM {sql.VALID_EVENTS}
        WHERE airport IS NOT NULL AND {sql.OPERATED}
            AND received_at <= event_timestamp + INTERVAL 6 HOUR
    )
    GROUP BY airport, window_start
"""


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid events, regardless of how far apart the duplicates arrive.

    Running this before the upsert prevents a redelivered event from overwriting newer data.
    """
    events = stream_table(spark, data_dir, "flight_events")
    sink = resends.DistinctEvents(spark, new_scratch_path(spark, "distinct-events"))
    resends.run_deduplication(events, sink, new_scratch_path(spark, "progress"))
    return sink.read()


STREAM_DROP_RESENDS_SQL = (
    f"SELECT DISTINCT {sql.EVENT_FIELDS} FROM flight_events WHERE {sql.VALID}"
)


def stream_disruption_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a flight transitions to ``CANCELLED`` or ``MAJOR_DELAY``.

    Alerts do not repeat while the category is unchanged. The flights table provides initial state.
    Events are streamed in bounded ``event_seq`` ranges, regardless of file order.
    """
    events_path = table_path(data_dir, "flight_events")
    alerts = status.Alerts(spark, new_scratch_path(spark, "alerts"))
    flights = read_table(spark, data_dir, "flights")
    status.run_disruption_alerts(
        events_path, flights, alerts, new_scratch_path(spark, "progress")
    )
    return alerts.read()


STREAM_DISRUPTION_ALERTS_SQL = f"""
    SELECT event_seq, flight_id,
        coalesce(
            lag(e.delay_category) OVER (PARTITION BY flight_id ORDER BY event_seq), s.delay_category
        ) AS previous_category,
        e.delay_category, e.delay_minutes, e.event_timestamp
    FROM {sql.ACCEPTED_EVENTS} e LEFT JOIN flights s USING (flight_id)
    QUALIFY e.delay_category IN ('MAJOR_DELAY', 'CANCELLED')
        AND e.delay_category IS DISTINCT FROM previous_category
"""


def stream_airline_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the airline ranking, replacing a flight's previous contribution on each update.

    Each micro-batch updates the airline totals incrementally, avoiding a full recomputation.
    """
    events = stream_table(spark, data_dir, "flight_events")
    ranking = status.AirlineRanking(spark, new_scratch_path(spark, "ranking"))
    flights = read_table(spark, data_dir, "flights")
    status.run_airline_ranking(
        events, flights, ranking, new_scratch_path(spark, "progress")
    )
    return ranking.read().drop("delay_sum")


STREAM_AIRLINE_RANKING_SQL = f"""
    SELECT * FROM {sql.delay_ranking(f"({MERGE_EVENTS_SQL})", "airline")}
"""


def stream_flight_day_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one current-state row per flight and day from the event stream.

    This is the streaming equivalent of ``flight_day_state`` and produces the same final rows.
    """
    events = stream_table(spark, data_dir, "flight_events")
    sink = trips.Trips(spark, new_scratch_path(spark, "trips"))
    trips.run_trips(events, sink, new_scratch_path(spark, "progress"))
    return sink.read()


STREAM_FLIGHT_DAY_STATE_SQL = FLIGHT_DAY_STATE_SQL


def stream_update_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each flight's events to separate trips that share a flight number.

    A gap of more than three hours ends a session. A late event may merge two sessions.
    """
    events = stream_table(spark, data_dir, "flight_events")
    sessions = activity.UpdateSessions(spark, new_scratch_path(spark, "sessions"))
    activity.run_update_sessions(events, sessions, new_scratch_path(spark, "progress"))
    return sessions.read()


STREAM_UPDATE_SESSIONS_SQL = f"""
    SELECT flight_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
        count(*) AS events, max(delay_minutes) AS max_delay,
        bool_or(status = 'CANCELLED') AS ever_cancelled
    FROM (
        SELECT *, count(*) FILTER (pause > INTERVAL 3 HOUR) OVER (
            PARTITION BY flight_id ORDER BY event_timestamp
        ) AS session_no
        FROM (
            SELECT *, event_timestamp - lag(event_timestamp) OVER (
                PARTITION BY flight_id ORDER BY event_timestamp
            ) AS pause
            FROM {sql.VALID_EVENTS}
        )
    )
    GROUP BY flight_id, session_no
"""


def stream_watched_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit events for flights that were looked up in the preceding 24 hours.

    Events and lookups are both streams, and either side may arrive first. Each event is emitted
    once, even if it matches multiple lookups.
    """
    events = stream_table(spark, data_dir, "flight_events")
    lookups = stream_table(spark, data_dir, "flight_lookups")
    sink = watched.WatchedEvents(spark, new_scratch_path(spark, "watched"))
    watched.run_watched_flights(
        events, lookups, sink, new_scratch_path(spark, "progress")
    )
    return sink.read()


STREAM_WATCHED_FLIGHTS_SQL = f"""
    SELECT event_seq, flight_id, status, delay_minutes, received_at
    FROM {sql.VALID_EVENTS} e
    WHERE EXISTS (
        FROM flight_lookups l
        WHERE l.flight_id = e.flight_id
            AND received_at BETWEEN requested_at AND requested_at + INTERVAL 24 HOUR
    )
"""


def stream_silent_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect airport reporting gaps longer than one hour, including ongoing gaps.

    Uses the feed's latest ``received_at`` instead of wall-clock time, so replays are deterministic.
    """
    events = stream_table(spark, data_dir, "flight_events")
    reporting_gaps = activity.AirportSilences(
        spark, new_scratch_path(spark, "silences")
    )
    activity.run_silence_watch(
        events, reporting_gaps, new_scratch_path(spark, "progress")
    )
    return reporting_gaps.read()


STREAM_SILENT_AIRPORTS_SQL = """
    SELECT airport, received_at AS silent_from,
        lead(received_at) OVER (PARTITION BY airport ORDER BY received_at) AS resumed_at
    FROM flight_events WHERE airport IS NOT NULL
    QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM flight_events))
        > silent_from + INTERVAL 60 MINUTE
"""
