"""Commands that run streaming queries over typed events."""

from datetime import datetime

from pyspark.sql import SparkSession

from skytally import schema
from skytally.cli.locations import open_flights_table, read_events, show, stream_events
from skytally.models.outcomes import fit_cancellations
from skytally.sources.datasets import stream_parquet
from skytally.streaming import activity, resends, risks, status, trends, trips, watched
from skytally.streaming.inspectors import IngestLedger
from skytally.streaming.running import RunPolicy

# Streaming sinks, keyed by the name of the command or option that writes to them.
RESULTS = {
    "ledger": IngestLedger,
    "trend": trends.MinuteTrend,
    "sliding": trends.AirportWindows,
    "late-events": trends.LateEvents,
    "resends": resends.DistinctEvents,
    "alerts": status.Alerts,
    "overtaken": status.OutOfOrderEvents,
    "ranking": status.AirlineRanking,
    "trips": trips.Trips,
    "sessions": activity.UpdateSessions,
    "silences": activity.AirportSilences,
    "watched": watched.WatchedEvents,
}


def trend_command(
    spark: SparkSession, events: str, output: str, progress: str, pace: RunPolicy
) -> None:
    """Maintain a per-minute delay trend from the event stream."""
    sink = trends.MinuteTrend(spark, output)
    trends.run_minute_trend(stream_events(spark, events), sink, progress, pace)


def sliding_command(
    spark: SparkSession,
    events: str,
    output: str,
    late_events: str,
    progress: str,
    pace: RunPolicy,
) -> None:
    """Maintain each airport's mean delay over a one-hour sliding window."""
    window_sink = trends.AirportWindows(spark, output)
    late_sink = trends.LateEvents(spark, late_events)
    trends.run_sliding_delay(
        stream_events(spark, events), window_sink, late_sink, progress, pace
    )


def resends_command(
    spark: SparkSession, events: str, output: str, progress: str, pace: RunPolicy
) -> None:
    """Deduplicate the event stream by dropping resent events."""
    sink = resends.DistinctEvents(spark, output)
    resends.run_deduplication(stream_events(spark, events), sink, progress, pace)


def alerts_command(
    spark: SparkSession,
    events: str,
    table: str,
    output: str,
    progress: str,
    pace: RunPolicy,
    batch_size: int | None = None,
) -> None:
    """Emit an alert when a flight becomes cancelled or severely delayed."""
    flights = open_flights_table(spark, table).read()
    sink = status.Alerts(spark, output)
    status.run_disruption_alerts(events, flights, sink, progress, pace, batch_size)


def ranking_command(
    spark: SparkSession,
    events: str,
    table: str,
    output: str,
    progress: str,
    pace: RunPolicy,
) -> None:
    """Maintain the airline delay ranking from the event stream."""
    flights = open_flights_table(spark, table).read()
    sink = status.AirlineRanking(spark, output)
    status.run_airline_ranking(
        stream_events(spark, events), flights, sink, progress, pace
    )


def trips_command(
    spark: SparkSession, events: str, output: str, progress: str, pace: RunPolicy
) -> None:
    """Maintain one row per flight and day from the event stream."""
    trips.run_trips(
        stream_events(spark, events), trips.Trips(spark, output), progress, pace
    )


def sessions_command(
    spark: SparkSession, events: str, output: str, progress: str, pace: RunPolicy
) -> None:
    """Group each flight's events into sessions."""
    sink = activity.UpdateSessions(spark, output)
    activity.run_update_sessions(stream_events(spark, events), sink, progress, pace)


def silences_command(
    spark: SparkSession, events: str, output: str, progress: str, pace: RunPolicy
) -> None:
    """Detect airports that stop sending events for more than an hour."""
    sink = activity.AirportSilences(spark, output)
    activity.run_silence_watch(stream_events(spark, events), sink, progress, pace)


def watched_command(
    spark: SparkSession,
    events: str,
    lookups: str,
    output: str,
    progress: str,
    pace: RunPolicy,
) -> None:
    """Forward events for flights with a lookup request in the past day."""
    requests = stream_parquet(spark, lookups, schema.REQUEST_SCHEMA)
    sink = watched.WatchedEvents(spark, output)
    watched.run_watched_flights(
        stream_events(spark, events), requests, sink, progress, pace
    )


def train_command(
    spark: SparkSession, events: str, cutoff: datetime, model: str
) -> None:
    """Train a cancellation risk model on past departures and save it."""
    fit_cancellations(read_events(spark, events), cutoff).save(spark, model)


def risks_command(
    spark: SparkSession,
    events: str,
    model: str,
    output: str,
    progress: str,
    pace: RunPolicy,
) -> None:
    """Score each incoming event for cancellation risk using a saved model."""
    risks.run_cancellation_scoring(
        stream_events(spark, events), model, output, progress, pace
    )


def result_command(
    spark: SparkSession, kind: str, folder: str, output: str | None = None
) -> None:
    """Print a streaming query's current output, or export it as plain Parquet files."""
    show(RESULTS[kind](spark, folder).read(), output)
