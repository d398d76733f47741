"""Sessionization of flight updates and detection of airport inactivity."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.delays import is_cancelled
from skytally.functions.times import floor_time, interval_lit
from skytally.operators.events import filter_valid_events
from skytally.operators.spans import merge_intervals
from skytally.sources.outputs import Batch, BatchLog, SnapshotOutput
from skytally.streaming.running import AVAILABLE_NOW, RunPolicy, run_stream


class UpdateSessions(BatchLog):
    """Event sessions per flight, separated by more than ``gap`` of inactivity."""

    schema = """
        flight_id string, session_start timestamp_ntz, session_end timestamp_ntz,
        events bigint, max_delay int, ever_cancelled boolean
    """
    gap = timedelta(hours=3)

    def read(self) -> DataFrame:
        """Return all sessions, merging partial sessions written by different batches."""
        return self.combine(super().read())

    def combine(self, rows: DataFrame) -> DataFrame:
        """Merge each flight's intervals that are within ``gap`` of each other."""
        return merge_intervals(
            rows,
            "flight_id",
            "session_start",
            "session_end",
            self.gap,
            F.sum("events").alias("events"),
            F.max("max_delay").alias("max_delay"),
            F.bool_or("ever_cancelled").alias("ever_cancelled"),
        )


class _AirportActivity(SnapshotOutput):
    """Intervals of continuous activity per airport; roughly one row per inactivity gap.

    Rows with a null airport are retained because they also advance the feed's latest timestamp.
    """

    schema = "airport string, first_sign timestamp_ntz, last_sign timestamp_ntz"


class AirportSilences(SnapshotOutput):
    """Inactivity gaps per airport. ``resumed_at`` is null while a gap is ongoing."""

    schema = "airport string, silent_from timestamp_ntz, resumed_at timestamp_ntz"


def run_update_sessions(
    events: DataFrame,
    sessions: UpdateSessions,
    checkpoint_dir: str,
    policy: RunPolicy = AVAILABLE_NOW,
) -> None:
    """Incrementally update ``sessions``. Arbitrarily late events can extend or merge sessions.

    Spark's session windows support this only by emitting every session in every batch. Instead,
    each batch aggregates one interval per flight and tumbling window of length ``gap``. A flight's
    events within one such window always belong to the same session.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        intervals = batch_df.groupBy(
            "flight_id", floor_time(F.col("event_timestamp"), sessions.gap)
        ).agg(
            F.min("event_timestamp").alias("session_start"),
            F.max("event_timestamp").alias("session_end"),
            F.count("*").alias("events"),
            F.max("delay_minutes").alias("max_delay"),
            F.bool_or(is_cancelled()).alias("ever_cancelled"),
        )
        sessions.add(sessions.combine(intervals), batch)

    sessions.ensure()
    valid_events = filter_valid_events(events).select(
        "flight_id", "event_timestamp", "status", "delay_minutes"
    )
    run_stream(valid_events, write_batch, checkpoint_dir, policy)


def run_silence_watch(
    events: DataFrame,
    output: AirportSilences,
    checkpoint_dir: str,
    policy: RunPolicy = AVAILABLE_NOW,
    gap: timedelta = timedelta(minutes=60),
) -> None:
    """Track airport inactivity longer than ``gap``. Invalid events also count as activity."""
    activity = _AirportActivity(output.spark, output.folder / "_activity")

    def write_batch(batch_df: DataFrame, _: Batch) -> None:
        new_intervals = batch_df.groupBy(
            "airport", floor_time(F.col("received_at"), gap)
        ).agg(
            F.min("received_at").alias("first_sign"),
            F.max("received_at").alias("last_sign"),
        )
        intervals = activity.read().unionByName(
            new_intervals.select(*activity.schema.names)
        )
        # Merging intervals is idempotent, so there is no need to detect replayed batches.
        activity.replace(
            merge_intervals(intervals, "airport", "first_sign", "last_sign", gap)
        )
        output.replace(_find_activity_gaps(activity.read(), gap))

    activity.ensure()
    output.ensure()
    policy = policy.reclaiming(activity, output)
    run_stream(
        events.select("airport", "received_at"), write_batch, checkpoint_dir, policy
    )


def _find_activity_gaps(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Return gaps between intervals, plus gaps still open as of the feed's latest timestamp."""
    latest_time = intervals.agg(F.max("last_sign")).scalar()
    resumed_at = F.lead("first_sign").over(
        Window.partitionBy("airport").orderBy("first_sign")
    )
    return (
        intervals.filter(F.col("airport").isNotNull())
        .select(
            "airport",
            F.col("last_sign").alias("silent_from"),
            resumed_at.alias("resumed_at"),
        )
        .filter(
            F.coalesce("resumed_at", latest_time)
            > F.col("silent_from") + interval_lit(gap)
        )
    )
