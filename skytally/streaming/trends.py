"""Streaming delay trends over event-time windows.

Neither job sets a watermark: it would track the maximum event time, so one producer whose clock
runs hours ahead would cause events from all other producers to be dropped.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.delays import is_cancelled, is_operated
from skytally.functions.measures import operated_delay
from skytally.functions.times import interval_lit
from skytally.operators.events import filter_valid_events
from skytally.schema import EVENT_LOG_SCHEMA
from skytally.session import cached
from skytally.sources.outputs import Batch, BatchLog
from skytally.sources.stored import KeyedTable, Version, epoch_day
from skytally.streaming.running import (
    AVAILABLE_NOW,
    ROCKSDB_STATE_SETTINGS,
    RunPolicy,
    run_aggregation,
    run_stream,
)


class MinuteTrend(KeyedTable):
    """Event count, cancellation count and mean delay per minute of event time."""

    schema = (
        "minute_start timestamp_ntz, events bigint, cancelled bigint, avg_delay double"
    )
    key = ("minute_start",)

    def bucket(self, version: Version) -> Column:
        return epoch_day("minute_start")

    def combine(self, rows: DataFrame) -> DataFrame:
        """Keep the latest row per minute. Event counts only grow, so the highest is the latest."""
        latest_values = (
            F.max_by(name, "events").alias(name) for name in self.schema.names[1:]
        )
        return rows.groupBy(*self.key).agg(*latest_values)


class AirportWindows(KeyedTable):
    """Event count and total delay minutes per airport and sliding window."""

    schema = (
        "airport string, window_start timestamp_ntz, events bigint, delay_sum bigint"
    )
    key = ("airport", "window_start")

    def bucket(self, version: Version) -> Column:
        return epoch_day("window_start")

    def combine(self, rows: DataFrame) -> DataFrame:
        """Keep the latest row per key. Event counts only grow, so the highest is the latest."""
        return rows.groupBy(*self.key).agg(
            F.max("events").alias("events"),
            F.max_by("delay_sum", "events").alias("delay_sum"),
        )

    def read(self) -> DataFrame:
        avg_delay = F.col("delay_sum") / F.col("events")
        return super().read().select(*self.key, "events", avg_delay.alias("avg_delay"))


class LateEvents(BatchLog):
    """Valid events excluded from aggregation for exceeding the allowed lateness."""

    schema = EVENT_LOG_SCHEMA


def run_minute_trend(
    events: DataFrame,
    trend: MinuteTrend,
    checkpoint_dir: str,
    policy: RunPolicy = AVAILABLE_NOW,
) -> None:
    """Upsert per-minute aggregates into ``trend``, including arbitrarily late events."""
    minute_stats = (
        filter_valid_events(events)
        .groupBy(F.window("event_timestamp", "1 minute").start.alias("minute_start"))
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_cancelled()).alias("cancelled"),
            F.avg(operated_delay()).alias("avg_delay"),
        )
    )
    run_aggregation(minute_stats, trend, checkpoint_dir, policy.reclaiming(trend))


def run_sliding_delay(
    events: DataFrame,
    windows: AirportWindows,
    late_events: LateEvents,
    checkpoint_dir: str,
    policy: RunPolicy = AVAILABLE_NOW,
    window_duration: str = "60 minutes",
    slide_duration: str = "15 minutes",
    allowed_lateness: timedelta = timedelta(hours=6),
) -> None:
    """Update ``windows``, routing events that exceed ``allowed_lateness`` to ``late_events``.

    The streaming aggregation keeps its state on disk, so memory usage stays bounded.
    """
    is_late = F.col("received_at") - F.col("event_timestamp") > interval_lit(
        allowed_lateness
    )
    window_start = F.window(
        "event_timestamp", window_duration, slide_duration
    ).start.alias("window_start")
    valid_events = filter_valid_events(events)
    window_totals = (
        valid_events.filter(~is_late & F.col("airport").isNotNull() & is_operated())
        .groupBy("airport", window_start)
        .agg(F.count("*").alias("events"), F.sum("delay_minutes").alias("delay_sum"))
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            # Force evaluation to update the state store even if both outputs skip a replayed batch.
            batch_df.count()
            windows.add(batch_df.filter("window_start IS NOT NULL"), batch)
            late_events.add(batch_df.filter("window_start IS NULL"), batch)

    windows.ensure()
    late_events.ensure()
    combined = window_totals.unionByName(
        valid_events.filter(is_late), allowMissingColumns=True
    )
    run_stream(
        combined,
        write_batch,
        checkpoint_dir,
        policy.reclaiming(windows),
        "update",
        ROCKSDB_STATE_SETTINGS,
    )
