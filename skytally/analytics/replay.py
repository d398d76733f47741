"""Point-in-time metrics, reconstructed from the event log.

Rebuilding the table for each snapshot would cost one pass per snapshot. Instead, each change to a
flight is recorded once as signed deltas that retract the old state and add the new one. The small
aggregates of these deltas are then accumulated into running totals.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.measures import HEADLINE_SUMS, headline_figures, headline_sums
from skytally.functions.times import timestamp_lit, interval_lit, steps_between
from skytally.operators.events import filter_accepted_events
from skytally.schema import STATUS_COLUMNS


@dataclass(frozen=True)
class TimeGrid:
    """Snapshot timestamps from ``first`` up to ``last``, ``step`` apart and indexed from 0."""

    first: datetime
    last: datetime
    step: timedelta

    def __post_init__(self) -> None:
        if self.last < self.first or self.step <= timedelta(0):
            raise ValueError("moments must run forward")

    def __len__(self) -> int:
        return (self.last - self.first) // self.step + 1

    def time(self, index: Column) -> Column:
        """Return the timestamp of the snapshot at ``index``."""
        return timestamp_lit(self.first) + index * interval_lit(self.step)

    def first_after(self, timestamp: Column) -> Column:
        """Return the index of the first snapshot strictly after ``timestamp``."""
        steps = steps_between(timestamp_lit(self.first), timestamp, self.step)
        return F.when(timestamp < timestamp_lit(self.first), 0).otherwise(steps + 1)


def compute_headline_history(
    flights: DataFrame, events: DataFrame, grid: TimeGrid
) -> DataFrame:
    """Compute headline metrics per snapshot, as if ``events`` were upserted into ``flights``."""
    deltas = (
        _build_state_deltas(events, grid, flights)
        .groupBy("moment")
        .agg(*headline_sums("sign"))
    )
    seed_row = flights.sparkSession.range(1).select(F.col("id").alias("moment"))
    totals = _compute_running_totals(
        deltas.unionByName(seed_row, True).fillna(0), [], grid
    )
    return totals.select("as_of", *headline_figures())


def compute_totals_history(events: DataFrame, grid: TimeGrid) -> DataFrame:
    """Compute ``HEADLINE_SUMS`` per ``as_of``, airline and category, starting with no flights."""
    group_cols = ["airline", "delay_category"]
    grouped_deltas = _build_state_deltas(events, grid).groupBy("moment", *group_cols)
    return _compute_running_totals(
        grouped_deltas.agg(*headline_sums("sign")), group_cols, grid
    )


def _build_state_deltas(
    events: DataFrame, grid: TimeGrid, flights: DataFrame | None = None
) -> DataFrame:
    """Return the flight states added (``sign`` 1) or retracted (``sign`` -1) at each ``moment``."""
    # Existing flights have no event_seq, and null sorts before every event.
    updates = filter_accepted_events(events).select(
        "flight_id",
        grid.first_after(F.col("received_at")).alias("moment"),
        "event_seq",
        "airline",
        *STATUS_COLUMNS,
    )
    if flights is not None:
        existing = flights.select(
            "flight_id", F.lit(0).alias("moment"), "airline", *STATUS_COLUMNS
        )
        updates = updates.unionByName(existing, allowMissingColumns=True)
    # Reduce each flight's events to at most one row per snapshot.
    per_snapshot = (
        updates.filter(F.col("moment") < len(grid))
        .groupBy("flight_id", "moment")
        .agg(
            F.min(F.struct("event_seq", "airline")).alias("first"),
            F.max(F.struct("event_seq", *STATUS_COLUMNS)).alias("last"),
        )
    )
    flight_window = Window.partitionBy("flight_id").orderBy("moment")
    earliest = F.min("first").over(flight_window)
    latest = F.max("last").over(flight_window)
    states = per_snapshot.select(
        "flight_id",
        "moment",
        earliest.airline.alias("airline"),
        *(latest[name].alias(name) for name in STATUS_COLUMNS),
    )
    delta_pair = F.array(
        F.struct(F.col("moment"), F.lit(1).alias("sign")),
        F.struct(F.col("until").alias("moment"), F.lit(-1).alias("sign")),
    )
    return (
        states.withColumn("until", F.lead("moment").over(flight_window))
        .select(F.inline(delta_pair), "airline", *STATUS_COLUMNS)
        .filter(F.col("moment").isNotNull())
    )


def _compute_running_totals(
    deltas: DataFrame, group_cols: Sequence[str], grid: TimeGrid
) -> DataFrame:
    """Accumulate ``HEADLINE_SUMS``, applying each delta to its snapshot and all later ones."""
    snapshot_indexes = F.explode(F.sequence(F.col("moment"), F.lit(len(grid) - 1)))
    return (
        deltas.withColumn("moment", snapshot_indexes)
        .groupBy(grid.time(F.col("moment")).alias("as_of"), *group_cols)
        .agg(*(F.sum(name).alias(name) for name in HEADLINE_SUMS))
    )
