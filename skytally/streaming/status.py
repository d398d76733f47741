"""Streaming jobs that need each flight's previous status: disruption alerts and airline ranking.

Both write their output before updating the status table. A batch replayed after a failure between
the two writes therefore sees the original statuses, and is skipped by any table that has already
committed it. Each batch reads only the status buckets that contain its flights.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.delays import is_disrupted, is_operated
from skytally.functions.measures import round_one_decimal
from skytally.operators.events import filter_accepted_events
from skytally.operators.ranking import with_place
from skytally.operators.skew import SkewAwareWindow, lag_row, salted_join
from skytally.operators.state import reduce_changes
from skytally.session import cached
from skytally.sources.outputs import Batch, BatchLog, SnapshotOutput
from skytally.sources.stored import KeyedTable
from skytally.streaming.running import (
    AVAILABLE_NOW,
    RunPolicy,
    run_ordered_stream,
    run_stream,
)

_STATUS_COLUMNS = ("flight_id", "airline", "status", "delay_minutes", "delay_category")
_MIN_EVENT_SEQ = -(2**63)


class _FlightStatusTable(KeyedTable):
    """The latest status of each flight, maintained separately by each streaming job."""

    schema = """
        flight_id string, airline string, status string, delay_minutes int, delay_category string,
        first_arrival bigint, last_arrival bigint
    """
    key = ("flight_id",)

    def combine(self, rows: DataFrame) -> DataFrame:
        return reduce_changes(rows)


class Alerts(BatchLog):
    """Events that mark a flight's transition to cancelled or severely delayed."""

    schema = """
        event_seq bigint, flight_id string, previous_category string, delay_category string,
        delay_minutes int, event_timestamp timestamp_ntz
    """


class OutOfOrderEvents(BatchLog):
    """Events that arrived after a later event for the same flight had been processed."""

    schema = """
        event_seq bigint, flight_id string, delay_category string, delay_minutes int,
        event_timestamp timestamp_ntz
    """

    def __init__(self, spark: SparkSession, alerts_location: str):
        super().__init__(spark, f"{alerts_location.rstrip('/')}/_overtaken")


class AirlineRanking(SnapshotOutput):
    """Airlines ranked by the mean delay of their operated flights, with the underlying totals."""

    schema = (
        "airline string, flights bigint, delay_sum bigint, avg_delay double, place int"
    )


def disruption_alerts(events: DataFrame, prior_statuses: DataFrame) -> DataFrame:
    """Return the accepted ``events`` that move a flight into a disrupted delay category."""
    seed_rows = prior_statuses.select(
        "flight_id",
        "delay_category",
        F.lit(_MIN_EVENT_SEQ).alias("event_seq"),
        F.lit(False).alias("is_event"),
    )
    event_rows = events.withColumn("is_event", F.lit(True))
    with_previous = SkewAwareWindow(
        event_rows, ["flight_id"], ["event_seq", "is_event"]
    ).scan(
        event_rows.unionByName(seed_rows, allowMissingColumns=True),
        before=lag_row("delay_category"),
    )
    category = F.col("delay_category")
    previous_category = F.col("before.delay_category")
    return with_previous.filter(
        F.col("is_event") & is_disrupted() & ~category.eqNullSafe(previous_category)
    ).select(
        "event_seq",
        "flight_id",
        previous_category.alias("previous_category"),
        category,
        "delay_minutes",
        "event_timestamp",
    )


def update_ranking(
    ranking: DataFrame, changes: DataFrame, prior_statuses: DataFrame
) -> DataFrame:
    """Update ``ranking`` by retracting changed flights' prior statuses and adding the new ones."""
    updated_statuses = reduce_changes(prior_statuses.unionByName(changes))
    return _rank_airlines(
        ranking.select("airline", "flights", "delay_sum")
        .unionByName(_compute_ranking_deltas(prior_statuses, -1))
        .unionByName(_compute_ranking_deltas(updated_statuses, 1))
    )


def run_disruption_alerts(
    events: str,
    flights: DataFrame,
    alerts: Alerts,
    progress: str,
    pace: RunPolicy = AVAILABLE_NOW,
    events_per_batch: int | None = None,
) -> None:
    """Append an alert when a flight enters a disrupted category, but not while it stays in it.

    Pending files at ``events`` are processed in ``event_seq`` ranges, regardless of file order.
    ``flights`` provides the initial statuses on the first run. Alerts cannot be retracted, so an
    event that arrives after a later one has been processed is written to ``OutOfOrderEvents``.
    """
    spark = alerts.spark
    statuses = _FlightStatusTable(spark, alerts.folder / "_statuses", initial=flights)
    out_of_order_log = OutOfOrderEvents(spark, alerts.folder.location)

    def quarantine_out_of_order(
        batch_df: DataFrame, prior_statuses: DataFrame, batch: Batch
    ) -> DataFrame:
        max_seen_seq = prior_statuses.agg(F.max("last_arrival")).first()[0]
        if (
            max_seen_seq is None
            or batch_df.filter(F.col("event_seq") <= max_seen_seq).isEmpty()
        ):
            return batch_df
        high_water_marks = prior_statuses.select("flight_id", "last_arrival")
        joined = salted_join(batch_df, high_water_marks, ["flight_id"], by="event_seq")
        is_out_of_order = F.coalesce(
            F.col("event_seq") <= F.col("last_arrival"), F.lit(False)
        )
        out_of_order_log.add(joined.filter(is_out_of_order), batch)
        return joined.filter(~is_out_of_order).select(*batch_df.columns)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        if not statuses.holds(batch):
            with cached(statuses.rows_for(batch_df)) as prior:
                alerts.add(
                    disruption_alerts(
                        quarantine_out_of_order(batch_df, prior, batch), prior
                    ),
                    batch,
                )
            statuses.add(_aggregate_status_changes(batch_df), batch)

    for output in (statuses, alerts, out_of_order_log):
        output.ensure()
    pace = pace.reclaiming(statuses)
    run_ordered_stream(
        spark,
        events,
        _select_status_events,
        write_batch,
        progress,
        pace,
        events_per_batch,
    )


def run_airline_ranking(
    events: DataFrame,
    flights: DataFrame,
    ranking: AirlineRanking,
    progress: str,
    pace: RunPolicy = AVAILABLE_NOW,
) -> None:
    """Initialize ``ranking`` from ``flights``, then update it incrementally with each batch."""
    statuses = _FlightStatusTable(
        ranking.spark, ranking.folder / "_statuses", initial=flights
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(_aggregate_status_changes(batch_df)) as changes:
            if ranking.notes() != (batch_metadata := {"batch": str(batch)}):
                with cached(statuses.rows_for(changes)) as prior:
                    ranking.replace(
                        update_ranking(ranking.read(), changes, prior), batch_metadata
                    )
            statuses.add(changes, batch)

    statuses.ensure()
    if not ranking.exists():
        ranking.replace(_rank_airlines(_compute_ranking_deltas(statuses.read(), 1)))
    run_stream(
        _select_status_events(events),
        write_batch,
        progress,
        pace.reclaiming(statuses, ranking),
    )


def _select_status_events(events: DataFrame) -> DataFrame:
    return filter_accepted_events(events).select(
        "event_seq", "event_timestamp", *_STATUS_COLUMNS
    )


def _aggregate_status_changes(events: DataFrame) -> DataFrame:
    seq_cols = (
        F.col("event_seq").alias(name) for name in ("first_arrival", "last_arrival")
    )
    return reduce_changes(events.select(*_STATUS_COLUMNS, *seq_cols))


def _compute_ranking_deltas(statuses: DataFrame, sign: int) -> DataFrame:
    delay_delta = sign * F.col("delay_minutes").cast("long")
    return statuses.filter(is_operated()).select(
        "airline", F.lit(sign).alias("flights"), delay_delta.alias("delay_sum")
    )


def _rank_airlines(contributions: DataFrame) -> DataFrame:
    totals = (
        contributions.groupBy("airline")
        .agg(F.sum("flights").alias("flights"), F.sum("delay_sum").alias("delay_sum"))
        .filter(F.col("flights") > 0)
        .withColumn(
            "avg_delay", round_one_decimal(F.try_divide("delay_sum", "flights"))
        )
    )
    return with_place(totals, F.desc("avg_delay"), "airline")
