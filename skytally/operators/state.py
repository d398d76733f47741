"""Aggregate events into current state.

The upsert is not "latest row wins": a flight keeps its route and schedule from its first event
and takes the rest from its last. These are ``min_by`` and ``max_by`` aggregates, so a flight's
events are partially aggregated before the shuffle, and re-aggregating the output gives the same
result. The state is therefore independent of batch boundaries and idempotent under replay.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.constraints import fits_table
from skytally.functions.times import HOUR, floor_time
from skytally.operators.events import filter_accepted_events
from skytally.schema import (
    MUTABLE_COLUMNS,
    IMMUTABLE_COLUMNS,
    FLIGHT_COLUMNS,
    MESSAGE_KEY,
    MESSAGE_SCHEMA,
    VALUE_COLUMNS,
)

_FROM_LAST_ARRIVAL = (*MUTABLE_COLUMNS, "last_arrival")


def collapse_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    fixed: Sequence[Column | str] = IMMUTABLE_COLUMNS,
    changing: Sequence[Column | str] = MUTABLE_COLUMNS,
) -> DataFrame:
    """Return each key's first ``fixed`` values, last ``changing`` values and ``events`` count."""
    return (
        df.groupBy(*keys)
        .agg(
            F.min_by(F.struct(*fixed), order_by).alias("first"),
            F.max_by(F.struct(*changing), order_by).alias("last"),
            F.count("*").alias("events"),
        )
        .select(*keys, "first.*", "last.*", "events")
    )


def message_changes(parsed: DataFrame) -> DataFrame:
    """Convert accepted ``parse_messages`` rows to changes, sequenced by offset and partition."""
    events = filter_accepted_events(parsed)
    return _as_changes(
        events, F.col("msg_offset"), F.col("msg_partition"), F.col("ingest_time")
    )


def event_changes(events: DataFrame) -> DataFrame:
    """Convert the accepted rows of a typed event log to changes, sequenced by ``event_seq``."""
    return _as_changes(
        filter_accepted_events(events),
        F.col("event_seq"),
        F.lit(0),
        F.col("received_at"),
    )


def _as_changes(
    events: DataFrame, offset: Column, partition: Column, created_at: Column
) -> DataFrame:
    arrival = F.struct(offset.alias("offset"), partition.alias("partition"))
    return events.select(
        "flight_id",
        *VALUE_COLUMNS,
        created_at.alias("created_at"),
        arrival.alias("first_arrival"),
        arrival.alias("last_arrival"),
    )


def reduce_changes(changes: DataFrame) -> DataFrame:
    """Reduce changes to one per flight, with the same columns.

    ``first_arrival`` and ``last_arrival`` are the source positions of a row's immutable and mutable
    values. A null position indicates a row stored before any change, and sorts first.
    """
    mutable_columns = [name for name in changes.columns if name in _FROM_LAST_ARRIVAL]
    immutable_columns = [
        name for name in changes.columns if name not in (*mutable_columns, "flight_id")
    ]
    return (
        changes.groupBy("flight_id")
        .agg(
            F.min_by(F.struct(*immutable_columns), F.struct("first_arrival")).alias(
                "first"
            ),
            F.max_by(F.struct(*mutable_columns), F.struct("last_arrival")).alias(
                "last"
            ),
        )
        .select("flight_id", "first.*", "last.*")
        .select(*changes.columns)
    )


def apply_changes(
    existing: DataFrame, changes: DataFrame, feed: str | None
) -> DataFrame:
    """Merge ``changes``, one per flight, with the ``existing`` rows and return the rows to upsert.

    Offsets are only comparable within a ``feed``, so each row tracks the feed and position of its
    immutable values, plus a high-water mark per feed in ``last_arrivals``. Changes at or below that
    mark do not overwrite mutable values. A batch job has no feed; it always overwrites mutable
    values and leaves the marks unchanged. A new flight's ``id`` is left null.
    """
    is_new = F.col("stored.id").isNull()
    first_arrival_col = "first_arrival"
    last_arrival = F.col("last_arrival")
    high_water_marks = F.col("last_arrivals")
    current_feed = F.lit(feed).cast("string")
    is_earlier = F.col(f"change.{first_arrival_col}") < F.col(
        f"stored.{first_arrival_col}"
    )
    is_first = is_new | ((F.col("first_feed") == current_feed) & is_earlier)
    is_latest = F.coalesce(
        last_arrival > F.try_element_at(high_water_marks, current_feed), F.lit(True)
    )

    def merge_column(name: str, should_update: Column) -> Column:
        return F.when(should_update, F.col(f"change.{name}")).otherwise(
            F.col(f"stored.{name}")
        )

    merged_columns = {
        name: merge_column(name, is_first)
        for name in (*IMMUTABLE_COLUMNS, "created_at", first_arrival_col)
    }
    merged_columns |= {name: merge_column(name, is_latest) for name in MUTABLE_COLUMNS}
    if feed is not None:
        current_mark = F.create_map(
            current_feed,
            F.greatest(last_arrival, F.try_element_at(high_water_marks, current_feed)),
        )
        other_marks = F.map_filter(
            high_water_marks, lambda name, _: name != current_feed
        )
        merged_columns["last_arrivals"] = F.coalesce(
            F.map_concat(other_marks, current_mark), current_mark
        )
        merged_columns["first_feed"] = F.when(is_new, current_feed).otherwise(
            F.col("first_feed")
        )
    joined = changes.alias("change").join(existing.alias("stored"), "flight_id", "left")
    return joined.select(
        *(
            merged_columns.get(name, F.col(name)).alias(name)
            for name in existing.columns
        )
    )


def compact_messages(parsed: DataFrame) -> DataFrame:
    """Keep each flight's first and last accepted message, plus all rejected messages.

    Messages are deduplicated and returned in their original form. ``kept_as`` is ``FIRST``,
    ``LAST``, ``ONLY`` or ``REFUSED``. Each rejected message forms its own group, so a single parse
    and aggregation handle both accepted and rejected messages.
    """
    arrival = F.struct(*MESSAGE_KEY)
    message = F.struct(*MESSAGE_SCHEMA.names)
    flight_key = F.when(fits_table(), F.col("flight_id")).alias("flight")
    first_and_last = parsed.groupBy(flight_key, F.when(~fits_table(), arrival)).agg(
        F.min_by(message, arrival).alias("first"),
        F.when(F.min(arrival) < F.max(arrival), F.max_by(message, arrival)).alias(
            "last"
        ),
    )
    compacted = first_and_last.select(
        "*", F.posexplode(F.array_compact(F.array("first", "last")))
    )
    retention_reason = (
        F.when(F.col("flight").isNull(), "REFUSED")
        .when(F.col("last").isNull(), "ONLY")
        .when(F.col("pos") == 0, "FIRST")
        .otherwise("LAST")
    )
    return compacted.select("col.*", retention_reason.alias("kept_as"))


def filter_flights_by_id(flights: DataFrame, flight_ids: DataFrame) -> DataFrame:
    """Keep the flights in ``flight_ids``. Unlike an outer join, a semi join can broadcast a short list."""
    return flights.join(flight_ids.select("flight_id"), "flight_id", "left_semi")


def exclude_existing_flights(df: DataFrame, flights: DataFrame) -> DataFrame:
    """Return the rows of ``df``, one per flight, whose ``flight_id`` is not in ``flights``."""
    return df.join(
        filter_flights_by_id(flights.select("flight_id"), df), "flight_id", "left_anti"
    )


def build_current_state(events: DataFrame) -> DataFrame:
    """Build the flights table that results from upserting a full event log into an empty table.

    A flight's ``id`` is the ``event_seq`` of its first event, so ids increase in insertion order.
    """
    flights = reduce_changes(event_changes(events))
    return flights.withColumn("id", F.col("first_arrival.offset")).select(
        *FLIGHT_COLUMNS
    )


def hourly_changes(events: DataFrame) -> DataFrame:
    """Return one change row per flight and hour of ``received_at`` (``batch_start``)."""
    batches = filter_accepted_events(events).withColumn(
        "batch_start", floor_time(F.col("received_at"), HOUR)
    )
    keys = ("batch_start", "flight_id")
    return collapse_by_key(batches, keys, "event_seq").select(
        *keys, *VALUE_COLUMNS, "events"
    )


def state_by_event_time(events: DataFrame) -> DataFrame:
    """Build current state in event-time order, so late events cannot overwrite newer values."""
    seq = F.col("event_seq")
    flights = collapse_by_key(
        filter_accepted_events(events),
        ["flight_id"],
        F.struct("event_timestamp", seq),
        fixed=(*IMMUTABLE_COLUMNS, seq.alias("first_seq")),
        changing=(*MUTABLE_COLUMNS, seq.alias("last_seq")),
    )
    return flights.select("flight_id", *VALUE_COLUMNS, "first_seq", "last_seq")


def state_by_service_date(events: DataFrame) -> DataFrame:
    """Return one row per flight and service date, so today's flight does not overwrite yesterday's."""
    service_date = F.coalesce("scheduled_departure", "event_timestamp").cast("date")
    dated_events = filter_accepted_events(events).withColumn(
        "service_date", service_date
    )
    keys = ("flight_id", "service_date")
    return collapse_by_key(dated_events, keys, "event_seq").select(
        *keys, *VALUE_COLUMNS, "events"
    )
