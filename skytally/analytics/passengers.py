"""Passenger impact of disruptions: rebooking waits after cancellations, and missed connections.

Both reports avoid a self-join on departures by computing running minimums and counts over
time-ordered, skew-aware windows, which split hub airports like any other hot key.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.delays import is_cancelled, is_operated
from skytally.functions.times import (
    timestamp_lit,
    interval_lit,
    micros_between,
    seconds_between,
)
from skytally.operators.events import get_latest_departures
from skytally.operators.skew import SkewAwareWindow, min_before, salted_join, sum_before
from skytally.session import truncate_lineage

_MICROSECOND = timedelta(microseconds=1)
_HUB_KEYS = ("airline", "transfer_airport")
_OUTCOME_COLUMNS = ("connections", "running", "decided", "missed")


def find_rebookings(events: DataFrame) -> DataFrame:
    """Match each cancelled departure to the next operated flight on the same route.

    The replacement must actually depart at or after the cancelled flight's scheduled time.
    """
    route_keys = ["origin", "destination"]
    order_cols = ["countdown", "is_cancelled", "flight_id"]
    departure_ts = F.when(is_cancelled(), F.col("scheduled_departure")).otherwise(
        F.col("actual_departure")
    )
    # Order by descending time, so that a cancelled departure's alternatives are its preceding rows.
    timetable = truncate_lineage(
        get_latest_departures(events, *route_keys, "status", "actual_departure")
        .select(
            "flight_id",
            *route_keys,
            departure_ts.alias("time"),
            is_cancelled().alias("is_cancelled"),
        )
        .filter(F.col("time").isNotNull())
        .withColumn(
            "countdown",
            micros_between(F.col("time"), timestamp_lit(datetime(2000, 1, 1))),
        )
    )
    alternative = F.when(~F.col("is_cancelled"), F.struct("time", "flight_id"))
    windowed = SkewAwareWindow(timetable, route_keys, order_cols).scan(
        timetable, next=min_before(alternative)
    )
    return windowed.filter("is_cancelled").select(
        "flight_id",
        F.col("time").alias("scheduled_departure"),
        *route_keys,
        F.col("next.flight_id").alias("next_flight_id"),
        F.col("next.time").alias("next_departure"),
        (seconds_between(F.col("time"), F.col("next.time")) / 60).alias("wait_minutes"),
    )


def count_connection_outcomes(
    events: DataFrame,
    min_layover: timedelta = timedelta(minutes=30),
    max_layover: timedelta = timedelta(minutes=120),
) -> DataFrame:
    """Count scheduled connections by outcome for each airline and transfer airport.

    A connection has a scheduled layover between ``min_layover`` and ``max_layover``, inclusive. It
    is missed if the actual layover is shorter than ``min_layover``.
    """
    time_cols = ("scheduled_arrival", "actual_departure", "actual_arrival")
    legs = get_latest_departures(
        events, "airline", "origin", "destination", "status", *time_cols
    )
    legs = truncate_lineage(
        legs.filter(F.col("airline").isNotNull()).select(
            "airline",
            "origin",
            "destination",
            "scheduled_departure",
            is_operated().alias("runs"),
            F.when(is_operated(), F.col("actual_departure")).alias("left"),
            F.when(
                is_operated(), F.col("actual_arrival") + interval_lit(min_layover)
            ).alias("ready"),
            (F.col("scheduled_arrival") + interval_lit(min_layover)).alias("opens"),
            (
                F.col("scheduled_arrival") + interval_lit(max_layover + _MICROSECOND)
            ).alias("closes"),
        )
    )
    inbound, outbound = _build_connection_candidates(legs)
    counts = inbound.withColumn("missed", F.lit(0)).select(
        *_HUB_KEYS, *_OUTCOME_COLUMNS
    )
    counts = counts.unionByName(
        _count_missed_connections(inbound, outbound), allowMissingColumns=True
    )
    totals = counts.unionByName(_compute_self_connection_corrections(legs)).groupBy(
        *_HUB_KEYS
    )
    totals = totals.agg(*(F.sum(name).alias(name) for name in _OUTCOME_COLUMNS))
    return totals.filter("connections > 0").selectExpr(
        *_HUB_KEYS,
        "connections",
        "connections - running AS cancelled",
        "running - decided AS undecided",
        "missed",
        "decided - missed AS made",
    )


def _build_connection_candidates(legs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return grouped arrivals with their connection counts, and grouped actual departures.

    Each hub's distinct scheduled departure times are indexed as *slots*. Every departure has a
    ``slot``, and an arrival connects to the slots in ``[low, high)``.
    """
    arrivals = legs.withColumnRenamed("destination", "transfer_airport").dropna(
        subset="opens"
    )
    departures = legs.withColumnsRenamed(
        {"origin": "transfer_airport", "scheduled_departure": "time"}
    )
    arrival_keys = (*_HUB_KEYS, "opens", "closes", "runs", "ready")
    bounds = F.posexplode(F.array("opens", "closes")).alias("end", "time")
    range_bounds = (
        arrivals.groupBy(*arrival_keys)
        .agg(F.count("*").alias("arrivals"))
        .select("*", bounds)
    )
    departure_counts = departures.groupBy(*_HUB_KEYS, "time").agg(
        F.count("*").alias("all"),
        F.count_if("runs").alias("live"),
        F.count("left").alias("gone"),
    )
    departure_counts = departure_counts.withColumn("slot", F.lit(1))
    timeline = truncate_lineage(
        range_bounds.unionByName(departure_counts, allowMissingColumns=True)
    )
    # Range bounds have a null ``slot``, so they sort before departures with the same timestamp.
    prefix_sums = {
        f"{n}_before": sum_before(F.col(n)) for n in ("all", "live", "gone", "slot")
    }
    windowed = truncate_lineage(
        SkewAwareWindow(timeline, _HUB_KEYS, ["time", "slot"]).scan(
            timeline, **prefix_sums
        )
    )

    def count_pairs(count_col: str, condition: Column) -> Column:
        departures_in_range = F.max(f"{count_col}_before") - F.min(
            f"{count_col}_before"
        )
        return F.when(condition, F.col("arrivals") * departures_in_range).otherwise(0)

    inbound = windowed.dropna(subset="arrivals").groupBy(*arrival_keys, "arrivals")
    inbound = inbound.agg(
        count_pairs("all", F.lit(True)).alias("connections"),
        count_pairs("live", F.col("runs")).alias("running"),
        count_pairs("gone", F.col("ready").isNotNull()).alias("decided"),
        F.min("slot_before").alias("low"),
        F.max("slot_before").alias("high"),
    )
    slots = windowed.dropna(subset="slot").select(
        *_HUB_KEYS, "time", F.col("slot_before").alias("slot")
    )
    departed = (
        departures.dropna(subset="left").groupBy(*_HUB_KEYS, "time", "left").count()
    )
    return truncate_lineage(inbound), salted_join(
        departed, slots, [*_HUB_KEYS, "time"], by="left"
    )


def _count_missed_connections(inbound: DataFrame, outbound: DataFrame) -> DataFrame:
    """Count the flights in each arrival's slot range that departed before its ``ready`` time.

    This is a 2D range query on scheduled and actual time. As in a segment tree, slots are grouped
    into power-of-two cells, so any range decomposes into a few cells. Each cell then only needs to
    be sorted by actual time.
    """
    ranges = inbound.filter("decided > 0")
    max_width = ranges.agg(F.max(F.col("high") - F.col("low"))).first()[0] or 1
    width = F.explode(
        F.lit([2**level for level in range(max_width.bit_length())])
    ).alias("width")
    low = F.expr("(low + width - 1) div width")
    high = F.expr("high div width")
    boundary_cells = F.array(F.when(low % 2 == 1, low), F.when(high % 2 == 1, high - 1))
    inbound_cells = ranges.select("*", width).filter(low < high)
    inbound_cells = inbound_cells.withColumn(
        "cell", F.explode(F.array_compact(boundary_cells))
    )
    outbound_cells = outbound.select("*", width).withColumn(
        "cell", F.expr("slot div width")
    )

    cell_keys = [*_HUB_KEYS, "width", "cell"]
    combined = inbound_cells.select(
        *cell_keys, F.col("ready").alias("time"), "arrivals"
    ).unionByName(
        outbound_cells.select(*cell_keys, F.col("left").alias("time"), "count"),
        allowMissingColumns=True,
    )
    aggs = (F.sum(name).alias(name) for name in ("arrivals", "count"))
    timeline = truncate_lineage(combined.groupBy(*cell_keys, "time").agg(*aggs))
    windowed = SkewAwareWindow(timeline, cell_keys, ["time"]).scan(
        timeline, gone=sum_before(F.col("count"))
    )
    return windowed.select(
        *_HUB_KEYS, (F.col("arrivals") * F.col("gone")).alias("missed")
    )


def _compute_self_connection_corrections(legs: DataFrame) -> DataFrame:
    """Return negative counts that offset flights counted as their own connection.

    This affects flights with the same origin and destination and inconsistent scheduled times.
    """
    in_range = "scheduled_departure >= opens AND scheduled_departure < closes"
    is_missed = F.col("left") < F.col("ready")
    conditions = (F.lit(True), F.col("runs"), is_missed.isNotNull(), is_missed)
    return legs.filter(f"origin = destination AND {in_range}").select(
        "airline",
        F.col("origin").alias("transfer_airport"),
        *(
            F.when(cond, -1).otherwise(0).alias(name)
            for name, cond in zip(_OUTCOME_COLUMNS, conditions)
        ),
    )
