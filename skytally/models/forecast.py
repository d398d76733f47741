"""Forecast each airport's mean departure delay for the next hour."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skytally.analytics.departures import departure_hour
from skytally.functions.delays import is_operated
from skytally.functions.times import HOUR, timestamp_lit, floor_time, steps_between
from skytally.models.outcomes import capped_delay
from skytally.operators.events import get_latest_departures, filter_valid_events


@dataclass(frozen=True)
class SmoothingWeights:
    """Pseudo-counts: the number of reports at which each signal and its prior have equal weight."""

    history: float = 40.0
    recent: float = 15.0
    announced: float = 1.0
    recent_hours: int = 3


def forecast_airport_delay(
    events: DataFrame, cutoff: datetime, weights: SmoothingWeights = SmoothingWeights()
) -> DataFrame:
    """Return the forecast and actual mean delay for each airport hour from ``cutoff`` onward.

    The estimate starts at the network-wide mean before ``cutoff`` and is updated in turn with the
    airport's history, its last few hours (since weather persists) and the delays already announced
    for the target hour. Each signal uses only events received before that hour began.
    """
    hour = F.col("hour_start")
    received_at = F.col("received_at")
    reports = filter_valid_events(events).filter(is_operated())
    network_mean = reports.filter(received_at < timestamp_lit(cutoff)).agg(
        F.zeroifnull(F.avg(capped_delay()))
    )
    reported = _aggregate_hourly(
        reports, floor_time(received_at, HOUR).alias("hour_start"), "heard"
    )
    announced = _hourly_departures(
        events.filter(received_at < departure_hour()), cutoff, "announced"
    )
    actual = _hourly_departures(events, cutoff, "actual")

    join_keys = ["origin", "hour_start"]
    hourly = reported.join(actual.join(announced, join_keys, "left"), join_keys, "full")
    by_hour = Window.partitionBy("origin").orderBy(
        steps_between(timestamp_lit(datetime.min), hour, HOUR)
    )

    def sum_reports(window: WindowSpec) -> tuple[Column, Column]:
        return F.sum("heard.count").over(window), F.sum("heard.minutes").over(window)

    signals = (
        (
            weights.history,
            *sum_reports(by_hour.rangeBetween(Window.unboundedPreceding, -1)),
        ),
        (weights.recent, *sum_reports(by_hour.rangeBetween(-weights.recent_hours, -1))),
        (weights.announced, F.col("announced.count"), F.col("announced.minutes")),
    )
    estimate = F.col("network")
    for weight, count, minutes in signals:
        estimate = (weight * estimate + F.zeroifnull(minutes)) / (
            weight + F.zeroifnull(count)
        )

    return (
        hourly.withColumn("network", network_mean.scalar())
        .select(
            *join_keys,
            F.col("actual.count").alias("departures"),
            (F.col("actual.minutes") / F.col("actual.count")).alias("actual_avg_delay"),
            estimate.alias("forecast"),
        )
        .filter(F.col("departures").isNotNull() & (hour >= timestamp_lit(cutoff)))
    )


def _hourly_departures(
    events: DataFrame, cutoff: datetime, output_col: str
) -> DataFrame:
    departures = get_latest_departures(
        events, "origin", "status", "delay_minutes"
    ).filter(is_operated() & (F.col("scheduled_departure") >= timestamp_lit(cutoff)))
    return _aggregate_hourly(departures, departure_hour(), output_col)


def _aggregate_hourly(df: DataFrame, hour: Column, output_col: str) -> DataFrame:
    totals = F.struct(
        F.count("*").alias("count"), F.sum(capped_delay()).alias("minutes")
    )
    return df.groupBy("origin", hour).agg(totals.alias(output_col))
