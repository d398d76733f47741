"""Departure punctuality by weather condition and hour, computed from the event log."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.delays import (
    is_cancelled,
    is_disrupted,
    is_on_time,
    is_operated,
)
from skytally.functions.measures import (
    round_one_decimal,
    operated_delay,
    percentage,
    percentage_where,
)
from skytally.functions.times import (
    HOUR,
    timestamp_lit,
    floor_time,
    interval_lit,
    seconds_between,
)
from skytally.operators.events import get_latest_departures, filter_valid_events
from skytally.operators.spans import merge_intervals


def departure_hour() -> Column:
    """Return the scheduled departure time truncated to the hour."""
    return floor_time(F.col("scheduled_departure"), HOUR).alias("hour_start")


def compute_weather_impact(events: DataFrame) -> DataFrame:
    """Compute mean delay and cancellation rate per weather condition.

    ``usual_delay`` is the baseline delay of the same airports. Without it, a slow airport's delays
    would be attributed to the weather that mostly occurs there.
    """
    weather_stats = (
        get_latest_departures(
            events, "origin", "weather_condition", "status", "delay_minutes"
        )
        .groupBy("origin", "weather_condition")
        .agg(
            F.count("*").alias("departures"),
            F.count_if(is_operated()).alias("operated"),
            F.sum(operated_delay()).alias("delay_sum"),
        )
    )
    window = Window.partitionBy("origin")
    baseline_delay = F.try_divide(
        F.sum("delay_sum").over(window), F.sum("operated").over(window)
    )
    total = F.sum("departures")
    operated = F.sum("operated")
    return (
        weather_stats.withColumn("usual_sum", baseline_delay * F.col("operated"))
        .groupBy("weather_condition")
        .agg(
            total.alias("departures"),
            percentage(total - operated, total).alias("cancelled_pct"),
            F.try_divide(F.sum("delay_sum"), operated).alias("avg_delay"),
            F.try_divide(F.sum("usual_sum"), operated).alias("usual_delay"),
        )
    )


def compute_hourly_punctuality(events: DataFrame) -> DataFrame:
    """Compute each airport's punctuality by scheduled hour of day, aggregated across all dates."""
    return (
        get_latest_departures(
            events, "origin", "status", "delay_minutes", "delay_category"
        )
        .groupBy("origin", F.hour("scheduled_departure").alias("hour_of_day"))
        .agg(
            F.count("*").alias("departures"),
            round_one_decimal(percentage_where(is_cancelled())).alias("cancelled_pct"),
            round_one_decimal(percentage_where(is_on_time())).alias("on_time_pct"),
            round_one_decimal(F.avg(operated_delay())).alias("avg_delay"),
        )
    )


def compute_rolling_delay(
    events: DataFrame,
    airports: DataFrame,
    start: datetime,
    end: datetime,
    hours: int = 6,
) -> DataFrame:
    """Compute hourly and rolling mean delays for every known airport over ``[start, end)``.

    Hours without departures are included, so the series can be charted without gaps.
    """
    hourly_stats = (
        get_latest_departures(events, "origin", "status", "delay_minutes")
        .filter(is_operated())
        .groupBy(F.col("origin").alias("airport"), departure_hour())
        .agg(
            F.count("*").alias("departures"), F.sum("delay_minutes").alias("delay_sum")
        )
    )
    hour_range = F.sequence(
        timestamp_lit(start - (hours - 1) * HOUR),
        timestamp_lit(end - HOUR),
        interval_lit(HOUR),
    )
    time_spine = airports.select("airport", F.explode(hour_range).alias("hour_start"))
    series = time_spine.join(hourly_stats, ["airport", "hour_start"], "left").fillna(0)
    window = (
        Window.partitionBy("airport").orderBy("hour_start").rowsBetween(1 - hours, 0)
    )
    rolling_count = F.sum("departures").over(window)
    rolling_sum = F.sum("delay_sum").over(window)
    return series.select(
        "airport",
        "hour_start",
        "departures",
        F.try_divide("delay_sum", "departures").alias("avg_delay"),
        rolling_count.alias(f"departures_{hours}h"),
        F.try_divide(rolling_sum, rolling_count).alias(f"avg_delay_{hours}h"),
    ).filter(F.col("hour_start") >= timestamp_lit(start))


def find_disruption_episodes(events: DataFrame) -> DataFrame:
    """Find runs of consecutive hours in which most of an airport's departures were disrupted."""
    disrupted_hours = (
        get_latest_departures(events, "origin", "delay_category")
        .groupBy("origin", departure_hour())
        .agg(
            F.count("*").alias("departures"),
            F.count_if(is_disrupted()).alias("disrupted"),
        )
        .filter(2 * F.col("disrupted") > F.col("departures"))
        .withColumnRenamed("hour_start", "episode_start")
        .withColumn("episode_end", F.col("episode_start") + interval_lit(HOUR))
    )
    aggs = (F.sum(name).alias(name) for name in ("departures", "disrupted"))
    return merge_intervals(
        disrupted_hours, "origin", "episode_start", "episode_end", timedelta(0), *aggs
    )


def compute_disruption_notice(events: DataFrame) -> DataFrame:
    """Compute each airline's advance notice for departures that ended cancelled or badly delayed.

    A departure counts as ``announced`` if a disruption report was received before its scheduled
    time. ``avg_notice_minutes`` is the mean lead time over announced departures.
    """
    scheduled = F.col("scheduled_departure")
    first_warning = F.col("first_warning")
    notice = F.when(
        first_warning < scheduled, seconds_between(first_warning, scheduled) / 60
    )
    return (
        filter_valid_events(events)
        .filter(scheduled.isNotNull())
        .groupBy("flight_id", scheduled)
        .agg(
            F.max_by(F.struct("airline", "delay_category"), "event_seq").alias("last"),
            F.min(F.when(is_disrupted(), F.col("received_at"))).alias("first_warning"),
        )
        .select("last.*", notice.alias("notice"))
        .filter(is_disrupted())
        .groupBy("airline", "delay_category")
        .agg(
            F.count("*").alias("departures"),
            F.count("notice").alias("announced"),
            F.avg("notice").alias("avg_notice_minutes"),
        )
    )
