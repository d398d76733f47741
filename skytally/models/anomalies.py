"""Detect anomalous airport hours against a baseline for the airport, hour of day and weather."""

from datetime import timedelta
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.analytics.departures import departure_hour
from skytally.functions.delays import is_cancelled, is_operated
from skytally.functions.measures import operated_delay
from skytally.functions.times import HOUR, floor_time, interval_lit, steps_between
from skytally.models.outcomes import (
    CANCELLATION_SHRINKAGE,
    DELAY_SHRINKAGE,
    departure_features,
)
from skytally.models.rates import fit_rate
from skytally.operators.spans import merge_intervals
from skytally.session import truncate_lineage

_FEATURES = ("origin", "hour_of_day", "weather_condition")
_TOTALS = ("departures", "operated", "cancelled", "minutes", "weight")
_METRICS = ("traffic", "delay", "cancellation")

# Median of the chi-squared distribution with one degree of freedom.
_CHI_SQUARED_MEDIAN = 0.455

# Delay in minutes around which scaling transitions from linear to logarithmic.
_LONG_DELAY = 120

# Upper-tail fraction of delayed flights used to estimate dispersion.
_TAIL = 0.05


def score_airport_hours(
    events: DataFrame, threshold: float = 3.5, max_outage: timedelta = timedelta(days=7)
) -> DataFrame:
    """Compute anomaly scores for airport hours that have departures or are covered by the feed.

    Traffic, delay minutes and cancellations are scored in standard deviations from their expected
    values. An hour is ``unusual`` if any absolute score reaches ``threshold``, and ``reason`` then
    names the most anomalous metric, e.g. ``traffic_low``. Delays are not capped: ``avg_delay`` is
    the true mean, and a longer delay always scores higher. Very long delays are log-scaled for
    scoring so that an extreme outlier does not distort the baseline.

    An hour is ``covered`` if the feed received any event in it, or if it falls in a gap of at most
    ``max_outage`` between such hours. Other hours have incomplete departure data, so they are
    scored on delays and cancellations but not on traffic.
    """
    flights = truncate_lineage(departure_features(events).drop("flight_id", "airline"))
    nonzero_delay = F.nullifzero(_log_scaled_delay())
    tail_delay, max_delay = flights.agg(
        F.percentile(nonzero_delay, 1 - _TAIL), F.max(nonzero_delay)
    ).first()
    hourly = _fill_missing_hours(
        _hourly_outcomes(flights, max_delay or 1), events, max_outage
    )
    hourly = _with_expected_traffic(hourly)
    # Total delay is a sum over delayed flights, so it is overdispersed. Estimate dispersion from an
    # exponential distribution with the same tail quantile, so that outliers do not inflate it.
    delay_dispersion = 2 * (tail_delay or 1) / -log(_TAIL)

    scored = hourly.select(
        F.col("origin").alias("airport"),
        "hour_start",
        "covered",
        "weather_condition",
        "departures",
        "expected_departures",
        F.try_divide("minutes", "operated").alias("avg_delay"),
        _inverse_log_scale(F.try_divide("expected_weight", "operated")).alias(
            "expected_delay"
        ),
        "cancelled",
        "expected_cancelled",
        _deviance_residual("departures", 1.0).alias("traffic_score"),
        _deviance_residual("weight", delay_dispersion).alias("delay_score"),
        _deviance_residual("cancelled", 1.0).alias("cancellation_score"),
    )
    top_anomaly = F.greatest(*map(_anomaly_candidate, _METRICS))
    is_anomalous = top_anomaly.distance >= threshold
    reason = F.when(is_anomalous, top_anomaly.reason)
    return scored.withColumns({"unusual": is_anomalous, "reason": reason})


def _log_scaled_delay() -> Column:
    """Return the log-scaled delay: unbounded, and near the raw value well below ``_LONG_DELAY``."""
    return _LONG_DELAY * F.log1p(operated_delay() / _LONG_DELAY)


def _inverse_log_scale(scaled_delay: Column) -> Column:
    return _LONG_DELAY * F.expm1(scaled_delay / _LONG_DELAY)


def _hourly_outcomes(flights: DataFrame, max_delay: float) -> DataFrame:
    """Aggregate observed and expected totals for each airport hour with departures."""
    scale = max(max_delay, _LONG_DELAY)
    delay = _log_scaled_delay() / scale
    shrinkage = DELAY_SHRINKAGE * _LONG_DELAY / scale
    delay_model = fit_rate(flights.filter(is_operated()), _FEATURES, delay, shrinkage)
    cancellation_model = fit_rate(
        flights, _FEATURES, is_cancelled().cast("double"), CANCELLATION_SHRINKAGE
    )
    group_totals = flights.groupBy(departure_hour(), *_FEATURES).agg(
        F.count("*").alias("departures"),
        F.count_if(is_operated()).alias("operated"),
        F.count_if(is_cancelled()).alias("cancelled"),
        F.sum(operated_delay()).alias("minutes"),
        F.sum(_log_scaled_delay()).alias("weight"),
    )
    return (
        cancellation_model.with_rate(
            delay_model.with_rate(group_totals, "delay_rate"), "risk"
        )
        .groupBy("origin", "hour_start")
        .agg(
            F.max(F.struct("departures", "weather_condition"))[
                "weather_condition"
            ].alias("weather_condition"),
            *(F.sum(name).alias(name) for name in _TOTALS),
            F.sum(F.col("operated") * F.col("delay_rate") * scale).alias(
                "expected_weight"
            ),
            F.sum(F.col("departures") * F.col("risk")).alias("expected_cancelled"),
        )
    )


def _fill_missing_hours(
    hourly: DataFrame, events: DataFrame, max_outage: timedelta
) -> DataFrame:
    """Zero-fill missing hours covered by the feed. An outlier timestamp adds only its own hour."""
    hour = floor_time(F.col("received_at"), HOUR)
    feed_hours = events.select(
        F.lit(0).alias("feed"), hour.alias("first"), hour.alias("last")
    )
    intervals = merge_intervals(
        feed_hours.distinct(), "feed", "first", "last", max_outage + HOUR
    )
    intervals = intervals.agg(F.collect_list(F.struct("first", "last"))).scalar()
    airports = hourly.select("origin").distinct().withColumn("spans", intervals)
    offsets = F.sequence(F.lit(0), steps_between(F.col("first"), F.col("last"), HOUR))
    grid = airports.select("origin", F.inline("spans")).withColumn(
        "step", F.explode(offsets)
    )
    hour_start = (F.col("first") + interval_lit(HOUR) * F.col("step")).alias(
        "hour_start"
    )
    grid = grid.select("origin", hour_start, F.lit(True).alias("covered"))
    return grid.join(hourly, ["origin", "hour_start"], "full").fillna(0).fillna(False)


def _with_expected_traffic(hourly: DataFrame) -> DataFrame:
    """Add ``expected_departures``, the leave-one-out mean for the airport and hour of day.

    The airport's overall hourly mean counts as one extra observation for smoothing.
    """
    airport_window = Window.partitionBy("origin", "covered")
    hour_window = Window.partitionBy("origin", "covered", F.hour("hour_start"))
    other_days_total = F.sum("departures").over(hour_window) - F.col("departures")
    expected = (other_days_total + F.avg("departures").over(airport_window)) / F.count(
        "*"
    ).over(hour_window)
    expected = F.when(F.col("covered"), expected).otherwise(F.col("departures"))
    return hourly.withColumn("expected_departures", expected)


def _deviance_residual(measure: str, min_dispersion: float) -> Column:
    """Return the signed Poisson deviance residual, which is roughly normal even for small counts.

    The residual is scaled down at airports whose typical hours are overdispersed.
    """
    observed = F.col(measure)
    expected = F.col(f"expected_{measure}")
    log_term = F.zeroifnull(observed * F.log(F.try_divide(observed, expected)))
    deviance = F.greatest(2 * (log_term - observed + expected), F.lit(0.0))
    raw_dispersion = (
        F.median(deviance).over(Window.partitionBy("origin", "covered"))
        / _CHI_SQUARED_MEDIAN
    )
    dispersion = F.greatest(raw_dispersion, F.lit(min_dispersion))
    return F.signum(observed - expected) * F.sqrt(deviance / dispersion)


def _anomaly_candidate(measure: str) -> Column:
    score = F.col(f"{measure}_score")
    reason = F.when(score > 0, f"{measure}_high").otherwise(f"{measure}_low")
    return F.struct(F.abs(score).alias("distance"), reason.alias("reason"))
