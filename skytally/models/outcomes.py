"""Predict departure delays and cancellation risk from features known before departure."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.delays import is_cancelled, is_operated
from skytally.functions.times import timestamp_lit
from skytally.models.rates import RateModel, fit_rate
from skytally.operators.events import get_latest_departures, filter_valid_events

FEATURES = ("airline", "origin", "hour_of_day", "weather_condition")

# Cap delays at this many minutes so that a few outliers cannot dominate the model.
DELAY_CAP = 120

# Scaled delays have lower variance than binary labels, so they need less regularization.
DELAY_SHRINKAGE = 3.0
CANCELLATION_SHRINKAGE = 6.0


def capped_delay() -> Column:
    """Return a classified event's delay, capped at ``DELAY_CAP``."""
    return F.least("delay_minutes", F.lit(DELAY_CAP))


def departure_features(events: DataFrame) -> DataFrame:
    """Return one row per departure with its ``FEATURES``, status and delay."""
    departures = get_latest_departures(
        events, "airline", "origin", "weather_condition", "status", "delay_minutes"
    )
    return _with_hour_of_day(departures)


def predict_delays(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on operated departures scheduled before ``cutoff`` and predict delays for the rest."""
    operated = departure_features(events).filter(is_operated())
    train_df, test_df = _train_test_split(operated, cutoff)
    model = fit_rate(train_df, FEATURES, capped_delay() / DELAY_CAP, DELAY_SHRINKAGE)
    return model.with_rate(test_df, "rate").select(
        "flight_id",
        "scheduled_departure",
        capped_delay().alias("actual_delay"),
        (F.col("rate") * DELAY_CAP).alias("predicted_delay"),
    )


def fit_cancellations(events: DataFrame, cutoff: datetime) -> RateModel:
    """Fit a cancellation risk model on the departures scheduled before ``cutoff``."""
    train_df, _ = _train_test_split(departure_features(events), cutoff)
    return fit_rate(
        train_df, FEATURES, is_cancelled().cast("double"), CANCELLATION_SHRINKAGE
    )


def predict_cancellations(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on departures scheduled before ``cutoff`` and predict ``risk`` for the rest."""
    _, test_df = _train_test_split(departure_features(events), cutoff)
    scored = fit_cancellations(events, cutoff).with_rate(test_df, "risk")
    cancelled = is_cancelled().alias("cancelled")
    return scored.select("flight_id", "scheduled_departure", cancelled, "risk")


def score_cancellation_risk(events: DataFrame, model: RateModel) -> DataFrame:
    """Predict cancellation ``risk`` for each operated departure event. Supports streaming input."""
    operated_events = filter_valid_events(events).filter(
        is_operated() & F.col("scheduled_departure").isNotNull()
    )
    scored = model.with_rate(_with_hour_of_day(operated_events), "risk")
    return scored.select("event_seq", "flight_id", "scheduled_departure", "risk")


def _with_hour_of_day(df: DataFrame) -> DataFrame:
    return df.withColumn("hour_of_day", F.hour("scheduled_departure"))


def _train_test_split(df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("scheduled_departure") < timestamp_lit(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)
