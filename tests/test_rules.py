"""Tests for delay classification, KPIs and time arithmetic on hand-picked rows."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from skytally.functions.delays import delay_category
from skytally.functions.times import HOUR, timestamp_lit, floor_time, minute_label
from skytally.operators.events import classify, filter_valid_events
from skytally.schema import REQUIRED_FIELDS
from tests.support import index_by_key, make_event, make_flight, make_df, to_records

# (status, delay in minutes, category of the raw delay, category of the clamped delay)
CLASSIFICATION_CASES = [
    ("ON_TIME", 0, "ON_TIME", "ON_TIME"),
    ("DELAYED", 0, "ON_TIME", "ON_TIME"),
    ("DELAYED", 1, "MINOR_DELAY", "MINOR_DELAY"),
    ("DELAYED", 15, "MINOR_DELAY", "MINOR_DELAY"),
    ("DELAYED", 16, "MODERATE_DELAY", "MODERATE_DELAY"),
    ("DELAYED", 30, "MODERATE_DELAY", "MODERATE_DELAY"),
    ("DELAYED", 31, "MAJOR_DELAY", "MAJOR_DELAY"),
    ("DELAYED", 9999, "MAJOR_DELAY", "MAJOR_DELAY"),
    ("DELAYED", -5, "UNKNOWN", "ON_TIME"),
    ("DELAYED", None, "UNKNOWN", "ON_TIME"),
    ("CANCELLED", 45, "CANCELLED", "CANCELLED"),
    ("CANCELLED", None, "CANCELLED", "CANCELLED"),
    ("cancelled", 22, "MODERATE_DELAY", "MODERATE_DELAY"),
    ("CANCELLED ", 0, "ON_TIME", "ON_TIME"),
    (None, 40, "MAJOR_DELAY", "MAJOR_DELAY"),
]


def make_flights_df(spark, *overrides):
    return make_df(
        spark,
        "flights",
        [make_flight(n, **override) for n, override in enumerate(overrides)],
    )


def test_classify_assigns_delay_category_and_preserves_status(spark):
    events = [
        make_event(n, status=case[0], delay_minutes=case[1])
        for n, case in enumerate(CLASSIFICATION_CASES)
    ]
    events_df = make_df(spark, "flight_events", events).withColumn(
        "raw", delay_category()
    )
    rows = to_records(classify(events_df).orderBy("event_seq"))
    assert [(r["status"], r["raw"], r["delay_category"]) for r in rows] == [
        (status, raw, clamped) for status, _, raw, clamped in CLASSIFICATION_CASES
    ]


def test_category_bounds_are_configurable(spark):
    [row] = to_records(
        classify(make_df(spark, "flight_events", [make_event()]), bounds=(5, 21))
    )
    assert row["delay_category"] == "MAJOR_DELAY"


def test_validation_rejects_null_required_fields_but_allows_null_airline(spark):
    events = [make_event(n, **{field: None}) for n, field in enumerate(REQUIRED_FIELDS)]
    events += [make_event(100, airline=None, origin="")]
    assert set(
        index_by_key(
            filter_valid_events(make_df(spark, "flight_events", events)), "event_seq"
        )
    ) == {100}


@pytest.mark.parametrize(
    "moment",
    [
        datetime(2025, 3, 9, 2, 59, 59, 999_999),
        datetime(1969, 12, 31, 23, 0, 0, 1),
        datetime.max,
    ],
)
def test_timestamps_are_truncated_and_formatted_without_timezone(spark, moment):
    row = (
        spark.range(1)
        .select(
            floor_time(timestamp_lit(moment), HOUR), minute_label(timestamp_lit(moment))
        )
        .first()
    )
    assert row[0] == moment.replace(minute=0, second=0, microsecond=0)
    assert row[1] == f"{moment:%Y-%m-%d %H:%M}"


def test_timezone_aware_datetime_is_converted_to_utc(spark):
    aware_datetime = datetime(2025, 3, 3, 14, tzinfo=timezone(timedelta(hours=2)))
    assert (
        spark.range(1)
        .filter(timestamp_lit(aware_datetime) == F.lit("2025-03-03 12:00:00"))
        .count()
        == 1
    )
