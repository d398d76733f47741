"""Test point-in-time lookups, drift and dry runs against hand-calculated results."""

from datetime import timedelta

from skytally.analytics import changes
from skytally.analytics.history import get_status_as_of_requests
from tests.support import (
    NOON,
    index_by_key,
    make_event,
    make_flight,
    make_df,
    minutes,
    to_records,
)

DAY = timedelta(days=1)


def log(spark, *overrides):
    return make_df(
        spark,
        "flight_events",
        [make_event(seq, **fields) for seq, fields in enumerate(overrides, 1)],
    )


def test_lookup_returns_latest_event_received_as_of_request_time(spark):
    events_df = log(
        spark,
        {"delay_minutes": 1, "received_at": NOON + minutes(20)},
        {"delay_minutes": 2, "received_at": NOON + minutes(10)},
        {"flight_id": "QA2", "received_at": NOON + minutes(10)},
    )
    lookups = [("QA1", 9), ("QA1", 10), ("QA1", 10), ("QA1", 30), ("QA2", 9)]
    requests = [
        {"flight_id": flight_id, "requested_at": NOON + minutes(n)}
        for flight_id, n in lookups
    ]
    status_df = get_status_as_of_requests(
        make_df(spark, "flight_lookups", requests),
        make_df(spark, "flights", [make_flight(1)]),
        events_df,
    )
    sorted_rows = to_records(status_df.orderBy("flight_id", "requested_at"))
    assert [
        (row["requests"], row["event_seq"], row["delay_minutes"]) for row in sorted_rows
    ] == [
        (1, None, 22),
        (2, 2, 2),
        (1, 2, 2),
        (1, None, None),
    ]


def test_dry_run_counts_values_nulled_and_filled_by_latest_events(spark):
    flights = [make_flight(1), make_flight(2, weather_condition=None), make_flight(3)]
    events_df = log(
        spark,
        {},
        {"weather_condition": None},
        {"flight_id": "QA2"},
        {"flight_id": "NEW"},
    )
    impact = index_by_key(
        changes.compute_merge_impact(make_df(spark, "flights", flights), events_df),
        "column_name",
    )
    assert tuple(impact["weather_condition"].values()) == (
        "weather_condition",
        2,
        2,
        1,
        1,
    )
    assert tuple(impact["status"].values()) == ("status", 2, 0, 0, 0)


def test_drift_reports_null_as_value_with_largest_frequency_change(spark):
    weather_by_day = {
        0: ["Fair", "Fair", "Mist", "Mist"],
        1: ["Fair", "Mist", None, None],
        3: ["Fair"],
    }
    overrides = [
        {"received_at": NOON + day * DAY, "weather_condition": weather}
        for day, values in weather_by_day.items()
        for weather in values
    ]
    drift = index_by_key(
        changes.compute_feed_drift(log(spark, *overrides)), "column_name"
    )
    assert tuple(drift["weather_condition"].values())[1:] == (
        NOON.date() + DAY,
        0.5,
        None,
        0.5,
    )
    assert drift["airline"]["drift"] == 0


def test_report_accuracy_compares_early_reports_with_final_report(spark):
    events_df = log(
        spark,
        {"received_at": NOON - minutes(200), "delay_minutes": 0},
        {"received_at": NOON - minutes(180), "delay_minutes": 30},
        {"received_at": NOON, "status": "CANCELLED"},
        {"received_at": NOON + minutes(5), "delay_minutes": 20},
    )
    assert sorted(map(tuple, changes.compute_report_accuracy(events_df).collect())) == [
        ("Quill Air", 0, 1, 0.0, None, None),
        ("Quill Air", 3, 2, 50.0, -5.0, 15.0),
    ]


def test_rank_change_is_computed_only_for_consecutive_days(spark):
    delays = {(0, "A"): 0, (0, "B"): 9, (1, "A"): 9, (1, "B"): 0, (3, "A"): 0}
    overrides = [
        {
            "flight_id": airline,
            "airline": airline,
            "scheduled_departure": NOON + day * DAY,
            "delay_minutes": delay,
        }
        for (day, airline), delay in delays.items()
    ]
    rankings_df = changes.compute_daily_rankings(log(spark, *overrides)).orderBy(
        "service_date", "airline"
    )
    assert [row["places_gained"] for row in to_records(rankings_df)] == [
        None,
        None,
        -1,
        1,
        None,
    ]
