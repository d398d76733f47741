"""Tests for reading and writing the wire format. The malformed payloads are synthetic."""

import json
from datetime import datetime
from skytally.operators.events import (
    filter_accepted_events,
    parse_messages,
    get_rejected_messages,
)
from skytally.schema import EVENT_FIELDS, PAYLOAD_NAMES
from tests.support import (
    index_by_key,
    make_event,
    make_df,
    make_message,
    make_payload,
    to_records,
)


def make_messages_df(spark, payloads):
    return make_df(
        spark,
        "flight_messages",
        [make_message(n, value=payload) for n, payload in enumerate(payloads)],
    )


def parse_payloads(spark, payloads):
    return to_records(
        parse_messages(make_messages_df(spark, payloads)).orderBy("msg_offset")
    )


def parse_field_literals(spark, field, literals):
    """Map each JSON literal to its parsed value for `field`, asserting the rest of the payload still parses."""
    payloads = [
        f'{{"{PAYLOAD_NAMES[field]}": {literal}, "origin": "AAA"}}'.encode()
        for literal in literals
    ]
    rows = parse_payloads(spark, payloads)
    assert all(row["well_formed"] and row["origin"] == "AAA" for row in rows)
    return {literal: row[field] for literal, row in zip(literals, rows)}


def test_valid_payload_populates_all_fields(spark):
    [row] = parse_payloads(spark, [make_payload(make_event())])
    assert all(row[field] == make_event()[field] for field in EVENT_FIELDS)


def test_malformed_or_non_object_payloads_parse_to_nulls(spark):
    valid_payload = make_payload(make_event())
    invalid_payloads = [
        None,
        b" ",
        b"null",
        b"42",
        b'"text"',
        b"[" + valid_payload + b"]",
        b"\x8f\xff",
    ]
    invalid_payloads += [valid_payload[:length] for length in range(len(valid_payload))]
    invalid_payloads += [
        b'{"origin": "AAA", "delay_minutes": "bad", "status": "DEL',
        b'{"origin": "AAA", "status": "\\u12"}',
        b'{"origin": "AAA", "status": "\xff"}',
        b'{"origin": "AAA", "extra": {"a": }}',
    ]
    for row in parse_payloads(spark, invalid_payloads):
        assert not row["well_formed"], row["msg_value"]
        assert all(row[field] is None for field in EVENT_FIELDS), row["msg_value"]


def test_delay_must_be_32_bit_json_integer(spark):
    expected = {"22": 22, "-5": -5, "2147483647": 2**31 - 1}
    expected |= dict.fromkeys(
        ['"22"', "22.5", "22.0", "2147483648", "true", "[1]", "{}", "null"]
    )
    assert parse_field_literals(spark, "delay_minutes", expected) == expected


def test_timestamp_must_be_iso_string_or_epoch_seconds(spark):
    expected = {
        '"2025-03-09T02:30:00"': datetime(2025, 3, 9, 2, 30),
        '"2025-03-09T02:30:00.000001"': datetime(2025, 3, 9, 2, 30, 0, 1),
        '"2025-03-09T02:30"': datetime(2025, 3, 9, 2, 30),
        '"2025-03-09"': datetime(2025, 3, 9),
        '"2025-03-09T02:30Z"': datetime(2025, 3, 9, 2, 30),
        '"2025-03-09T10:00:00.5+05:30"': datetime(2025, 3, 9, 4, 30, 0, 500_000),
        '"2025-03-09T22:00:00-0700"': datetime(2025, 3, 10, 5),
        '"20250303T100000Z"': datetime(2025, 3, 3, 10),
        '"20250303T1030+01"': datetime(2025, 3, 3, 9, 30),
        '"2025-03-03T10:00:00,5"': datetime(2025, 3, 3, 10, 0, 0, 500_000),
        '"20250303"': datetime(2025, 3, 3),
        "20250303": datetime(1970, 8, 23, 9, 5, 3),
        "1741487400": datetime(2025, 3, 9, 2, 30),
        "2025": datetime(1970, 1, 1, 0, 33, 45),
        "-1": datetime(1969, 12, 31, 23, 59, 59),
    }
    invalid_literals = [
        '"1741487400"',
        "1741487400000",
        "1.5",
        '"10:30"',
        '"now"',
        '""',
        '"2025-02-30"',
        "[]",
    ]
    expected |= dict.fromkeys([*invalid_literals, '"2025-03-09T10:00:00+25:00"'])
    assert parse_field_literals(spark, "event_timestamp", expected) == expected


def test_string_field_preserves_strings_and_casts_integers(spark):
    expected = {
        '" a "': " a ",
        '""': "",
        '"\\u00e9\\ud83d\\udeeb"': "é\U0001f6eb",
        "123": "123",
    }
    assert parse_field_literals(spark, "flight_number", expected) == expected


def test_parses_only_top_level_fields_with_exact_names(spark):
    payload = b'{"Status": "A", "x": {"status": "B"}, "event_timestamp": "2025-03-03T00:00:00"}'
    [row] = parse_payloads(spark, [payload])
    assert (
        row["well_formed"] and row["status"] is None and row["event_timestamp"] is None
    )


def test_messages_are_accepted_or_rejected_with_first_validation_error(spark):
    cases = [
        (make_message(0, value=b"{"), ("MALFORMED", None)),
        (make_message(1, value=b"{}"), ("MISSING_FIELD", "flight_id")),
        (
            make_message(2, event_timestamp=None, airline=None),
            ("MISSING_FIELD", "timestamp"),
        ),
        (
            make_message(3, airport=None, flight_id="x" * 21),
            ("NULL_NOT_ALLOWED", "airport"),
        ),
        (
            make_message(4, origin="x" * 10 + " ", status="x" * 21),
            ("TOO_LONG", "origin"),
        ),
        (make_message(5, origin="", delay_minutes="bad"), None),
        (make_message(6, airport="\U0001f6eb" * 10, weather_condition=None), None),
    ]
    parsed_df = parse_messages(
        make_df(spark, "flight_messages", [message for message, _ in cases])
    )
    rejected = index_by_key(get_rejected_messages(parsed_df), "msg_offset")
    assert {
        offset: (row["reason"], row["bad_field"]) for offset, row in rejected.items()
    } == {
        message["msg_offset"]: expected_error
        for message, expected_error in cases
        if expected_error
    }
    assert set(index_by_key(filter_accepted_events(parsed_df), "msg_offset")) == {5, 6}
