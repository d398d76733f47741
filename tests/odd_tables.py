"""Small edge-case tables that satisfy only the nullability and key constraints.

All data is synthetic, including the corrupted payloads. One flight and one airport each account
for a third of the rows, timestamps tie and fall on boundaries, and events arrive out of order.
"""

import json
import random
from datetime import datetime, timedelta

from skytally.plans.period import WEEK_START
from skytally.schema import EVENT_FIELDS, LENGTH_LIMITS
from tests.support import minutes, make_payload

AIRPORTS = ["HUB"] * 4 + [
    "AAA",
    "BBB",
    "CCC",
    "aaa",
    "AAA ",
    "",
    "\U0001f6eb" * 10,
    "Ａ",
]
AIRLINES = ["Quill Air"] * 3 + ["Aéro", "Aéro", "quill air", "", 'Zed "Q" \\ %s']
FLIGHTS = (
    ["QA0"] * 16
    + [f"QA{n}" for n in range(1, 28)]
    + ["qa1", "QA1 ", "", "ZZ9", "Q" * 20]
)
STATUSES = (
    ["ON_TIME", "DELAYED"] * 3 + ["CANCELLED"] * 2 + ["cancelled", "MAJOR_DELAY", ""]
)
CATEGORIES = [
    "ON_TIME",
    "MINOR_DELAY",
    "MODERATE_DELAY",
    "MAJOR_DELAY",
    "CANCELLED",
    "on_time",
]
DELAYS = [0, 0, 0, 1, 15, 16, 30, 31, 120, 9999, -5, 2**31 - 1]
WEATHER = ["Fair", "Fair", "Mist", "fair", "", "Fair "]

MALFORMED_PAYLOADS = [
    None,
    b"",
    b"{}",
    b"[]",
    b"42",
    b"null",
    b"\x8f\xff\x00",
    b'{"flight_id": "Q',
]
EDGE_CASE_FIELDS = [
    {"delay_minutes": "22"},
    {"delay_minutes": 22.5},
    {"delay_minutes": 2**31},
    {"flight_number": 1234},
    {"timestamp": "2025-03-09T08:15:00.5+05:45"},
    {"timestamp": 1741487400},
    {"timestamp": "pending"},
    {"actual_arrival": "2025-13-41T25:61:00"},
    {"previous": {"status": "CANCELLED"}, "tags": [1], "Status": True},
]

# Covers the dashboard range, the week boundaries and a DST gap in some time zones.
_BASE_TIMESTAMPS = [
    WEEK_START + timedelta(hours=h) for h in (-24, -6, 0, 0, 24, 120, 146, 146, 168)
]


def generate_tables(seed=7):
    """Generate all eight tables as lists of dicts, keyed by table name."""
    rng = random.Random(seed)
    return {
        "flight_events": _generate_events(rng),
        "flight_messages": _generate_messages(rng),
        "flights": _generate_flights(rng),
        "flight_entries": _generate_entries(rng),
        "flight_lookups": _generate_requests(rng, 40),
        "flight_removals": _generate_requests(rng, 15),
        "carriers": [
            {"carrier_code": "QA", "airline": "Quill Air"},
            {"carrier_code": "ZZ", "airline": "Aéro"},
        ],
        "airports": [
            {"airport": code, "airport_name": name}
            for code, name in [
                ("HUB", "Hub"),
                ("AAA", None),
                ("BBB", "Bee"),
                ("XXX", "Idle"),
            ]
        ],
    }


def _generate_timestamp(rng):
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, -1]))
    return rng.choice(_BASE_TIMESTAMPS) + minutes(30 * rng.randint(-6, 6)) + jitter


def _generate_clean_fields(rng):
    flight_id = rng.choice(FLIGHTS)
    origin = rng.choice(AIRPORTS)
    departure = _generate_timestamp(rng)
    return {
        "flight_id": flight_id,
        "flight_number": rng.choice([flight_id] * 5 + ["QA999"]),
        "airline": rng.choice(AIRLINES),
        "origin": origin,
        "destination": rng.choice(AIRPORTS),
        "airport": rng.choice([origin] * 5 + ["CCC"]),
        "scheduled_departure": departure,
        "actual_departure": departure + minutes(rng.choice([0, 30])),
        "scheduled_arrival": departure + minutes(60),
        "actual_arrival": departure + minutes(rng.choice([0, 60, 60, 90])),
        "status": rng.choice(STATUSES),
        "delay_minutes": rng.choice(DELAYS),
        "weather_condition": rng.choice(WEATHER),
        "event_timestamp": rng.choice(
            [_generate_timestamp(rng)] * 30 + [datetime(1969, 12, 31, 23, 7, 7)]
        ),
    }


def _generate_dirty_fields(rng):
    fields = _generate_clean_fields(rng)
    if rng.random() < 0.3:
        fields[rng.choice(EVENT_FIELDS)] = None
    if rng.random() < 0.08:
        name = rng.choice([name for name in EVENT_FIELDS if name in LENGTH_LIMITS])
        fields[name] = "x" * LENGTH_LIMITS[name] + " "
    return fields


def _generate_events(rng):
    payloads = [_generate_dirty_fields(rng) for _ in range(500)]
    payloads += rng.choices(payloads[:10], k=100)
    sequence_numbers = rng.sample(range(-1000, 10**6), len(payloads))
    return [
        payload
        | {
            "event_seq": seq,
            "received_at": _generate_timestamp(rng).replace(microsecond=0),
        }
        for seq, payload in zip(sequence_numbers, payloads)
    ]


def _generate_messages(rng):
    messages = []
    for position in rng.sample(range(750), 500):
        fields = _generate_dirty_fields(rng)
        payload = make_payload(fields)
        random_value = rng.random()
        if random_value < 0.08:
            payload = rng.choice(MALFORMED_PAYLOADS)
        elif random_value < 0.3:
            payload = json.dumps(
                json.loads(payload) | rng.choice(EDGE_CASE_FIELDS)
            ).encode()
        messages.append(
            {
                "msg_offset": 2**33 + position // 3,
                "msg_partition": position % 3,
                "msg_key": rng.choice([fields["flight_id"], None]),
                "msg_value": payload,
                "ingest_time": _generate_timestamp(rng),
            }
        )
    return messages + rng.choices(messages[:20], k=60)


def _generate_flights(rng):
    flight_ids = sorted(set(FLIGHTS[:36])) + ["QA1 "] + [f"ST{n}" for n in range(280)]
    nullable_columns = [
        "actual_departure",
        "actual_arrival",
        "scheduled_arrival",
        "weather_condition",
    ]
    return [
        _generate_clean_fields(rng)
        | ({rng.choice(nullable_columns): None} if rng.random() < 0.2 else {})
        | {
            "flight_id": flight_id,
            "id": index**5 - 40,
            "delay_category": rng.choice(CATEGORIES),
            "created_at": _generate_timestamp(rng),
        }
        for index, flight_id in enumerate(flight_ids)
    ]


def _generate_entries(rng):
    return [
        _generate_dirty_fields(rng)
        | {
            "entry_id": entry_id,
            "delay_category": rng.choice([*CATEGORIES, *CATEGORIES, None, "x" * 21]),
            "entered_at": _generate_timestamp(rng),
        }
        for entry_id in rng.sample(range(1000), 150)
    ]


def _generate_requests(rng, count):
    requests = [
        {
            "flight_id": rng.choice([*FLIGHTS, None, "ST1", "nowhere"]),
            "requested_at": rng.choice([_generate_timestamp(rng)] * 8 + [None]),
        }
        for _ in range(count)
    ]
    return requests + requests[:3]
