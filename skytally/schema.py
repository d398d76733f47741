"""Shared schemas for messages, events and the flights table."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIME = TimestampNTZType()


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


_ROUTE_FIELDS = _fields(
    flight_number=TEXT, airline=TEXT, origin=TEXT, destination=TEXT, airport=TEXT
)
_TIME_FIELDS = _fields(
    scheduled_departure=TIME,
    actual_departure=TIME,
    scheduled_arrival=TIME,
    actual_arrival=TIME,
)
_STATUS_FIELDS = _fields(status=TEXT, delay_minutes=IntegerType())

EVENT_SCHEMA = StructType(
    _fields(flight_id=TEXT)
    + _ROUTE_FIELDS
    + _TIME_FIELDS
    + _STATUS_FIELDS
    + _fields(weather_condition=TEXT, event_timestamp=TIME)
)
EVENT_LOG_SCHEMA = StructType(
    _fields(event_seq=LongType()) + EVENT_SCHEMA.fields + _fields(received_at=TIME)
)
MESSAGE_SCHEMA = StructType(
    _fields(
        msg_offset=LongType(),
        msg_partition=IntegerType(),
        msg_key=TEXT,
        msg_value=BinaryType(),
        ingest_time=TIME,
    )
)
QUARANTINE_SCHEMA = StructType(
    MESSAGE_SCHEMA.fields + _fields(reason=TEXT, bad_field=TEXT, ingest_date=DateType())
)
FLIGHT_SCHEMA = StructType(
    _fields(flight_id=TEXT, id=LongType())
    + _ROUTE_FIELDS
    + _TIME_FIELDS
    + _STATUS_FIELDS
    + _fields(
        delay_category=TEXT,
        weather_condition=TEXT,
        event_timestamp=TIME,
        created_at=TIME,
    )
)
ENTRY_SCHEMA = StructType(
    _fields(entry_id=LongType(), flight_id=TEXT)
    + _ROUTE_FIELDS
    + _STATUS_FIELDS
    + _fields(delay_category=TEXT, event_timestamp=TIME, entered_at=TIME)
)
REQUEST_SCHEMA = StructType(_fields(flight_id=TEXT, requested_at=TIME))
CARRIER_SCHEMA = StructType(_fields(carrier_code=TEXT, airline=TEXT))
AIRPORT_SCHEMA = StructType(_fields(airport=TEXT, airport_name=TEXT))

# Deduplication key: rows with the same key are deliveries of the same message.
MESSAGE_KEY = ("msg_offset", "msg_partition")

EVENT_FIELDS = tuple(EVENT_SCHEMA.names)
FLIGHT_COLUMNS = tuple(FLIGHT_SCHEMA.names)
ROUTE_COLUMNS = tuple(field.name for field in _ROUTE_FIELDS)

# Maps each event field to its key in the JSON payload.
PAYLOAD_NAMES = {name: name for name in EVENT_FIELDS} | {"event_timestamp": "timestamp"}

# An event missing any of these fields is invalid.
REQUIRED_FIELDS = (
    "flight_id",
    "flight_number",
    "origin",
    "destination",
    "status",
    "event_timestamp",
)

# Optional in an event, but NOT NULL in the flights table.
NOT_NULL_FIELDS = ("airline", "airport")

# All NOT NULL and UNIQUE constraints on the flights table.
NOT_NULL_COLUMNS = (
    *REQUIRED_FIELDS,
    *NOT_NULL_FIELDS,
    "id",
    "delay_minutes",
    "delay_category",
    "created_at",
)
UNIQUE_COLUMNS = ("flight_id", "id")

# Maximum length of each string column in the flights table, in code points.
LENGTH_LIMITS = {
    "flight_id": 20,
    "flight_number": 20,
    "airline": 50,
    "origin": 10,
    "destination": 10,
    "airport": 10,
    "status": 20,
    "delay_category": 20,
    "weather_condition": 50,
}

# Set by a flight's first event and never updated.
IMMUTABLE_COLUMNS = (*ROUTE_COLUMNS, "scheduled_departure", "scheduled_arrival")

# Overwritten by every subsequent event, even with nulls.
MUTABLE_COLUMNS = (
    "actual_departure",
    "actual_arrival",
    "status",
    "delay_minutes",
    "delay_category",
    "weather_condition",
    "event_timestamp",
)

# Columns updated by a manual correction. The headline metrics depend only on these.
STATUS_COLUMNS = ("status", "delay_minutes", "delay_category")

# Immutable and mutable columns, in flights table column order.
VALUE_COLUMNS = tuple(
    name for name in FLIGHT_COLUMNS if name in IMMUTABLE_COLUMNS + MUTABLE_COLUMNS
)

# The columns that the dashboard filters and groups by.
FILTER_COLUMNS = ("airport", "airline", "delay_category", "event_timestamp")
