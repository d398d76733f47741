"""Serialization and parsing of the wire format: one flat UTF-8 JSON object per event."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from skytally.functions.times import EPOCH, timestamp_lit
from skytally.schema import EVENT_SCHEMA, PAYLOAD_NAMES, TEXT, TIME

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Spark copies the payload into this field when any part of it fails to parse.
_CORRUPT_RECORD_COLUMN = "_flawed_payload"

# Read timestamps as strings first, because Spark would parse "10:30" as a time on the current date.
_RAW_SCHEMA = StructType(
    [
        StructField(
            PAYLOAD_NAMES[field.name],
            TEXT if field.dataType == TIME else field.dataType,
        )
        for field in EVENT_SCHEMA
    ]
).add(_CORRUPT_RECORD_COLUMN, TEXT)

_LOCAL_TIME_PATTERN = r"\d{4}-\d\d-\d\d(?:[T ]\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?)?"
# Separators and the zone offset are optional; fractional seconds follow a period or a comma.
_ISO_TIME_PATTERN = (
    r"^(\d{4})-?(\d\d)-?(\d\d)(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)?\z"
)

# Inclusive range of epoch seconds covering the years 1 to 9999.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)

_JSON_CHARS_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
# Matches any JSON string, plus its string value if it is a key. No match starts inside a string.
_JSON_KEY_VALUE_PATTERN = (
    rf'("{_JSON_CHARS_PATTERN}"?)(?:(\s*+:\s*+"){_JSON_CHARS_PATTERN}("))?'
)


def encode_event() -> Column:
    """Serialize the event fields as JSON, with explicit nulls and microsecond timestamps."""
    fields = (
        F.col(name).alias(payload_name) for name, payload_name in PAYLOAD_NAMES.items()
    )
    return F.to_json(F.struct(*fields), _WRITE_OPTIONS)


def decode_payload(value: Column) -> Column:
    """Decode payload bytes to a string, or null if they are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def parse_raw_fields(payload: Column) -> Column:
    """Parse a payload once into the struct for ``is_well_formed`` and ``extract_event_fields``."""
    return F.from_json(
        payload, _RAW_SCHEMA, {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    )


def is_json_object(payload: Column) -> Column:
    """Check whether a string is a complete JSON object."""
    return F.json_object_keys(payload).isNotNull()


def is_well_formed(raw: Column) -> Column:
    """Check whether the payload was a complete JSON object. Only corrupt records are reparsed."""
    return raw.isNotNull() & (
        raw[_CORRUPT_RECORD_COLUMN].isNull()
        | is_json_object(raw[_CORRUPT_RECORD_COLUMN])
    )


def extract_event_fields(raw: Column, payload: Column) -> list[Column]:
    """Extract the typed event fields. An invalid value nulls only its own field."""
    columns = []
    for field in EVENT_SCHEMA:
        name = PAYLOAD_NAMES[field.name]
        value = (
            _parse_timestamp(raw[name], name, payload)
            if field.dataType == TIME
            else raw[name]
        )
        columns.append(value.alias(field.name))
    return columns


def _parse_timestamp(value: Column, field_name: str, payload: Column) -> Column:
    """Parse integer epoch seconds or an ISO-8601 calendar timestamp, converted to UTC if zoned."""
    normalized = F.regexp_replace(value, _ISO_TIME_PATTERN, "$1-$2-$3T$4:$5:$6.$7")
    local_time = F.rtrim(normalized, F.lit("T:.")).try_cast(TIME)
    zone = F.regexp_replace(F.regexp_extract(value, _ISO_TIME_PATTERN, 8), "^$", "Z")
    offset_to_utc = F.unix_seconds(
        F.concat(F.lit(EPOCH.isoformat()), zone).try_cast("timestamp")
    )
    # 17 and "17" are identical once read as strings, so reparse the payload to tell them apart.
    epoch_seconds = F.when(
        value.rlike(r"^-?\d+\z"),
        F.from_json(payload, f"`{field_name}` bigint")[field_name],
    )
    return (
        F.when(value.isNull(), None)
        .when(value.rlike(rf"^{_LOCAL_TIME_PATTERN}\z"), value.try_cast(TIME))
        .when(
            epoch_seconds.between(*_EPOCH_RANGE),
            timestamp_lit(EPOCH) + epoch_seconds.cast("interval second"),
        )
        .when(
            value.rlike(_ISO_TIME_PATTERN),
            local_time + offset_to_utc.cast("interval second"),
        )
    )


def blank_string_values(payload: Column) -> Column:
    """Blank a payload's string values, preserving its keys, value types and any syntax errors."""
    return F.regexp_replace(payload, _JSON_KEY_VALUE_PATTERN, "$1$2$3")


def infer_field_types(blanked_payload: Column) -> Column:
    """Return an array of ``field_name`` and ``json_type`` structs for the top-level fields.

    Expects ``blank_string_values`` output. A duplicate key appears once, with its last type.
    """
    entries = F.map_entries(F.from_json(blanked_payload, "map<string, string>"))

    def describe_field(entry: Column) -> Column:
        return F.struct(
            entry.key.alias("field_name"),
            _infer_json_type(entry.value).alias("json_type"),
        )

    def upsert_field(acc: Column, field: Column) -> Column:
        other_fields = F.filter(
            acc, lambda existing: existing.field_name != field.field_name
        )
        return F.array_append(other_fields, field)

    empty_fields = F.array().cast(
        "array<struct<field_name: string, json_type: string>>"
    )
    return F.aggregate(F.transform(entries, describe_field), empty_fields, upsert_field)


def _infer_json_type(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"^-?\d+$"), "integer")
        .otherwise("decimal")
    )
