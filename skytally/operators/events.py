"""Parse raw messages into classified events. All but ``get_latest_departures`` support streaming."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions import payload
from skytally.functions.constraints import fits_table, is_valid, refusal
from skytally.functions.delays import DELAY_BOUNDS, clamped_delay, delay_category
from skytally.schema import MESSAGE_SCHEMA


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``well_formed`` and the 14 event fields to each message, even if it is malformed."""
    raw = F.col("raw")
    parsed = _with_non_inlined_column(
        messages, "raw", payload.parse_raw_fields(_payload_text())
    )
    validated = _with_non_inlined_column(
        parsed, "whole", F.when(payload.is_well_formed(raw), raw)
    )
    return validated.select(*messages.columns, *_parsed_columns())


def drop_payloads(parsed: DataFrame) -> DataFrame:
    """Drop the raw ``msg_value``, which is larger than all the fields parsed from it."""
    return parsed.drop("msg_value")


def _payload_text() -> Column:
    return payload.decode_payload(F.col("msg_value"))


@cache
def _parsed_columns() -> tuple[Column, ...]:
    well_formed_payload = F.col("whole")
    return well_formed_payload.isNotNull().alias(
        "well_formed"
    ), *payload.extract_event_fields(well_formed_payload, _payload_text())


def _with_non_inlined_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that, unlike a plain projection, Catalyst cannot inline into later filters."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each event, valid or not, to ``event_seq``, ``msg_key`` and ``msg_value``."""
    return events.select(
        "event_seq",
        F.col("flight_id").alias("msg_key"),
        payload.encode_event().alias("msg_value"),
    )


def classify(events: DataFrame, bounds: tuple[int, int] = DELAY_BOUNDS) -> DataFrame:
    """Set a missing or negative delay to 0, then add ``delay_category``."""
    clamped = events.withColumn("delay_minutes", clamped_delay())
    return clamped.withColumn("delay_category", delay_category(bounds))


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep the events that have all required fields, and classify them."""
    return classify(events.filter(is_valid()))


def filter_accepted_events(events: DataFrame) -> DataFrame:
    """Keep the events that satisfy the flights table's constraints, and classify them."""
    return classify(events.filter(fits_table()))


def get_rejected_messages(parsed: DataFrame) -> DataFrame:
    """Return the rejected messages in their original form, with ``reason`` and ``bad_field``."""
    rejected = parsed.filter(~fits_table()).withColumn("refusal", refusal())
    return rejected.select(*MESSAGE_SCHEMA.names, "refusal.*")


def get_latest_departures(events: DataFrame, *columns: str) -> DataFrame:
    """Return the latest values of ``columns`` per ``flight_id`` and ``scheduled_departure``.

    A departure is reported several times, so counting events would overweight the departures
    with the most updates.
    """
    return (
        filter_valid_events(events)
        .filter(F.col("scheduled_departure").isNotNull())
        .groupBy("flight_id", "scheduled_departure")
        .agg(F.max_by(F.struct(*columns), "event_seq").alias("last"))
        .select("flight_id", "scheduled_departure", "last.*")
    )
