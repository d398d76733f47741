"""Recover rejected events whose missing fields can be inferred from the rest of the message."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.constraints import fits_table, exceeds_max_length
from skytally.operators.events import classify, parse_messages
from skytally.operators.skew import salted_join
from skytally.schema import EVENT_FIELDS, MESSAGE_KEY
from skytally.session import truncate_lineage

# Maps each field to a fallback field that normally holds the same value.
_FALLBACK_COLUMNS = {
    "flight_id": "flight_number",
    "flight_number": "flight_id",
    "origin": "airport",
    "airport": "origin",
    "event_timestamp": "ingest_time",
}


def recover_events(rejected: DataFrame, carriers: DataFrame) -> DataFrame:
    """Repair ``rejected`` messages, then keep and classify those that meet the table constraints.

    A missing airline is inferred from the flight's carrier code. An overlong weather condition is
    moved, untruncated, to ``weather_note``. Other missing fields are filled from their fallback
    columns, which is usually but not always correct. ``mended`` lists all changed fields, and
    ``estimated`` those filled from a fallback. Messages with no status or destination stay rejected.
    """
    weather = F.col("weather_condition")
    parsed = (
        parse_messages(rejected)
        .filter("well_formed")
        .withColumn("sent", F.struct(*EVENT_FIELDS))
    )
    filled = truncate_lineage(
        parsed.withColumns(
            {
                name: F.coalesce(name, fallback)
                for name, fallback in _FALLBACK_COLUMNS.items()
            }
        )
        .withColumn(
            "weather_condition",
            F.when(~exceeds_max_length("weather_condition"), weather),
        )
        .filter(F.col("flight_id").isNotNull() & ~exceeds_max_length("flight_id"))
        .select(*MESSAGE_KEY, *EVENT_FIELDS, "sent")
    )
    missing_airline = filled.filter(F.col("airline").isNull())
    enriched = salted_join(
        filled,
        _infer_airlines(missing_airline, carriers),
        ["flight_id"],
        by="msg_offset",
    )
    changed_fields = (
        F.when(~F.col(name).eqNullSafe(F.col("sent")[name]), name)
        for name in EVENT_FIELDS
    )
    estimated_fields = (
        F.when(F.col("sent")[name].isNull(), name) for name in _FALLBACK_COLUMNS
    )
    return classify(
        enriched.withColumn("airline", F.coalesce("airline", "airline_by_code"))
        .filter(fits_table())
        .select(
            *MESSAGE_KEY,
            F.concat_ws(",", *changed_fields).alias("mended"),
            F.concat_ws(",", *estimated_fields).alias("estimated"),
            F.when(weather.isNull(), F.col("sent.weather_condition")).alias(
                "weather_note"
            ),
            *EVENT_FIELDS,
        )
    )


def _infer_airlines(events: DataFrame, carriers: DataFrame) -> DataFrame:
    """Infer each flight's airline from the longest carrier code that is a prefix of its id."""
    flight_id = F.col("flight_id")
    prefixes = F.transform(
        F.sequence(F.lit(0), F.length(flight_id)), lambda n: F.left(flight_id, n)
    )
    return (
        events.select(flight_id)
        .distinct()
        .withColumn("carrier_code", F.explode(prefixes))
        .join(carriers, "carrier_code")
        .groupBy(flight_id)
        .agg(F.max_by("airline", F.length("carrier_code")).alias("airline_by_code"))
    )
