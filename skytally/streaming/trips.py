"""Streaming state per flight and service date, kept in Spark's state store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from skytally.operators.state import state_by_service_date
from skytally.schema import FLIGHT_SCHEMA, VALUE_COLUMNS
from skytally.sources.outputs import BatchLog
from skytally.streaming.running import (
    AVAILABLE_NOW,
    ROCKSDB_STATE_SETTINGS,
    RunPolicy,
    run_aggregation,
)


class Trips(BatchLog):
    """Changelog of state per flight and service date, with cumulative event counts."""

    schema = StructType(
        [
            FLIGHT_SCHEMA["flight_id"],
            StructField("service_date", DateType()),
            *(FLIGHT_SCHEMA[name] for name in VALUE_COLUMNS),
            StructField("events", LongType()),
        ]
    )

    def read(self) -> DataFrame:
        """Return the latest row per flight and service date, by highest cumulative event count."""
        key_cols = ("flight_id", "service_date")
        latest_state = F.max_by(F.struct(*VALUE_COLUMNS, "events"), "events").alias(
            "newest"
        )
        return (
            super()
            .read()
            .groupBy(*key_cols)
            .agg(latest_state)
            .select(*key_cols, "newest.*")
        )


def run_trips(
    events: DataFrame,
    trips: Trips,
    checkpoint_dir: str,
    policy: RunPolicy = AVAILABLE_NOW,
) -> None:
    """Update ``trips`` per service date, so one day's flight never overwrites another day's.

    The batch aggregation runs unchanged as a streaming aggregation. Each micro-batch writes full
    rows for only the affected trips, no matter how late their events arrive.
    """
    run_aggregation(
        state_by_service_date(events),
        trips,
        checkpoint_dir,
        policy,
        ROCKSDB_STATE_SETTINGS,
    )
