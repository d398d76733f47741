"""Persisted HyperLogLog sketches for estimating distinct counts without rescanning events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.analytics.sketches import estimate_distinct_flights, build_flight_sketches
from skytally.sources.outputs import Batch
from skytally.sources.stored import KeyedTable, Version, epoch_day


class FlightSketches(KeyedTable):
    """Event counts and HyperLogLog sketches of flights, per airport and received date."""

    schema = "airport string, received_date date, events bigint, flights binary"
    key = ("airport", "received_date")

    def bucket(self, version: Version) -> Column:
        return epoch_day("received_date")

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.key).agg(
            F.sum("events").alias("events"), F.hll_union_agg("flights").alias("flights")
        )

    def add_events(self, events: DataFrame, batch: Batch | None = None) -> None:
        """Merge events into new or existing daily sketches. Each event must be added only once."""
        self.add(build_flight_sketches(events), batch)

    def estimates(self) -> DataFrame:
        """Estimate distinct flights per airport and day, including all subtotals."""
        return estimate_distinct_flights(self.read())
