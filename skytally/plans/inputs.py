"""Input helpers for named queries that need more than a plain table read."""

from pyspark.sql import DataFrame, SparkSession

from skytally.operators.events import parse_messages
from skytally.operators.skew import repartition_if_needed
from skytally.session import new_scratch_path
from skytally.sources.datasets import read_table, table_path
from skytally.sources.flights import FlightTable
from skytally.sources.topics import FolderTopic


def message_topic(data_dir: str) -> FolderTopic:
    """Return a topic backed by the raw messages in ``data_dir``."""
    return FolderTopic(table_path(data_dir, "flight_messages"))


def read_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw messages as a batch, repartitioning if needed to use all cores."""
    return repartition_if_needed(read_table(spark, data_dir, "flight_messages"))


def read_parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw messages as a batch and parse their event fields."""
    return parse_messages(read_raw_messages(spark, data_dir))


def copy_flights_table(spark: SparkSession, data_dir: str) -> FlightTable:
    """Create a per-query scratch table initialized with the flights in ``data_dir``."""
    flights = read_table(spark, data_dir, "flights")
    return FlightTable(spark, new_scratch_path(spark, "flights"), initial=flights)
