"""Helpers that resolve command-line paths and URLs to sources and sinks."""

import os

from pyspark.sql import DataFrame, SparkSession

from skytally import schema
from skytally.sources.database import DatabaseFlights
from skytally.sources.datasets import read_parquet, stream_parquet
from skytally.sources.flights import FlightTable
from skytally.sources.jdbc import Database

# Database credentials come from the environment, to keep them out of process lists.
_CREDENTIAL_ENV_VARS = {"user": "SKYTALLY_DB_USER", "password": "SKYTALLY_DB_PASSWORD"}

DISPLAY_ROWS_CONFIG_KEY = "spark.skytally.rowsShown"
DEFAULT_DISPLAY_ROWS = 50


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read a typed event log as a batch DataFrame."""
    return read_parquet(spark, path, schema.EVENT_LOG_SCHEMA)


def stream_events(spark: SparkSession, path: str) -> DataFrame:
    """Read a typed event log as a streaming DataFrame."""
    return stream_parquet(spark, path, schema.EVENT_LOG_SCHEMA)


def open_flights_table(
    spark: SparkSession, location: str, num_buckets: int | None = None
) -> FlightTable | DatabaseFlights:
    """Open the flights table at a directory path or a ``jdbc:`` URL."""
    if not location.startswith("jdbc:"):
        return FlightTable(spark, location, buckets=num_buckets)
    credentials = {
        key: os.environ[name]
        for key, name in _CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return DatabaseFlights(spark, Database(location, credentials))


def open_file_table(spark: SparkSession, location: str) -> FlightTable:
    """Open a file-based flights table, for jobs that do not support JDBC."""
    if location.startswith("jdbc:"):
        raise SystemExit("this command needs a flights table in a folder")
    return FlightTable(spark, location)


def get_display_rows(spark: SparkSession) -> int:
    """Return the number of result rows to print, as set by ``--rows``."""
    return int(spark.conf.get(DISPLAY_ROWS_CONFIG_KEY, str(DEFAULT_DISPLAY_ROWS)))


def show(df: DataFrame, output_path: str | None = None) -> None:
    """Write ``df`` to ``output_path`` as Parquet, or print its first rows if no path is given."""
    if output_path is None:
        df.show(get_display_rows(df.sparkSession), truncate=False)
    else:
        df.write.parquet(output_path)
