"""Commands for dashboards, lookups and queries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from skytally import schema
from skytally.cli.locations import open_flights_table, show
from skytally.jobs.dashboard import Dashboard
from skytally.operators.edits import lookup_flight_status
from skytally.plans.catalog import named_queries
from skytally.sources.datasets import read_manual_input


def dashboard_command(
    spark: SparkSession,
    table: str,
    dashboard: str,
    as_of: datetime | None = None,
    catalog_name: str = "dashboard",
) -> None:
    """Refresh the twelve dashboard panels once."""
    Dashboard(spark, dashboard, catalog_name).refresh(
        open_flights_table(spark, table).read(), as_of
    )


def panels_command(spark: SparkSession, dashboard: str) -> None:
    """Print the twelve dashboard panels as of their last refresh."""
    for name, panel in Dashboard(spark, dashboard).panels().items():
        print(name)
        show(panel)


def lookup_command(
    spark: SparkSession, lookups: str, table: str, output: str | None = None
) -> None:
    """Fetch the current status of a list of flights."""
    requests = read_manual_input(spark, lookups, schema.REQUEST_SCHEMA)
    show(
        lookup_flight_status(open_flights_table(spark, table).read(), requests), output
    )


def query_command(
    spark: SparkSession,
    name: str,
    data: str,
    times: Sequence[tuple[str, datetime]] = (),
    output: str | None = None,
) -> None:
    """Run a named query against a data directory."""
    show(named_queries()[name](spark, data, **dict(times)), output)


def sql_command(
    spark: SparkSession, table: str, statement: str, output: str | None = None
) -> None:
    """Run an ad hoc SQL statement against the flights table."""
    open_flights_table(spark, table).read().createOrReplaceTempView("flights")
    show(spark.sql(statement), output)
