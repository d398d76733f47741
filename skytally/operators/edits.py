"""Keyed operations on the flights table: insert, correct, delete, repair and look up.

Each operation deduplicates its requests by flight before joining to the table, so repeated
requests for one flight do not skew the join. Extra table columns pass through unchanged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.constraints import (
    is_category_storable,
    fits_table,
    exceeds_max_length,
)
from skytally.functions.delays import DELAY_CATEGORIES, DELAYED
from skytally.operators.events import classify
from skytally.operators.state import (
    collapse_by_key,
    exclude_existing_flights,
    filter_flights_by_id,
)
from skytally.schema import FLIGHT_SCHEMA, STATUS_COLUMNS, VALUE_COLUMNS

INSERTED = "INSERTED"
UPDATED = "UPDATED"
UNCHANGED = "KEPT"
CONFLICT = "CONFLICT"
REJECTED = "REFUSED"


def with_new_ids(
    df: DataFrame, last_id: int, partition_col: str, num_partitions: int
) -> DataFrame:
    """Replace each null ``id`` with a unique value greater than ``last_id``.

    Values of ``partition_col`` must be less than ``num_partitions``. Partitions are numbered
    independently, so no task processes all flights and a retried task assigns the same ids. As
    with a database sequence, the ids may have gaps.
    """
    row_number = F.count_if(F.col("id").isNull()).over(
        Window.partitionBy(partition_col).orderBy("flight_id")
    )
    return df.withColumn(
        "id",
        F.coalesce(
            "id", (row_number - 1) * num_partitions + F.col(partition_col) + 1 + last_id
        ),
    )


def with_defaults(entries: DataFrame) -> DataFrame:
    """Fill in defaults for manual entries: 0 for a missing delay, null for other omitted columns."""
    missing_columns = {
        name: F.lit(None).cast(FLIGHT_SCHEMA[name].dataType)
        for name in VALUE_COLUMNS
        if name not in entries.columns
    }
    return entries.withColumns(missing_columns).withColumns(
        {
            "delay_minutes": F.coalesce("delay_minutes", F.lit(0)),
            "created_at": F.col("entered_at"),
        }
    )


def get_flights_to_insert(flights: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the first valid entry for each flight that is not already in ``flights``."""
    first_entries = (
        _filter_valid_entries(entries)
        .groupBy("flight_id")
        .agg(
            F.min_by(
                F.struct("entry_id", *VALUE_COLUMNS, "created_at"), "entry_id"
            ).alias("row")
        )
        .select("flight_id", "row.*")
    )
    return exclude_existing_flights(first_entries, flights)


def get_insert_outcomes(entries: DataFrame, inserted: DataFrame) -> DataFrame:
    """Return each entry's outcome, given the ``get_flights_to_insert`` rows with ``id`` assigned."""
    output_columns = ("id", "delay_minutes", "delay_category", "created_at")
    validated = with_defaults(entries).select(
        "entry_id", "flight_id", _is_valid_entry().alias("fit")
    )
    outcome = F.when(F.col("id").isNotNull(), INSERTED).when(F.col("fit"), CONFLICT)
    return validated.join(
        inserted.select("entry_id", *output_columns), "entry_id", "left"
    ).select(
        "entry_id",
        "flight_id",
        outcome.otherwise(REJECTED).alias("outcome"),
        *output_columns,
    )


def aggregate_corrections(entries: DataFrame) -> DataFrame:
    """Reduce valid entries to one row per flight.

    Status, delay and category come from the last entry; other columns come from the first.
    """
    non_status_columns = [
        name for name in (*VALUE_COLUMNS, "created_at") if name not in STATUS_COLUMNS
    ]
    changes = collapse_by_key(
        _filter_valid_entries(entries),
        ["flight_id"],
        "entry_id",
        non_status_columns,
        STATUS_COLUMNS,
    )
    return changes.select("flight_id", *VALUE_COLUMNS, "created_at")


def apply_corrections(flights: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the rows to upsert for the output of ``aggregate_corrections``.

    For existing flights, only the status columns are updated.
    """
    is_new = F.col("stored.id").isNull()
    change_columns = set(changes.columns)

    def merge_column(name: str) -> Column:
        stored = F.col(f"stored.{name}")
        change = F.col(f"change.{name}")
        if name in STATUS_COLUMNS:
            return change
        return (
            F.when(is_new, change).otherwise(stored).alias(name)
            if name in change_columns
            else stored
        )

    merged_columns = (
        merge_column(name) for name in flights.columns if name != "flight_id"
    )
    joined = changes.alias("change").join(flights.alias("stored"), "flight_id", "left")
    return joined.select("flight_id", *merged_columns)


def get_requested_flight_ids(requests: DataFrame) -> DataFrame:
    """Return the distinct ``flight_id`` values in ``requests``, excluding null or overlong ones."""
    is_valid_id = F.col("flight_id").isNotNull() & ~exceeds_max_length("flight_id")
    return requests.filter(is_valid_id).select("flight_id").distinct()


def repair_flights(flights: DataFrame) -> DataFrame:
    """Return repaired rows for the flights with an invalid status, delay or category.

    A delay category stored as a status is replaced by ``DELAYED``, and the flight is reclassified.
    The previous values are kept in ``old_``-prefixed columns such as ``old_status``.
    """
    status = F.col("status")
    old_values = {f"old_{name}": F.col(name) for name in STATUS_COLUMNS}
    repaired = flights.withColumns(old_values).withColumn(
        "status", F.when(status.isin(*DELAY_CATEGORIES), DELAYED).otherwise(status)
    )
    return classify(repaired).filter(F.struct(*old_values) != F.struct(*STATUS_COLUMNS))


def build_repair_report(repaired: DataFrame) -> DataFrame:
    """Select the old and new value of each status column from the output of ``repair_flights``."""
    report_columns = (
        column for name in STATUS_COLUMNS for column in (f"old_{name}", name)
    )
    return repaired.select("flight_id", *report_columns)


def lookup_flight_status(flights: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the current status and request count of each requested flight."""
    output_columns = (*STATUS_COLUMNS, "event_timestamp")
    request_counts = (
        requests.filter(F.col("flight_id").isNotNull())
        .groupBy("flight_id")
        .agg(F.count("*").alias("requests"))
    )
    return request_counts.join(
        filter_flights_by_id(flights, request_counts), "flight_id", "left"
    ).select(
        "flight_id",
        "requests",
        F.col("status").isNotNull().alias("found"),
        *output_columns,
    )


def _is_valid_entry() -> Column:
    return fits_table() & is_category_storable()


def _filter_valid_entries(entries: DataFrame) -> DataFrame:
    return with_defaults(entries).filter(_is_valid_entry())
