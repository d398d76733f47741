"""Build and edit current state from typed events and manual input.

Where a new flight may be assigned any unused ``id``, the SQL omits that column.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skytally.functions.times import DAY
from skytally.jobs import edits
from skytally.operators import state
from skytally.plans import shared_sql as sql
from skytally.plans.inputs import copy_flights_table
from skytally.plans.period import WEEK_START
from skytally.session import new_scratch_path
from skytally.sources.datasets import read_table
from skytally.sources.flights import FlightTable


def rebuild_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the flights table from the full event log and return it.

    Equivalent to upserting every event in order, so it can be used for backfill or recovery. The
    previous table stays readable until the new one is complete.
    """
    table = FlightTable(spark, new_scratch_path(spark, "flights"))
    edits.rebuild(table, read_table(spark, data_dir, "flight_events"))
    return table.read()


REBUILD_FLIGHTS_SQL = f"""
    SELECT flight_id, {sql.upsert_aggregates("event_seq")}, first(received_at ORDER BY event_seq) AS created_at
    FROM {sql.ACCEPTED_EVENTS} GROUP BY flight_id
"""


def merge_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the event log into a copy of the flights table and return each row with its action.

    ``action`` is ``INSERTED``, ``UPDATED`` or ``KEPT``. Updates affect only the seven mutable
    columns, and the merge is idempotent.
    """
    table = copy_flights_table(spark, data_dir)
    base_version = table.ensure()
    edits.merge(table, read_table(spark, data_dir, "flight_events"))
    return table.read_with_actions(since=base_version)


MERGE_EVENTS_SQL = f"""
    SELECT flight_id, {sql.upsert_aggregates("event_seq NULLS FIRST")},
        first(coalesce(created_at, received_at) ORDER BY event_seq NULLS FIRST) AS created_at,
        CASE
            WHEN count(id) = 0 THEN 'INSERTED' WHEN count(event_seq) = 0 THEN 'KEPT' ELSE 'UPDATED'
        END AS action
    FROM (FROM flights UNION ALL BY NAME FROM {sql.ACCEPTED_EVENTS}) GROUP BY flight_id
"""


def insert_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the manual entries into a copy of the flights table and report each outcome.

    The outcome is ``REFUSED`` if the entry violates a constraint, ``CONFLICT`` if its flight already
    exists or was entered earlier, and ``INSERTED`` otherwise. Existing rows are not modified.
    """
    entries = read_table(spark, data_dir, "flight_entries")
    return edits.insert(copy_flights_table(spark, data_dir), entries)


INSERT_FLIGHTS_SQL = f"""
    SELECT entry_id, flight_id,
        CASE WHEN is_new THEN 'INSERTED' WHEN fit THEN 'CONFLICT' ELSE 'REFUSED' END AS outcome,
        CASE WHEN is_new THEN delay_minutes END AS delay_minutes,
        CASE WHEN is_new THEN delay_category END AS delay_category,
        CASE WHEN is_new THEN created_at END AS created_at
    FROM (
        SELECT *, fit AND flight_id NOT IN (SELECT flight_id FROM flights)
            AND entry_id = min(entry_id) OVER (PARTITION BY flight_id, fit) AS is_new
        FROM {sql.ENTRIES}
    )
"""


def upsert_status_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the manual entries as corrections into a copy of the flights table and return it.

    A flight's last valid entry sets its status, delay and category exactly as entered. A new
    flight is inserted from its first entry.
    """
    table = copy_flights_table(spark, data_dir)
    edits.correct(table, read_table(spark, data_dir, "flight_entries"))
    return table.read()


UPSERT_STATUS_CORRECTIONS_SQL = f"""
    SELECT flight_id,
        {sql.upsert_aggregates("entry_id NULLS FIRST", sql.CORRECTION_COLUMNS)},
        first(created_at ORDER BY entry_id NULLS FIRST) AS created_at
    FROM (FROM flights UNION ALL BY NAME FROM {sql.ENTRIES} WHERE fit) GROUP BY flight_id
"""


def delete_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the listed flights from a copy of the flights table and return the remaining rows.

    Unmatched, null and duplicate keys are ignored, so the delete is idempotent.
    """
    table = copy_flights_table(spark, data_dir)
    edits.delete(table, read_table(spark, data_dir, "flight_removals"))
    return table.read()


DELETE_FLIGHTS_SQL = "SELECT * FROM flights ANTI JOIN flight_removals USING (flight_id)"


def expire_flights(
    spark: SparkSession, data_dir: str, before: datetime = WEEK_START - 7 * DAY
) -> DataFrame:
    """Move flights inactive for a week from a copy of the table to an archive, and return it.

    Upserts never delete rows, so without this job stale flights count toward every metric.
    """
    return edits.expire(
        copy_flights_table(spark, data_dir), new_scratch_path(spark, "expired"), before
    )


EXPIRE_FLIGHTS_SQL = f"""
    SELECT *, event_timestamp::DATE AS event_date
    FROM flights WHERE event_timestamp < {sql.START} - INTERVAL 7 DAY
"""


def repair_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair statuses, delays and categories in a copy of the table, and list the repairs.

    Earlier writers stored categories as statuses, negative delays and categories that contradict
    the delay. Each changed flight is listed with its old and new values.
    """
    return edits.repair(copy_flights_table(spark, data_dir))


_REPAIRED_FLIGHTS = """(
    SELECT flight_id, status AS old_status, delay_minutes AS old_delay_minutes,
        delay_category AS old_delay_category, delay_minutes,
        if(status IN ('MINOR_DELAY', 'MODERATE_DELAY', 'MAJOR_DELAY'), 'DELAYED', status) AS status
    FROM flights
)"""

REPAIR_CATEGORIES_SQL = f"""
    SELECT flight_id, old_status, status, old_delay_minutes, delay_minutes,
        old_delay_category, delay_category
    FROM {sql.select_classified(_REPAIRED_FLIGHTS, "true")}
    WHERE status <> old_status OR delay_minutes <> old_delay_minutes
        OR delay_category <> old_delay_category
"""


def collapse_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one change row per flight and hour received, ready to upsert.

    Each row combines the immutable columns of the hour's first event with the mutable columns of
    its last, so applying it is equivalent to applying all of that hour's events.
    """
    return state.hourly_changes(read_table(spark, data_dir, "flight_events"))


COLLAPSE_BATCHES_SQL = f"""
    SELECT date_trunc('hour', received_at) AS batch_start, flight_id, {sql.upsert_aggregates("event_seq")},
        count(*) AS events
    FROM {sql.ACCEPTED_EVENTS} GROUP BY batch_start, flight_id
"""


def state_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current state by event time, so late-arriving events cannot overwrite newer data.

    ``first_seq`` and ``last_seq`` identify the two events each row is built from.
    """
    return state.state_by_event_time(read_table(spark, data_dir, "flight_events"))


_EVENT_TIME_ORDER = "event_timestamp, event_seq"

STATE_BY_EVENT_TIME_SQL = f"""
    SELECT flight_id, {sql.upsert_aggregates(_EVENT_TIME_ORDER)},
        first(event_seq ORDER BY {_EVENT_TIME_ORDER}) AS first_seq,
        last(event_seq ORDER BY {_EVENT_TIME_ORDER}) AS last_seq
    FROM {sql.ACCEPTED_EVENTS} GROUP BY flight_id
"""


def flight_day_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current state with one row per flight and service date.

    Flight numbers are reused daily, so in the flights table today's trip overwrites yesterday's.
    The service date is the scheduled departure date, falling back to the event date.
    """
    return state.state_by_service_date(read_table(spark, data_dir, "flight_events"))


FLIGHT_DAY_STATE_SQL = f"""
    SELECT flight_id, service_date, {sql.upsert_aggregates("event_seq")}, count(*) AS events
    FROM (
        SELECT *, coalesce(scheduled_departure, event_timestamp)::DATE AS service_date
        FROM {sql.ACCEPTED_EVENTS}
    )
    GROUP BY flight_id, service_date
"""
