"""DuckDB subqueries and expressions shared across the SQL queries."""

from skytally.plans.period import WEEK_END, WEEK_START

START = f"TIMESTAMP '{WEEK_START}'"
END = f"TIMESTAMP '{WEEK_END}'"

OPERATED = "status <> 'CANCELLED'"
DELAYED = "delay_category IN ('MINOR_DELAY', 'MODERATE_DELAY', 'MAJOR_DELAY')"
IN_RANGE = f"event_timestamp BETWEEN {START} - INTERVAL 6 HOUR AND {START}"

VALID = """(
    flight_id IS NOT NULL AND flight_number IS NOT NULL AND origin IS NOT NULL
    AND destination IS NOT NULL AND status IS NOT NULL AND event_timestamp IS NOT NULL
)"""

MEETS_CONSTRAINTS = """coalesce(
    length(flight_id) <= 20 AND length(flight_number) <= 20 AND length(airline) <= 50
    AND length(origin) <= 10 AND length(destination) <= 10 AND length(airport) <= 10
    AND length(status) <= 20 AND coalesce(length(weather_condition), 0) <= 50
    AND event_timestamp IS NOT NULL,
    false
)"""

CATEGORY = """CASE
    WHEN status = 'CANCELLED' THEN 'CANCELLED'
    WHEN coalesce(delay_minutes, -1) < 0 THEN 'UNKNOWN'
    WHEN delay_minutes < 1 THEN 'ON_TIME'
    WHEN delay_minutes < 16 THEN 'MINOR_DELAY'
    WHEN delay_minutes < 31 THEN 'MODERATE_DELAY'
    ELSE 'MAJOR_DELAY'
END"""

EVENT_FIELDS = """
    flight_id, flight_number, airline, origin, destination, airport,
    scheduled_departure, actual_departure, scheduled_arrival, actual_arrival,
    status, delay_minutes, weather_condition, event_timestamp
"""

CLASSIFIED_FIELDS = EVENT_FIELDS.replace(
    "delay_minutes,", "delay_minutes, delay_category,"
)

# Whether each column comes from a flight's first or last event, in flights table column order.
_UPSERT_AGGREGATE_BY_COLUMN = {
    "flight_number": "first",
    "airline": "first",
    "origin": "first",
    "destination": "first",
    "airport": "first",
    "scheduled_departure": "first",
    "actual_departure": "last",
    "scheduled_arrival": "first",
    "actual_arrival": "last",
    "status": "last",
    "delay_minutes": "last",
    "delay_category": "last",
    "weather_condition": "last",
    "event_timestamp": "last",
}


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Build SQL for an integer ratio rounded exactly to one decimal, half away from zero."""
    dividend = f"({numerator})"
    divisor = f"nullif({denominator}, 0)"
    return f"(sign({dividend}) * ((20 * abs({dividend}) + {divisor}) // (2 * {divisor})))::DOUBLE / 10"


def select_classified(source: str, condition: str) -> str:
    """Build a subquery that filters ``source``, clamps the delay and adds the delay category."""
    return f"""(
        SELECT *, {CATEGORY} AS delay_category
        FROM (
            SELECT * REPLACE (greatest(coalesce(delay_minutes, 0), 0) AS delay_minutes)
            FROM {source} WHERE {condition}
        )
    )"""


def upsert_aggregates(order_by: str, update_columns: tuple[str, ...] = ()) -> str:
    """Build aggregates equivalent to upserting a flight's rows in ``order_by`` order.

    If ``update_columns`` is given, only those columns are updated; the rest keep their first value.
    """
    aggs = _UPSERT_AGGREGATE_BY_COLUMN
    if update_columns:
        aggs = {name: "last" if name in update_columns else "first" for name in aggs}
    return ", ".join(
        f"{agg}({name} ORDER BY {order_by}) AS {name}" for name, agg in aggs.items()
    )


def _json_integer(name: str) -> str:
    return f"""CASE WHEN json_type(body, '$.{name}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(body ->> '$.{name}' AS BIGINT) END"""


def _json_time(name: str) -> str:
    text = f"(body ->> '$.{name}')"
    return rf"""CASE
        WHEN {_json_integer(name)} BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp({_json_integer(name)} * 1000000)
        WHEN regexp_matches({text}, ':\d\d[.\d]*(Z|[+-][\d:]+)$')
            THEN make_timestamp(epoch_us(try_cast({text} AS TIMESTAMPTZ)))
        ELSE try_cast({text} AS TIMESTAMP)
    END"""


PARSED_MESSAGES = f"""(
    SELECT msg_partition, msg_offset, msg_key, ingest_time, body,
        body ->> '$.flight_id' AS flight_id,
        body ->> '$.flight_number' AS flight_number,
        body ->> '$.airline' AS airline,
        body ->> '$.origin' AS origin,
        body ->> '$.destination' AS destination,
        body ->> '$.airport' AS airport,
        {_json_time("scheduled_departure")} AS scheduled_departure,
        {_json_time("actual_departure")} AS actual_departure,
        {_json_time("scheduled_arrival")} AS scheduled_arrival,
        {_json_time("actual_arrival")} AS actual_arrival,
        body ->> '$.status' AS status,
        try_cast({_json_integer("delay_minutes")} AS INTEGER) AS delay_minutes,
        body ->> '$.weather_condition' AS weather_condition,
        {_json_time("timestamp")} AS event_timestamp
    FROM (
        SELECT *, CASE WHEN json_type(document) = 'OBJECT' THEN document END AS body
        FROM (SELECT *, try_cast(try(decode(msg_value)) AS JSON) AS document FROM flight_messages)
    )
)"""

VALID_EVENTS = select_classified("flight_events", VALID)
ACCEPTED_EVENTS = select_classified("flight_events", MEETS_CONSTRAINTS)
ACCEPTED_MESSAGES = select_classified(PARSED_MESSAGES, MEETS_CONSTRAINTS)

ENTRIES = f"""(
    SELECT *, {MEETS_CONSTRAINTS} AND coalesce(length(delay_category) <= 20, false) AS fit
    FROM (
        SELECT * REPLACE (coalesce(delay_minutes, 0) AS delay_minutes),
            NULL::VARCHAR AS weather_condition, entered_at AS created_at
        FROM flight_entries
    )
)"""

# Columns that a manual entry updates on an existing flight.
CORRECTION_COLUMNS = ("status", "delay_minutes", "delay_category")

DEPARTURES = f"""(
    SELECT *, date_trunc('hour', scheduled_departure) AS hour_start
    FROM {VALID_EVENTS}
    WHERE scheduled_departure IS NOT NULL
    QUALIFY event_seq = max(event_seq) OVER (PARTITION BY flight_id, scheduled_departure)
)"""

MEAN_DELAY = rounded_ratio(
    f"sum(delay_minutes) FILTER ({OPERATED})", f"count(*) FILTER ({OPERATED})"
)

ON_TIME_PCT = rounded_ratio(
    "100 * count(*) FILTER (delay_category = 'ON_TIME')", "count(status)"
)

HEADLINE = f"""
    count(status) AS total_flights,
    count(*) FILTER ({DELAYED}) AS delayed_flights,
    count(*) FILTER (status = 'CANCELLED') AS cancelled_flights,
    count(*) FILTER (delay_category = 'ON_TIME') AS on_time_flights,
    {ON_TIME_PCT} AS on_time_pct,
    {MEAN_DELAY} AS avg_delay
"""


def delay_ranking(flights: str, group_by: str) -> str:
    """Build a subquery with each group's operated flight count, mean delay and rank."""
    return f"""(
        SELECT *, (row_number() OVER (ORDER BY avg_delay DESC, {group_by}))::INTEGER AS place
        FROM (
            SELECT {group_by}, count(*) AS flights, {MEAN_DELAY} AS avg_delay
            FROM {flights} WHERE {OPERATED} GROUP BY {group_by}
        )
    )"""
