"""Data quality checks on typed events and stored flights.

Covers consistency rules, table constraints, event lateness and reference data lookups.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.constraints import is_valid, exceeds_max_length
from skytally.functions.delays import DELAYED, ON_TIME, is_cancelled
from skytally.functions.times import HOUR, MINUTE, interval_lit, seconds_between
from skytally.operators.events import filter_accepted_events
from skytally.schema import (
    LENGTH_LIMITS,
    NOT_NULL_COLUMNS,
    ROUTE_COLUMNS,
    UNIQUE_COLUMNS,
)


def _violation_conditions() -> dict[str, Column]:
    """Map each event consistency rule to its violation condition."""
    status = F.col("status")
    delay = F.col("delay_minutes")

    def has_delay_mismatch(phase: str) -> Column:
        return F.col(f"actual_{phase}") != F.timestamp_add(
            "MINUTE", delay, f"scheduled_{phase}"
        )

    has_actuals = F.coalesce("actual_departure", "actual_arrival").isNotNull()
    return {
        "required_fields": ~is_valid(),
        "id_is_number": F.col("flight_id") != F.col("flight_number"),
        "route_ends_differ": F.col("origin") == F.col("destination"),
        "airport_is_origin": F.col("airport") != F.col("origin"),
        "on_time_no_delay": (status == ON_TIME) & (delay != 0),
        "delayed_has_delay": (status == DELAYED) & (delay <= 0),
        "cancelled_no_actuals": is_cancelled() & has_actuals,
        "actual_matches_delay": has_delay_mismatch("departure")
        | has_delay_mismatch("arrival"),
    }


def count_rule_violations(events: DataFrame) -> DataFrame:
    """Count the events violating each rule in one pass. Null comparisons are not violations."""
    rules = _violation_conditions()
    counts = events.agg(
        F.count("*").alias("checked"),
        *(F.count_if(condition).alias(rule) for rule, condition in rules.items()),
    )
    by_rule = counts.unpivot("checked", list(rules), "rule", "violations")
    return by_rule.select("rule", "violations", "checked")


def count_constraint_violations(flights: DataFrame) -> DataFrame:
    """Count the rows violating each NOT NULL, length and unique constraint of the flights table.

    A database enforces these on write, but external Parquet files have no such guarantee. For
    unique constraints, every occurrence of a value after the first counts as a violation.
    """

    def build_check(rule: str, col_name: str, violations: Column) -> Column:
        labels = (F.lit(rule).alias("rule"), F.lit(col_name).alias("column_name"))
        return F.struct(*labels, violations.alias("violations"))

    def run_checks(checks: list[Column]) -> DataFrame:
        return flights.agg(F.array(*checks).alias("findings")).select(
            F.inline("findings")
        )

    null_checks = [
        build_check("not_null", c, F.count_if(F.isnull(c))) for c in NOT_NULL_COLUMNS
    ]
    length_checks = [
        build_check("length", c, F.count_if(exceeds_max_length(c)))
        for c in LENGTH_LIMITS
    ]
    unique_checks = [
        build_check("unique", c, F.count(c) - F.count_distinct(c))
        for c in UNIQUE_COLUMNS
    ]
    # Check uniqueness separately, so that the distinct counts shuffle only the two key columns.
    return run_checks(null_checks + length_checks).unionByName(
        run_checks(unique_checks)
    )


def compute_event_lateness(events: DataFrame) -> DataFrame:
    """Count late and future-dated events per airline.

    Lateness thresholds are one minute and six hours (the dashboard's time range). ``ahead`` counts
    events timestamped more than a minute after they were received.
    """
    event_ts = F.col("event_timestamp")
    received_ts = F.col("received_at")
    lag = received_ts - event_ts
    return (
        events.filter(F.col("airline").isNotNull() & event_ts.isNotNull())
        .groupBy("airline")
        .agg(
            F.count("*").alias("events"),
            F.count_if(lag > interval_lit(MINUTE)).alias("over_minute"),
            F.count_if(lag > interval_lit(6 * HOUR)).alias("over_six_hours"),
            F.count_if(lag < interval_lit(-MINUTE)).alias("ahead"),
            F.max(seconds_between(event_ts, received_ts)).alias("max_lag_seconds"),
        )
    )


def find_unknown_codes(
    events: DataFrame, carriers: DataFrame, airports: DataFrame
) -> DataFrame:
    """Count airline names, airport codes and flight prefixes that do not match reference data."""
    aggs = (F.count("*").alias("events"), F.min("event_seq").alias("first_seq"))
    checked_cols = ["airline", "origin", "destination", "airport"]
    value_counts = (
        events.unpivot("event_seq", checked_cols, "field", "bad_value")
        .filter(F.col("bad_value").isNotNull())
        .groupBy("field", "bad_value")
        .agg(*aggs)
        .withColumn("is_airline", F.col("field") == "airline")
    )
    lookup = carriers.select(F.lit(True), "airline").union(
        airports.select(F.lit(False), "airport")
    )
    join_keys = ["is_airline", "bad_value"]
    unmatched = value_counts.join(
        lookup.toDF(*join_keys), join_keys, "left_anti"
    ).select(
        F.concat(F.lit("unknown_"), "field").alias("problem"),
        "bad_value",
        "events",
        "first_seq",
    )

    flights = events.groupBy("airline", "flight_id").agg(*aggs)
    prefix_mismatches = (
        flights.join(carriers, "airline")
        .filter(~F.col("flight_id").startswith(F.col("carrier_code")))
        .groupBy(
            F.lit("wrong_prefix").alias("problem"),
            F.col("flight_id").alias("bad_value"),
        )
        .agg(F.sum("events").alias("events"), F.min("first_seq").alias("first_seq"))
    )
    return unmatched.unionByName(prefix_mismatches)


def find_stored_mismatches(flights: DataFrame, events: DataFrame) -> DataFrame:
    """Find stored flights whose number, airline or route differs from the latest accepted event.

    The upsert never updates these columns, so a bad initial value persists until fixed manually.
    """
    latest_events = (
        filter_accepted_events(events)
        .groupBy("flight_id")
        .agg(F.max_by(F.struct("event_seq", *ROUTE_COLUMNS), "event_seq").alias("feed"))
    )
    comparisons = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("stored_value"),
            F.col(f"feed.{name}").alias("feed_value"),
        )
        for name in ROUTE_COLUMNS
    )
    return (
        flights.join(latest_events, "flight_id")
        .select("flight_id", F.inline(F.array(*comparisons)), "feed.event_seq")
        .filter(F.col("stored_value") != F.col("feed_value"))
    )
