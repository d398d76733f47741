"""Approximate aggregations over the full event log, using bounded-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.analytics.breakdowns import PERCENTILES
from skytally.functions.delays import is_operated
from skytally.operators.events import filter_valid_events
from skytally.operators.skew import get_parallelism

HOT_KEY_COLUMNS = ("flight_id", "airline", "airport")

# A frequent-items sketch with n counters has a count error of at most this factor * input rows / n.
_COUNTER_ERROR = 3.5


def distinct_sketch(value: Column, precision: int) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch with ``2 ** precision`` registers.

    Values are hashed first because the sketch does not support timestamps and skips empty strings.
    """
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), precision)


def estimate_delay_quantiles(events: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate median and tail delays per airport, with a rank error within ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        "delay_minutes", [p / 100 for p in PERCENTILES], accuracy
    )
    return (
        filter_valid_events(events)
        .filter(F.col("airport").isNotNull() & is_operated())
        .groupBy("airport")
        .agg(
            F.count("*").alias("events"),
            *(quantiles[index].alias(f"p{p}") for index, p in enumerate(PERCENTILES)),
        )
    )


def build_flight_sketches(events: DataFrame, precision: int = 14) -> DataFrame:
    """Count events and build a HyperLogLog sketch of flight IDs per airport and received date."""
    return (
        filter_valid_events(events)
        .filter(F.col("airport").isNotNull())
        .groupBy("airport", F.col("received_at").cast("date").alias("received_date"))
        .agg(
            F.count("*").alias("events"),
            distinct_sketch(F.col("flight_id"), precision).alias("flights"),
        )
    )


def estimate_distinct_flights(sketches: DataFrame) -> DataFrame:
    """Estimate distinct flights, cubed by airport and date, from ``build_flight_sketches`` rows."""
    return sketches.cube("airport", "received_date").agg(
        F.sum("events").alias("events"),
        F.hll_sketch_estimate(F.hll_union_agg("flights")).alias("distinct_flights"),
    )


def find_hot_keys(
    events: DataFrame, columns: Sequence[str] = HOT_KEY_COLUMNS, min_share: float = 0.01
) -> DataFrame:
    """Return the values that make up at least ``min_share`` of a column, with estimated counts.

    The error is at most 5% of ``min_share``, so a value 10% below the threshold is never returned.
    """
    max_error = min_share / 20
    num_counters = math.ceil(_COUNTER_ERROR / max_error)
    top_k = math.ceil(1 / (min_share - 2 * max_error))
    unpivoted = events.unpivot([], list(columns), "column_name", "label").dropna()
    # Merge in two stages so that no single task receives the sketches of every partition.
    salt = F.spark_partition_id() % get_parallelism(events.sparkSession)
    partial_sketches = unpivoted.groupBy("column_name", salt).agg(
        F.count("*").alias("total"),
        F.expr(f"approx_top_k_accumulate(label, {num_counters})").alias("sketch"),
    )
    merged_sketches = partial_sketches.groupBy("column_name").agg(
        F.sum("total").alias("total"),
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    top_items = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")).alias(
        "label", "events"
    )
    return merged_sketches.select("column_name", top_items, "total").filter(
        F.col("events") >= (min_share - max_error) * F.col("total")
    )
