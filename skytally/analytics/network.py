"""Route graph analytics. Flights are aggregated into routes or timetables before iterating."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.delays import has_flown, is_operated
from skytally.functions.times import timestamp_lit, interval_lit, micros_between
from skytally.operators.graph import shortest_path_costs, page_rank
from skytally.operators.skew import SkewAwareWindow, min_before
from skytally.session import truncate_lineage


def _build_route_edges(flights: DataFrame) -> DataFrame:
    """Build one edge per route, excluding self-loops, with operated flight count as ``weight``."""
    operated = flights.filter(is_operated() & (F.col("origin") != F.col("destination")))
    return truncate_lineage(
        operated.groupBy("origin", "destination").agg(F.count("*").alias("weight"))
    )


def compute_airport_pagerank(
    flights: DataFrame,
    airports: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Compute each airport's PageRank, weighting routes by their number of operated flights."""
    routes = _build_route_edges(flights)
    ranks = page_rank(routes, damping, tolerance).toDF("airport", "hub_rank")
    outgoing = routes.groupBy(F.col("origin").alias("airport")).agg(
        F.sum("weight").alias("weight")
    )
    return (
        ranks.join(outgoing, "airport", "left")
        .join(airports, "airport", "left")
        .select(
            "airport",
            "airport_name",
            F.zeroifnull("weight").alias("departures"),
            "hub_rank",
        )
    )


def compute_min_legs(flights: DataFrame) -> DataFrame:
    """Compute the minimum ``legs`` for each pair of connected airports, ignoring flight times."""
    routes = _build_route_edges(flights)
    next_legs = routes.select(F.col("origin").alias("via"), "destination")

    def extend_paths(paths: DataFrame) -> DataFrame:
        extended = paths.withColumnRenamed("destination", "via").join(next_legs, "via")
        return extended.select(
            "origin", "destination", (F.col("cost") + 1).alias("cost")
        )

    direct_paths = routes.withColumn("cost", F.lit(1))
    return shortest_path_costs(direct_paths, extend_paths).withColumnRenamed(
        "cost", "legs"
    )


def compute_earliest_arrivals(
    flights: DataFrame, start: datetime, min_layover: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Compute the earliest actual arrival for each airport pair, departing at or after ``start``.

    Each connection is an as-of lookup: traveller rows are unioned with each route's timetable,
    ordered by descending time, and take the minimum arrival time over the preceding rows.
    """
    route_keys = ["via", "destination"]
    order_cols = ["countdown", "is_traveller"]
    departures = truncate_lineage(
        flights.filter(
            has_flown() & (F.col("actual_departure") >= timestamp_lit(start))
        )
        .groupBy(
            F.col("origin").alias("via"),
            "destination",
            micros_between(F.col("actual_departure"), timestamp_lit(start)).alias(
                "countdown"
            ),
        )
        .agg(
            F.min("actual_arrival").alias("arrival"), F.lit(False).alias("is_traveller")
        )
    )
    window = SkewAwareWindow(departures, route_keys, order_cols)
    next_arrival = min_before(F.col("arrival"))
    # Prune dominated flights, where a later departure on the same route arrives at least as early.
    timetable = truncate_lineage(
        window.scan(departures, rival=next_arrival)
        .filter(F.col("rival").isNull() | (F.col("arrival") < F.col("rival")))
        .drop("rival")
    )
    first_arrivals = truncate_lineage(
        timetable.groupBy(*route_keys).agg(F.min("arrival").alias("cost"))
    )

    def extend_paths(paths: DataFrame) -> DataFrame:
        ready_ts = F.col("cost") + interval_lit(min_layover)
        travellers = paths.select(
            "origin",
            F.col("destination").alias("via"),
            micros_between(ready_ts, timestamp_lit(start)).alias("countdown"),
            F.lit(True).alias("is_traveller"),
        ).join(first_arrivals.select(*route_keys), "via")
        timeline = travellers.unionByName(timetable, allowMissingColumns=True)
        return (
            window.scan(timeline, cost=next_arrival)
            .filter(F.col("is_traveller") & F.col("cost").isNotNull())
            .select("origin", "destination", "cost")
        )

    direct_paths = first_arrivals.withColumnRenamed("via", "origin")
    return shortest_path_costs(direct_paths, extend_paths).withColumnRenamed(
        "cost", "earliest_arrival"
    )
