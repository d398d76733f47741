"""Delay propagation from late arrivals to subsequent departures.

Joining departures to arrivals would cause a row explosion at hub airports. Instead, both are
aggregated by airport and timestamp, and a single window pass computes results for all departures.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.delays import has_flown, is_operated
from skytally.functions.times import interval_lit
from skytally.operators.graph import find_roots
from skytally.operators.skew import SkewAwareWindow, max_before, salted_join, sum_before
from skytally.session import truncate_lineage

_MICROSECOND = timedelta(microseconds=1)


def compute_inbound_traffic(
    flights: DataFrame, lookback: timedelta = timedelta(minutes=60)
) -> DataFrame:
    """Compute the count and mean delay of inbound flights for each departure.

    Inbound flights are the other flights that arrived at its origin within ``lookback``.
    """
    operated = flights.filter(is_operated())
    arrival_ts = F.col("actual_arrival")
    departure_ts = F.col("actual_departure")
    delay = F.col("delay_minutes").cast("long")

    def build_delta(airport_col: str, timestamp: Column, count_delta: int) -> Column:
        return F.struct(
            F.col(airport_col).alias("origin"),
            timestamp.alias("actual_departure"),
            F.lit(count_delta).alias("flights"),
            (count_delta * delay).alias("minutes"),
        )

    # Emit +1 on arrival and -1 just after the lookback ends. Departures emit 0 as lookup points.
    flight_deltas = F.array(
        build_delta("destination", arrival_ts, 1),
        build_delta(
            "destination", arrival_ts + interval_lit(lookback + _MICROSECOND), -1
        ),
        build_delta("origin", departure_ts, 0),
    )
    join_keys = ["origin", "actual_departure"]
    net_deltas = truncate_lineage(
        operated.select(F.inline(flight_deltas))
        .dropna()
        .groupBy(*join_keys)
        .agg(F.sum("flights").alias("flights"), F.sum("minutes").alias("minutes"))
    )
    running_totals = SkewAwareWindow(net_deltas, ["origin"], ["actual_departure"]).scan(
        net_deltas,
        flights_before=sum_before(F.col("flights")),
        minutes_before=sum_before(F.col("minutes")),
    )

    is_self_loop = F.col("destination") == F.col("origin")
    self_count = F.when(
        is_self_loop
        & arrival_ts.between(departure_ts - interval_lit(lookback), departure_ts),
        1,
    ).otherwise(0)
    inbound_count = F.col("flights_before") + F.col("flights") - self_count
    inbound_delay_sum = F.col("minutes_before") + F.col("minutes") - self_count * delay
    return salted_join(
        operated.filter(departure_ts.isNotNull()),
        running_totals,
        join_keys,
        by="flight_id",
    ).select(
        "flight_id",
        "origin",
        "delay_minutes",
        inbound_count.alias("inbound"),
        F.try_divide(inbound_delay_sum, inbound_count).alias("inbound_avg_delay"),
    )


def find_feeder_flights(
    flights: DataFrame, turnaround: timedelta = timedelta(minutes=120)
) -> DataFrame:
    """Find the ``feeder_id`` of each delayed flight.

    The feeder is the airline's most recent delayed arrival at the origin within ``turnaround``.
    """
    delayed = flights.filter(has_flown() & (F.col("delay_minutes") > 0))
    join_keys = ["airline", "airport", "time"]
    departures = delayed.select("airline", "origin", "actual_departure", "flight_id")
    departures = departures.toDF(*join_keys, "flight_id")
    arrivals = delayed.select("airline", "destination", "actual_arrival", "flight_id")
    arrivals = arrivals.toDF(*join_keys, "landed_id")
    timeline = truncate_lineage(
        arrivals.unionByName(departures.select(*join_keys), allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(F.min("landed_id").alias("landed_id"))
    )
    arrival = F.when(F.col("landed_id").isNotNull(), F.struct("time", "landed_id"))
    windowed = SkewAwareWindow(timeline, ["airline", "airport"], ["time"]).scan(
        timeline, earlier=max_before(arrival)
    )
    last_arrival = F.coalesce(arrival, F.col("earlier"))
    feeders = windowed.filter(
        last_arrival.time >= F.col("time") - interval_lit(turnaround)
    ).select(*join_keys, last_arrival.landed_id.alias("feeder_id"))
    return salted_join(departures, feeders, join_keys, by="flight_id").select(
        "flight_id", "feeder_id"
    )


def trace_delay_chains(
    flights: DataFrame, turnaround: timedelta = timedelta(minutes=120)
) -> DataFrame:
    """Trace each delayed flight's chain of feeders back to its root flight.

    A feeder always departs before the flight it feeds, so the chains are acyclic.
    """
    chains = find_roots(find_feeder_flights(flights, turnaround).toDF("node", "parent"))
    return chains.toDF("flight_id", "feeder_id", "root_id", "depth")
