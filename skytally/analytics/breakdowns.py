"""Drill-down reports for the dashboard's averages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.delays import is_operated
from skytally.functions.measures import round_one_decimal, operated_delay
from skytally.operators.ranking import top_per_group, with_place

PERCENTILES = (50, 90, 99)

# Ignores case, trailing spaces and Unicode normalization form, but is accent-sensitive.
_NAME_COLLATION = "UNICODE_CI_RTRIM"


def build_punctuality_cube(flights: DataFrame) -> DataFrame:
    """Build a cube of flight counts and mean delay by airline, airport and delay category.

    Subtotal rows have null in the rolled-up dimensions. Flights are pre-aggregated at the finest
    grain to avoid replicating every row once per grouping set.
    """
    dimensions = ("airline", "airport", "delay_category")
    pre_aggregated = flights.groupBy(*dimensions).agg(
        F.count("*").alias("flights"),
        F.count_if(is_operated()).alias("operated"),
        F.sum(operated_delay()).alias("delay_sum"),
    )
    return pre_aggregated.cube(*dimensions).agg(
        F.sum("flights").alias("flights"),
        F.sum("operated").alias("operated"),
        round_one_decimal(F.try_divide(F.sum("delay_sum"), F.sum("operated"))).alias(
            "avg_delay"
        ),
    )


def rank_airlines_by_canonical_name(
    flights: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Rank airlines by mean delay, merging all ``spellings`` of a known carrier name.

    The dashboard uses exact string matching, so a rare misspelling with few flights can rank first.
    Names that match no carrier are left unchanged, with ``known`` set to false.
    """
    collated_name = F.collate("airline", _NAME_COLLATION).alias("loose_name")
    canonical_names = carriers.groupBy(collated_name).agg(
        F.min("airline").alias("known_name")
    )
    spelling_stats = (
        flights.filter(is_operated())
        .groupBy("airline")
        .agg(F.count("*").alias("flights"), F.sum("delay_minutes").alias("delay_sum"))
        .select("*", collated_name)
    )
    airline_stats = (
        spelling_stats.join(canonical_names, "loose_name", "left")
        .groupBy(F.coalesce("known_name", "airline").alias("airline"))
        .agg(
            (F.count("known_name") > 0).alias("known"),
            F.count("*").alias("spellings"),
            F.sum("flights").alias("flights"),
            round_one_decimal(F.sum("delay_sum") / F.sum("flights")).alias("avg_delay"),
        )
    )
    return with_place(airline_stats, F.desc("avg_delay"), "airline")


def get_most_delayed_flights_per_airport(
    flights: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each airport's most delayed flights, with their share of its total delay minutes."""
    delayed = flights.filter(is_operated() & (F.col("delay_minutes") > 0))
    airport_totals = delayed.groupBy("airport").agg(
        F.sum("delay_minutes").alias("airport_delay")
    )
    most_delayed = top_per_group(
        delayed, "airport", top_n, F.desc("delay_minutes"), "flight_id"
    )
    share = F.col("delay_minutes") / F.col("airport_delay")
    return most_delayed.join(airport_totals, "airport").select(
        "airport",
        "place",
        "flight_id",
        "airline",
        "delay_minutes",
        share.alias("delay_share"),
    )


def compute_delay_percentiles(
    flights: DataFrame, group_col: str = "airline"
) -> DataFrame:
    """Compute exact nearest-rank delay percentiles for operated flights.

    Uses a histogram so that only each group's distinct delays are sorted, not all of its rows.
    """
    histogram = (
        flights.filter(is_operated()).groupBy(group_col, "delay_minutes").count()
    )
    group_window = Window.partitionBy(group_col)
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("count").over(group_window.orderBy("delay_minutes")),
            "total": F.sum("count").over(group_window),
        }
    )

    def build_percentile(percent: int) -> Column:
        meets_threshold = F.col("so_far") * 100 >= F.col("total") * percent
        return F.min(F.when(meets_threshold, F.col("delay_minutes"))).alias(
            f"p{percent}"
        )

    return cumulative.groupBy(group_col).agg(
        F.sum("count").alias("flights"),
        *map(build_percentile, PERCENTILES),
        F.max("delay_minutes").alias("max_delay"),
    )
