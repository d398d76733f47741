"""Column statistics and the daily report for the flights table."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, TimestampNTZType

from skytally.analytics.sketches import distinct_sketch
from skytally.functions.measures import HEADLINE_SUMS, headline_figures, headline_sums
from skytally.functions.times import timestamp_lit


def compute_column_statistics(df: DataFrame) -> DataFrame:
    """Compute each column's null count, approximate distinct count and range in a single pass."""
    stats = df.agg(F.array(*map(_column_stats_struct, df.schema)).alias("columns"))
    return stats.select(F.inline("columns"))


def _column_stats_struct(field: StructField) -> Column:
    column = F.col(field.name)

    def agg_if_type(
        agg_fn: Callable[[Column], Column], input_type: type, result_type: str
    ) -> Column:
        return (
            agg_fn(column) if isinstance(field.dataType, input_type) else F.lit(None)
        ).cast(result_type)

    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count("*").alias("row_count"),
        (F.count("*") - F.count(column)).alias("null_count"),
        F.hll_sketch_estimate(distinct_sketch(column, precision=11)).alias(
            "distinct_count"
        ),
        agg_if_type(F.min, IntegralType, "bigint").alias("min_number"),
        agg_if_type(F.max, IntegralType, "bigint").alias("max_number"),
        agg_if_type(F.min, TimestampNTZType, "timestamp_ntz").alias("min_time"),
        agg_if_type(F.max, TimestampNTZType, "timestamp_ntz").alias("max_time"),
        agg_if_type(lambda text: F.max(F.length(text)), StringType, "int").alias(
            "max_length"
        ),
    )


def aggregate_flight_totals(flights: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate ``HEADLINE_SUMS`` by airline and category, and add an ``as_of`` timestamp."""
    totals = flights.groupBy("airline", "delay_category").agg(*headline_sums())
    return totals.withColumn("as_of", timestamp_lit(as_of))


def build_daily_report(totals: DataFrame) -> DataFrame:
    """Report flight counts by category and mean delay by airline for each ``as_of`` timestamp."""
    is_category = F.col("section") == "category"
    sections = F.create_map(
        F.lit("category"), "delay_category", F.lit("airline"), "airline"
    )
    metrics = (
        totals.select(
            "as_of", F.explode(sections).alias("section", "label"), *HEADLINE_SUMS
        )
        .groupBy("as_of", "section", "label")
        .agg(*(F.sum(name).alias(name) for name in HEADLINE_SUMS))
        .select("as_of", "section", "label", *headline_figures())
    )
    flight_count = F.nullifzero("total_flights")
    entries = metrics.withColumn(
        "amount", F.when(is_category, flight_count).otherwise(F.col("avg_delay"))
    ).filter(F.col("amount").isNotNull())
    rank_window = Window.partitionBy("as_of", "section").orderBy(
        F.desc("amount"), "label"
    )
    line = F.when(
        is_category, F.format_string("%s: %d", "label", flight_count)
    ).otherwise(F.format_string("%s: %.1f min", "label", "amount"))
    rank = F.row_number().over(rank_window).alias("place")
    return entries.select(
        "as_of", "section", rank, "label", "amount", line.alias("line")
    )
