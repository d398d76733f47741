"""Merge overlapping or nearby time intervals."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.times import interval_lit


def merge_intervals(
    intervals: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    *aggregates: Column
) -> DataFrame:
    """Merge each key's intervals that are at most ``max_gap`` apart, and aggregate each group.

    One task processes all intervals of a key. Callers first aggregate to one interval per time
    bucket, so the interval count is bounded by the time range rather than the event volume.
    """
    window = Window.partitionBy(key).orderBy(start_col)
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "_opens", F.col(start_col) > previous_max_end + interval_lit(max_gap)
        )
        .withColumn("_merger", F.count_if("_opens").over(window))
        .groupBy(key, "_merger")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *aggregates
        )
        .drop("_merger")
    )
