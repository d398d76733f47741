"""Change analysis: day-over-day trends, report revisions and the impact of a pending merge."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.delays import is_on_time
from skytally.functions.measures import (
    round_one_decimal,
    operated_delay,
    percentage,
    percentage_where,
)
from skytally.functions.times import interval_lit
from skytally.operators.events import (
    filter_accepted_events,
    get_latest_departures,
    filter_valid_events,
)
from skytally.schema import MUTABLE_COLUMNS

DRIFT_COLUMNS = ("airline", "airport", "status", "weather_condition")

# Lower bounds of the report lead-time buckets, in hours before the scheduled departure.
LEAD_HOURS = (6, 3, 2, 1, 0)
AFTER_DEPARTURE = -1


def compute_merge_impact(flights: DataFrame, events: DataFrame) -> DataFrame:
    """Dry-run a merge of ``events`` and count the changes to each mutable column of stored flights.

    The upsert also overwrites with nulls, so a producer that stops populating a field erases it.
    ``changed`` includes both ``erased`` (value to null) and ``filled`` (null to value).
    """

    def build_column_impact(col_name: str) -> Column:
        old = F.col(col_name)
        new = F.col("news")[col_name]
        return F.struct(
            F.lit(col_name).alias("column_name"),
            F.count("*").alias("flights"),
            F.count_if(~old.eqNullSafe(new)).alias("changed"),
            F.count_if(old.isNotNull() & new.isNull()).alias("erased"),
            F.count_if(old.isNull() & new.isNotNull()).alias("filled"),
        )

    latest_events = (
        filter_accepted_events(events)
        .groupBy("flight_id")
        .agg(F.max_by(F.struct(*MUTABLE_COLUMNS), "event_seq").alias("news"))
    )
    impacts = F.array(*map(build_column_impact, MUTABLE_COLUMNS)).alias("impacts")
    return (
        flights.join(latest_events, "flight_id")
        .agg(impacts)
        .select(F.inline("impacts"))
    )


def compute_feed_drift(events: DataFrame) -> DataFrame:
    """Compute day-over-day distribution drift for each of ``DRIFT_COLUMNS``.

    ``drift`` is the total variation distance from the previous day's distribution, from 0 to 1.
    ``top_mover`` is the value whose share changed most, and ``top_change`` is that change. Null
    counts as a distinct value, since a missing field is the most common feed failure. A day is
    omitted if the previous day had no events.
    """
    day = F.col("received_date")
    share = F.col("share")
    change = F.col("change")
    group_keys = ["column_name", "received_date"]
    value_counts = (
        events.withColumn("received_date", F.col("received_at").cast("date"))
        .unpivot("received_date", list(DRIFT_COLUMNS), "column_name", "label")
        .groupBy(*group_keys, "label")
        .count()
    )
    daily_total = F.sum("count").over(Window.partitionBy(*group_keys))
    # Emit +share for the current day and -share for the next, so that missing values count as 0.
    share_deltas = F.array(
        F.struct(day, share.alias("change")),
        F.struct(F.date_add(day, 1).alias("received_date"), (-share).alias("change")),
    )
    largest_change = F.min(F.struct((-F.abs(change)).alias("rank"), "label", change))
    return (
        value_counts.withColumn("share", F.col("count") / daily_total)
        .select("column_name", "label", F.inline(share_deltas))
        .groupBy(*group_keys, "label")
        .agg(
            F.sum(change).alias("change"),
            F.bool_or(change > 0).alias("that_day"),
            F.bool_or(change < 0).alias("day_before"),
        )
        .groupBy(*group_keys)
        .agg(
            (F.sum(F.abs(change)) / 2).alias("drift"),
            largest_change["label"].alias("top_mover"),
            largest_change["change"].alias("top_change"),
            (F.bool_or("that_day") & F.bool_or("day_before")).alias("comparable"),
        )
        .filter("comparable")
        .drop("comparable")
    )


def compute_report_accuracy(events: DataFrame) -> DataFrame:
    """Compare each departure's earlier reports with its final report, by airline and lead time.

    This measures how reliable the displayed status is in the hours before departure. ``lead_hours``
    is one of ``LEAD_HOURS``, or ``AFTER_DEPARTURE``. Errors are in minutes and exclude pairs where
    either report is a cancellation. A negative ``mean_error`` means delays were underestimated.
    """
    departure_key = ("flight_id", "scheduled_departure")
    reports = F.col("reports")
    error = F.col("delay") - F.col("final.delay")
    # Pre-aggregate equivalent reports to keep each departure's window partition small.
    report_counts = (
        filter_valid_events(events)
        .filter(F.col("scheduled_departure").isNotNull())
        .groupBy(
            *departure_key,
            _lead_hours(),
            "delay_category",
            operated_delay().alias("delay")
        )
        .agg(
            F.count("*").alias("reports"),
            F.max(F.struct("event_seq", "airline")).alias("last"),
        )
    )
    final = F.max(F.struct("last", "delay_category", "delay")).over(
        Window.partitionBy(*departure_key)
    )
    is_final = F.col("last.event_seq") == F.col("final.last.event_seq")
    is_correct = F.col("delay_category") == F.col("final.delay_category")

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(
            F.sum(reports * value), F.sum(F.when(value.isNotNull(), reports))
        )

    return (
        report_counts.withColumn("final", final)
        .withColumn("reports", reports - is_final.cast("long"))
        .filter(reports > 0)
        .groupBy("final.last.airline", "lead_hours")
        .agg(
            F.sum(reports).alias("reports"),
            percentage(F.sum(reports * is_correct.cast("long")), F.sum(reports)).alias(
                "right_pct"
            ),
            weighted_mean(error).alias("mean_error"),
            weighted_mean(F.abs(error)).alias("mean_absolute_error"),
        )
    )


def _lead_hours() -> Column:
    lead_time = F.col("scheduled_departure") - F.col("received_at")
    buckets = (
        F.when(lead_time >= interval_lit(timedelta(hours=hours)), hours)
        for hours in LEAD_HOURS
    )
    return F.coalesce(*buckets, F.lit(AFTER_DEPARTURE)).alias("lead_hours")


def compute_daily_rankings(events: DataFrame) -> DataFrame:
    """Rank airlines by daily on-time percentage, with the day-over-day change in rank.

    Requires the event log, because a flight's next trip overwrites its previous one in the
    current-state table. ``places_gained`` is null if the airline had no departures the day before.
    """
    day, rank = F.col("service_date"), F.col("place")
    rank_window = Window.partitionBy(day).orderBy(F.desc("on_time_pct"), "airline")
    lag_window = Window.partitionBy("airline").orderBy(day)
    has_previous_day = F.date_add(F.lag(day).over(lag_window), 1) == day
    return (
        get_latest_departures(
            events, "airline", "status", "delay_minutes", "delay_category"
        )
        .filter(F.col("airline").isNotNull())
        .groupBy(
            F.col("scheduled_departure").cast("date").alias("service_date"), "airline"
        )
        .agg(
            F.count("*").alias("departures"),
            round_one_decimal(percentage_where(is_on_time())).alias("on_time_pct"),
            round_one_decimal(F.avg(operated_delay())).alias("avg_delay"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .withColumn(
            "places_gained",
            F.when(has_previous_day, F.lag(rank).over(lag_window) - rank),
        )
    )
