"""Reports on each flight's event history, which the upsert does not preserve.

The event log can be heavily skewed by a single flight, so every report uses ``SkewAwareWindow``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.times import timestamp_lit
from skytally.operators.events import filter_accepted_events, filter_valid_events
from skytally.operators.skew import (
    SkewAwareWindow,
    lead_row,
    max_before,
    lag_row,
    sum_before,
)
from skytally.schema import STATUS_COLUMNS
from skytally.session import truncate_lineage


def _build_ingest_timeline(events: DataFrame) -> SkewAwareWindow:
    return SkewAwareWindow(events, ["flight_id"], ["event_seq"])


def find_stale_overwrites(events: DataFrame) -> DataFrame:
    """Find accepted out-of-order events that overwrite newer data.

    ``is_final`` is true if the event is the last one accepted for its flight.
    """
    reports = filter_accepted_events(events).select(
        "event_seq", "flight_id", "event_timestamp"
    )
    windowed = _build_ingest_timeline(events).scan(
        reports,
        newest_before=max_before(F.col("event_timestamp")),
        next_event=lead_row("event_seq"),
    )
    return windowed.filter(F.col("event_timestamp") < F.col("newest_before")).select(
        *reports.columns,
        "newest_before",
        F.col("next_event").isNull().alias("is_final")
    )


def build_status_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per flight, with a new version when status or delay changes."""
    reports = filter_valid_events(events).select(
        "flight_id",
        "event_seq",
        "received_at",
        F.struct("status", "delay_minutes").alias("news"),
    )
    reports = truncate_lineage(reports)
    window = _build_ingest_timeline(reports)
    windowed = window.scan(
        reports,
        before=lag_row("news"),
        after=lead_row("event_seq"),
        place=sum_before(F.lit(1)),
    )
    # Later steps only need the first report of each version and the last report of each flight.
    boundaries = windowed.withColumn(
        "opens", ~F.col("news").eqNullSafe(F.col("before.news"))
    )
    boundaries = truncate_lineage(
        boundaries.filter("opens OR after IS NULL").drop("before", "after")
    )
    numbered = window.scan(
        boundaries,
        earlier=sum_before(F.lit(1)),
        next=lead_row("opens", "place", "received_at"),
    )
    end_index = F.col("next.place") + (~F.col("next.opens")).cast("long")
    return numbered.filter("opens").select(
        "flight_id",
        (F.col("earlier") + 1).alias("version_no"),
        "news.*",
        F.col("event_seq").alias("first_seq"),
        F.col("received_at").alias("valid_from"),
        F.when(F.col("next.opens"), F.col("next.received_at")).alias("valid_to"),
        F.coalesce(end_index - F.col("place"), F.lit(1)).alias("events"),
    )


def count_category_transitions(events: DataFrame) -> DataFrame:
    """Count delay category transitions between consecutive reports of the same flight."""
    reports = filter_valid_events(events).select(
        "flight_id", "event_seq", "delay_category"
    )
    counts = (
        _build_ingest_timeline(events)
        .scan(reports, before=lag_row("delay_category"))
        .filter(F.col("before").isNotNull())
        .groupBy(
            F.col("before.delay_category").alias("from_category"),
            F.col("delay_category").alias("to_category"),
        )
        .agg(F.count("*").alias("transitions"))
    )
    from_category_total = F.sum("transitions").over(Window.partitionBy("from_category"))
    return counts.withColumn("share", F.col("transitions") / from_category_total)


def get_status_as_of_requests(
    requests: DataFrame, flights: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the point-in-time flight status for each request, using the events received by then.

    This as-of join avoids materializing request-event pairs. Requests and updates are unioned and
    grouped by flight and timestamp, then the update with the highest ``event_seq`` is carried
    forward. The stored row sorts first and has a null ``event_seq``, so any event supersedes it.
    """
    time_col = "requested_at"
    status = F.struct("event_seq", *STATUS_COLUMNS).alias("news")
    valid_requests = requests.dropna().withColumn("is_request", F.lit(True))
    snapshot = flights.withColumn("event_seq", F.lit(None).cast("long"))
    updates = snapshot.select(
        "flight_id", timestamp_lit(datetime.min).alias(time_col), status
    ).unionByName(
        filter_accepted_events(events).select(
            "flight_id", F.col("received_at").alias(time_col), status
        )
    )
    timeline = truncate_lineage(
        updates.unionByName(valid_requests, allowMissingColumns=True)
        .groupBy("flight_id", time_col)
        .agg(F.count("is_request").alias("requests"), F.max("news").alias("news"))
        .join(valid_requests.select("flight_id").distinct(), "flight_id", "left_semi")
    )
    return (
        SkewAwareWindow(timeline, ["flight_id"], [time_col])
        .scan(timeline, earlier=max_before(F.col("news")))
        .filter(F.col("requests") > 0)
        .withColumn("answer", F.greatest("news", "earlier"))
        .select("flight_id", time_col, "requests", "answer.*")
    )
